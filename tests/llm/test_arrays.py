"""Tests for the word hashes used to detect repeated n-grams."""

import pyarrow as pa
import pytest

from peermart.llm.arrays import TokenizedTexts


def test_word_hash_depends_on_every_byte_and_ignores_context():
    variants = {
        "a" * position + char + "a" * (length - position - 1)
        for length in range(1, 40)
        for position in range(length)
        for char in "ab\x00é🙂"
    }
    words = sorted(variants)
    hashes = TokenizedTexts(pa.array(words)).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert (
        TokenizedTexts(pa.array(["\n ".join(reversed(words))])).hashes().tolist()
        == hashes[::-1]
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " \n"]])
def test_texts_without_words_produce_no_hashes(texts):
    assert len(TokenizedTexts(pa.array(texts, pa.string())).hashes()) == 0
