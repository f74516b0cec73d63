"""A SentencePiece model file as a table of pieces, and the cutting of texts into words."""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from peermart.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"

# A lattice costs the square of its word's length, so a longer unbroken run is cut at this length.
MAX_WORD_CHARS = 256

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_CHARACTER_CLASSES = 1024
_PieceType = model_format.ModelProto.SentencePiece


def _encode_merge_order(leader: int, follows: int, priority: int) -> int:
    """When BPE makes a merge, as one number.

    Merges go by priority: their rank, then their position in the word. One that only a later
    ``leader`` makes possible ``follows`` it at once, as the first, second, ... to do so.
    """
    return (leader << 8 | follows) << 27 | priority


# What moving a merge one character to the right adds to its turn.
MERGE_ORDER_STRIDE = _encode_merge_order(1, 0, 1)


@dataclass(frozen=True)
class WordCodec:
    """What tasks need of a model, to cut texts into words and to spell ids out as text."""

    prefix: str
    normalizer: sentencepiece.SentencePieceProcessor | None
    class_of: np.ndarray
    may_join: np.ndarray
    byte_ids: Mapping[int, int]
    unknown_id: int
    surfaces: pa.LargeBinaryArray

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize the texts and cut them into words; also give the bounds of each text's words.

        Cuts fall between characters that are neighbours in no piece, so each word can be encoded
        alone. A character that is no piece is a word of its own.
        """
        normalized = self._normalized(arrays.fill_null_texts(texts))
        lengths = [
            self._word_lengths(block) for block in arrays.text_blocks(normalized)
        ]
        word_bounds = arrays.lengths_to_offsets(np.concatenate(lengths))
        data, bounds = arrays.to_bytes(normalized)
        words = arrays.from_bytes(data, word_bounds).dictionary_encode()
        return words, np.searchsorted(word_bounds, bounds)

    def fallback_ids(self, char: str) -> list[int]:
        """The ids of a character that is no piece: of its bytes, or else the unknown id."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in char.encode()]

    def spell(self, rows: pa.ListArray) -> pa.BinaryArray:
        """The bytes of the text that each list of ids stands for."""
        ids = rows.flatten().fill_null(self.unknown_id).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.surfaces))
        pieces = self.surfaces.take(np.where(is_valid, ids, self.unknown_id))
        bounds = arrays.lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        lists = pa.LargeListArray.from_arrays(bounds, pieces, mask=rows.is_null())
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )
        trimmed = pc.binary_replace_slice(joined, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(joined, self.prefix), trimmed, joined)

    def _word_lengths(self, texts: pa.Array) -> np.ndarray:
        data, bounds = arrays.to_bytes(texts)
        classes = self.class_of.take(_code_points(str(data, "utf-8")))
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_cut = np.ones(len(classes) + 1, bool)
        is_cut[1:-1] = ~self.may_join[classes[:-1], classes[1:]]
        is_cut[np.searchsorted(char_starts, bounds)] = True
        cuts = np.flatnonzero(is_cut)
        for run in np.flatnonzero(np.diff(cuts) > MAX_WORD_CHARS):
            is_cut[cuts[run] : cuts[run + 1] : MAX_WORD_CHARS] = True
        return np.diff(char_starts[is_cut])

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer is not None:
            marked = pa.array(
                map(self.normalizer.normalize, texts.to_pylist()), pa.large_string()
            )
            return pc.replace_substring(marked, _SPACE_MARKER, " ")
        return pc.if_else(
            pc.equal(texts, ""), texts, arrays.wrap_texts(texts, self.prefix, "")
        )


class PieceModel:
    """A unigram or BPE model. Its size is that of its vocabulary, whatever the corpus.

    ``table`` lists each ``piece`` with its ``id`` and ``cost``. For a unigram model the cost is the
    negated score. For a BPE model it is the sorted turns of the merges that build the piece.
    """

    def __init__(self, serialized: bytes) -> None:
        model = model_format.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        of_kind = defaultdict(list)
        for number, piece in enumerate(model.pieces):
            of_kind[piece.type].append(number)
        is_custom = (
            of_kind[_PieceType.USER_DEFINED] or trainer.treat_whitespace_as_suffix
        )
        if is_custom or trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError(
                "Only unigram and BPE models without custom symbols are supported"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        surfaces = [
            _piece_to_bytes(piece, trainer.unk_surface) for piece in model.pieces
        ]

        ids = {
            surfaces[number].decode(): number for number in of_kind[_PieceType.NORMAL]
        }
        spellable = (piece for piece in ids if all(char in ids for char in piece))
        costs = {piece: -model.pieces[ids[piece]].score for piece in spellable}
        costs = _compute_merge_orders(costs) if self.is_bpe else costs
        cost_type = pa.list_(pa.int64()) if self.is_bpe else pa.float32()
        schema = pa.schema({"piece": pa.string(), "id": pa.int32(), "cost": cost_type})
        self.table = pa.table(
            [list(costs), [*map(ids.get, costs)], [*costs.values()]], schema
        )
        self.longest = max(map(len, costs))

        rewrites = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self.speller = WordCodec(
            " " if normalizer.add_dummy_prefix else "",
            (
                sentencepiece.SentencePieceProcessor(model_proto=serialized)
                if rewrites
                else None
            ),
            *_character_tables(costs),
            {surfaces[number][0]: number for number in of_kind[_PieceType.BYTE]},
            of_kind[_PieceType.UNKNOWN][0],
            pa.array(surfaces, pa.large_binary()),
        )

    @classmethod
    def load(cls, path: str | Path | None = None) -> PieceModel:
        """Read a ``.model`` file, by default the standard one in the folder ``TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )


def _character_tables(pieces: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
    """A class for each code point, and which classes are neighbours in some piece.

    Class 0 has no neighbours. If characters must share a class, words are merely cut less often.
    """
    pairs = _code_points("".join(a + b for piece in pieces for a, b in pairwise(piece)))
    joining = np.unique(pairs)
    class_of = np.zeros(sys.maxunicode + 1, np.uint16)
    class_of[joining] = 1 + np.arange(len(joining)) % (_CHARACTER_CLASSES - 1)
    may_join = np.zeros((_CHARACTER_CLASSES, _CHARACTER_CLASSES), bool)
    may_join[class_of[pairs[0::2]], class_of[pairs[1::2]]] = True
    return class_of, may_join


def _piece_to_bytes(piece: _PieceType, unknown: str) -> bytes:
    """The bytes that a piece stands for in a decoded text."""
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unknown}
    return special.get(piece.type, piece.piece.replace(_SPACE_MARKER, " ")).encode()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_merge_orders(costs: Mapping[str, float]) -> dict[str, list[int]]:
    """For each piece that BPE can build from its characters, the turns of the merges that do so."""
    ranks = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
    built = {}
    for piece in costs:
        cuts, turns, leader, follows = list(range(len(piece) + 1)), [], -1, 0
        while merges := [
            (ranks[costs[piece[start:stop]]] * MAX_WORD_CHARS + start, middle)
            for start, middle, stop in zip(cuts, cuts[1:], cuts[2:])
            if piece[start:stop] in costs
        ]:
            priority, middle = min(merges)
            cuts.remove(middle)
            leader, follows = (
                (priority, 0) if priority > leader else (leader, follows + 1)
            )
            turns.append(_encode_merge_order(leader, follows, priority))
        if len(cuts) == 2:
            built[piece] = turns
    return built
