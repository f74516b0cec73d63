"""Synthetic test documents: artificial languages, low-quality text and edge cases."""

import random

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "sk ja rn ø ke vik sto ld en fj".split(),
    "south": "la mi ño ci que ra do es ta be".split(),
    "east": "ко ва ни ст ро ля же ды мо пу".split(),
    "west": "th ing er ou wh ly an ed sh ea".split(),
}

# Synthetic edge cases: null or blank text, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  padded \t out\r\n\r\ntext ",
    "non\xa0breaking spaces\x1c\x85 stay\x00inside",
    "🙂 𝒳 日本語のテキスト ÀÉÎ İ ß",
    "12345 --- 67.89",
]


def prose(rng, words, lang="west"):
    """Generate random words in a synthetic language, with occasional line breaks."""
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(" " * 19 + "\n") for word in tokens).strip()


def create_docs_df(spark, texts, first_id=0):
    """Create a documents DataFrame from the texts, with sequential ids."""
    return spark.createDataFrame(
        list(enumerate(texts, first_id)), "doc_id long, text string"
    )


def multilingual_rows(count, seed=1):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [1, 2, 2, 8], k=count)
    texts = [prose(rng, rng.randint(15, 150), lang) for lang in langs]
    return [
        (doc_id, text, lang, f"source {doc_id % 4}", len(text))
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]


def get_physical_plan(df):
    """Collect the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
