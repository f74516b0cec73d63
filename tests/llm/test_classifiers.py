"""Tests for the classifiers: sampling, held-out accuracy and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peermart.llm import language_id, quality_network, toxicity
from peermart.llm.training import Sample, SampleLimits, draw_stratified_sample
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    multilingual_rows,
    get_physical_plan,
    prose,
)

# Synthetic placeholders for abusive words.
INSULTS = ["grobnik", "snurg", "dolthead"]
THREATS = ["zapyou", "crushem"]


def junk(rng, words):
    """Generate deliberately corrupted synthetic text."""
    corrupt = rng.choice(
        [lambda w: w + "$$$", lambda w: w.upper() + "!!", lambda w: f"{w} " * 12]
    )
    return " ".join(map(corrupt, prose(rng, words).split()))


def generate_text_with_keywords(rng, *keyword_lists):
    words = prose(rng, rng.randint(30, 200)).split()
    for keywords in keyword_lists * 3:
        words.insert(
            rng.randrange(len(words)), rng.choice(keywords).title() + rng.choice(",.!")
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(2)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(20, 200)) for n in range(300)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (300, None),
        (999, 0),
    ]
    docs = create_docs_df(spark, texts + EDGE_CASE_TEXTS)
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return quality_network.train_quality_network(docs, labels, steps=200)


@pytest.fixture(scope="module")
def code(spark):
    invalid = [
        (900, None, "west"),
        (901, "123", "digits"),
        (902, "abc", None),
        (None, "abc", "none"),
    ]
    rows = multilingual_rows(200) + [(*row, None, None) for row in invalid]
    return language_id.train_language_classifier(
        spark.createDataFrame(rows, DOCS_SCHEMA), steps=100
    )


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(3)
    flags = [(n % 7 == 0, n % 11 == 0) for n in range(600)]
    texts = [
        generate_text_with_keywords(rng, *[INSULTS] * insult, *[THREATS] * threat)
        for insult, threat in flags
    ]
    rows = [
        (n, +i, +t if n % 10 else None, +(i or t)) for n, (i, t) in enumerate(flags)
    ]
    labels = spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, toxic int"
    )
    return toxicity.train_toxicity_chain(
        create_docs_df(spark, texts), labels, labels.columns[1:]
    )


@pytest.fixture(params=["quality", "language", "toxicity"])
def scorer(request):
    """Return a scoring function bound to its fitted model, and its score column name."""
    operator, model_fixture, score_col = {
        "quality": (quality_network.score_quality, "network", "quality_score"),
        "language": (language_id.identify_languages, "code", "lang_score"),
        "toxicity": (toxicity.score_toxicity, "chain", "toxic_score"),
    }[request.param]
    return (
        lambda docs: operator(docs, request.getfixturevalue(model_fixture)),
        score_col,
    )


def test_scores_edge_case_rows(spark, scorer):
    score_docs, score_col = scorer
    long_text = prose(random.Random(0), 2000) * 150
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({score_col: F.lit("stale"), "a.b": F.lit(7)})
    result = score_docs(docs).collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in result] == [
        (*row, 7) for row in rows
    ]
    assert all(0 <= row[score_col] <= 1 for row in result)
    assert result[0][score_col] == pytest.approx(result[1][score_col])
    assert result[-1][score_col] == pytest.approx(result[-2][score_col])
    assert score_docs(docs.filter("doc_id < 0")).collect() == []


def test_scoring_uses_one_arrow_eval_and_no_shuffle(spark, scorer):
    plan = get_physical_plan(scorer[0](create_docs_df(spark, EDGE_CASE_TEXTS)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs = create_docs_df(spark, [f"text {n:04}" for n in range(1000)] + ["x" * 5000])
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 0).alias("label"))
    sample = draw_stratified_sample(docs, labels, SampleLimits(60, 2000))
    assert len(sample) in (59, 60) and 20 <= sum(sample.labels.to_pylist()) <= 40
    assert sample.stands_for.sum() == pytest.approx(1001)
    truncated = draw_stratified_sample(
        docs.union(docs).repartition(5), labels.union(labels), SampleLimits(60, 95)
    )
    assert truncated.texts == sample.texts[:10]


def test_quality_accuracy_on_unseen_texts(spark, network):
    rng = random.Random(4)
    texts = [(prose if n % 2 else junk)(rng, rng.randint(20, 400)) for n in range(200)]
    scored = quality_network.score_quality(
        create_docs_df(spark, texts), network
    ).collect()
    assert sum((row.quality_score >= 0.3) == row.doc_id % 2 for row in scored) >= 194


def test_quality_score_uses_full_text(network):
    rng = random.Random(5)
    prefix = prose(rng, 2000)
    clean, corrupted = network.probabilities(
        pa.array([prefix, f"{prefix} {junk(rng, 20_000)}"])
    )
    assert clean > 0.9 and corrupted < 0.1


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality_network._init_weights(rng)
    weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights.items()
    }
    symbols = rng.integers(97, 123, (4, 68))
    is_good = np.array([True, False, True, False])
    texts = pa.array([bytes(row.tolist()).decode() for row in symbols])

    def loss(overrides):
        probs = quality_network.QualityNetwork(weights | overrides).probabilities(texts)
        return -np.log(np.where(is_good, probs, 1 - probs)).mean()

    for name, gradient in quality_network._loss_gradients(
        weights, symbols, is_good
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


def test_models_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], DOCS_SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    network = quality_network.train_quality_network(docs, labels)
    assert quality_network.score_quality(docs, network).first().quality_score == 0.5
    chain = toxicity.train_toxicity_chain(docs, labels, ["quality", "toxic"])
    assert toxicity.score_toxicity(docs, chain).first().toxic_score == 0.5
    empty_model = language_id.train_language_classifier(docs)
    assert language_id.identify_languages(docs, empty_model).first()[-3:] == (
        "und",
        0,
        False,
    )
    assert language_id.filter_identified(docs, empty_model).count() == 1
    one_lang_model = language_id.train_language_classifier(
        docs.withColumn("lang", F.lit("west"))
    )
    assert language_id.identify_languages(docs, one_lang_model).first()[-3:] == (
        "west",
        1,
        False,
    )


def test_identifies_languages_of_unseen_texts(spark, code):
    docs = spark.createDataFrame(multilingual_rows(300, seed=6), DOCS_SCHEMA)
    predictions = language_id.identify_languages(
        docs.withColumn("text", F.upper("text")), code
    )
    assert sorted(code.languages) == ["east", "north", "south", "west"]
    assert predictions.filter("lang_pred != lang OR lang_ambiguous").count() == 0


def test_texts_without_letters_are_undetermined(spark, code):
    predictions = language_id.identify_languages(
        create_docs_df(spark, EDGE_CASE_TEXTS), code
    )
    assert [
        row.doc_id for row in predictions.filter("lang_pred = 'und'").collect()
    ] == [0, 1, 2, 8]


def test_detects_dominant_language_late_in_text_and_flags_even_mix_as_ambiguous(code):
    rng = random.Random(7)
    west = prose(rng, 300, "west")
    east = prose(rng, 3000, "east")
    result = code.identify(
        pa.array([f"{west} {east[:n]}" for n in range(0, len(east), 40)]), 0.1
    )
    assert (result["lang_pred"][0], result["lang_pred"][-1]) == ("west", "east")
    crossover = list(result["lang_pred"]).index("east")
    assert (
        result["lang_ambiguous"][crossover]
        and not result["lang_ambiguous"][[0, -1]].any()
    )


@pytest.mark.parametrize("classes", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(classes):
    codes = language_id.generate_codewords(classes, np.random.default_rng(0))
    min_distance = min((a != b).sum() for a, b in combinations(codes, 2))
    assert min_distance >= codes.shape[1] / 4
    margins = 3 * codes
    margins[:, : (min_distance - 1) // 2] *= -1
    model = language_id.LanguageClassifier(
        np.arange(classes), codes, None, np.ones_like(codes)
    )
    assert list(model.decode(margins).argmax(axis=1)) == list(range(classes))


def test_predicts_toxicity_categories_of_unseen_texts(spark, chain):
    rng = random.Random(8)
    flags = [(n % 2, n // 2 % 2) for n in range(200)]
    texts = [
        generate_text_with_keywords(rng, *[INSULTS] * insult, *[THREATS] * threat)
        for insult, threat in flags
    ]
    scored = toxicity.score_toxicity(create_docs_df(spark, texts), chain).collect()
    predictions = [tuple(round(score) for score in row[2:]) for row in scored]
    assert sum(pred == (i, t, i | t) for pred, (i, t) in zip(predictions, flags)) >= 196
    assert all(chain.links["toxic"].weights["context"][-2:] > 0)


def test_downstream_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    contexts = []
    fit = toxicity.CategoryClassifier.fit
    monkeypatch.setattr(
        toxicity.CategoryClassifier,
        "fit",
        lambda *args: contexts.append(args[1]) or fit(*args),
    )
    # Distinct texts share no words, so a classifier recognizes one only if trained on its copies.
    word_ids = np.repeat(np.arange(40), 20)
    flags = pa.array(word_ids % 4 == 0)
    labels = pa.StructArray.from_arrays([flags, flags], ["first", "second"])
    sample = Sample(
        pa.array([f"word{n}" for n in word_ids]), labels, np.ones(len(word_ids))
    )
    chain = toxicity.ToxicityChain.fit(sample, ["first", "second"], folds=4)
    assert chain.scores(sample.texts)["first_score"][word_ids % 4 == 0].min() > 0.9
    assert contexts[-1].max() < 0.1
