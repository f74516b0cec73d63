"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

A source's target word count is split into quotas for its strata, which group documents of similar
length. Of all sampling rates that meet the quotas and stay within the repeat limit, those nearest
in relative entropy to sampling every document once have the form

    rate = min(max_repeats, exp(tilt * size))

with one exponential tilt per stratum. The tilts minimize a convex dual, whose gradient is a
stratum's expected word count minus its quota. Each Newton step is one aggregation over the
histogram of document sizes, so its cost depends only on the number of distinct sizes, even when
one source dominates the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peermart.llm.documents import word_count
from peermart.operators.joins import lookup_join
from peermart.operators.ordering import with_global_row_number
from peermart.scratch import materialize, materialize_with_count

# Newton's method stops within this fraction of the target or half a word, whichever is larger.
_TOLERANCE = 1e-5
_MAX_STEPS = 100

_STRATUM_KEYS = ["key", "band"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_repeats: int = 3,
    keep_lengths: bool = True,
) -> DataFrame:
    """Compute each document's number of copies, so that source word counts follow the weights.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence cycled over the sources
    in code point order, nulls last. The total budget is ``total_share`` of all words. Targets are
    capped at ``max_repeats`` times the source's size; the excess is redistributed by weight.

    With ``keep_lengths``, each power-of-two size bucket keeps its share of its source's words.
    Otherwise each source is a single stratum, which changes as few documents as possible and so
    drops or repeats the longest first.

    Returns one row per input row: ``doc_id``, ``source``, ``row_key`` (a hash of the row), ``size``
    in words, ``source_size``, ``target``, ``rate`` and ``copies`` (the rate rounded up or down). A
    source typically misses its target by less than a short document; at worst by half its longest.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null
    and empty texts have size 0 and are sampled once. Texts are not truncated, null ids and
    duplicate rows count as usual, and ties in size are broken by ``row_key`` for determinism. Other
    columns are ignored. Empty input gives empty output.
    """
    if total_share < 0 or max_repeats < 1:
        raise ValueError(
            "The share must not be negative, and documents must be allowed once"
        )
    doc_sizes = docs.select(
        "doc_id", "source", _row_key(), word_count(F.col("text")).alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(doc_sizes, "sizes").withColumn("key", F.struct("source"))
    band = F.length(F.bin("size")) if keep_lengths else F.lit(0)
    histogram = doc_sizes.groupBy("key", "size").count().withColumn("band", band)
    histogram = materialize(histogram, "size-histogram")
    sources = _with_targets(
        _weighted_sources(histogram, weights), total_share, max_repeats
    )
    solved_strata = _solve_tilts(
        histogram, _build_strata(histogram, sources), max_repeats
    )
    tilts = solved_strata.select(
        *_STRATUM_KEYS, "source_size", "target", "weight", "tilt"
    )
    cells = histogram.join(tilts, _STRATUM_KEYS)
    rate = F.when(F.col("weight") > 0, _sampling_rate(max_repeats)).otherwise(0.0)
    rounded = _round_rates(doc_sizes, cells.withColumn("rate", rate))
    return rounded.select(
        "doc_id", "source", "row_key", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat or drop documents according to a ``plan_mix`` plan, preserving all columns and ids.

    Rows with the same id, source and text are treated as duplicates: one supplies all the copies.
    """
    # The row key already distinguishes null ids, so any placeholder works in the join key.
    row_id = F.zeroifnull("doc_id").alias("row_id")
    join_keys = ["row_id", "row_key"]
    copies = plan.groupBy(row_id, "row_key").agg(F.sum("copies").alias("copies"))
    rows = docs.select(row_id, _row_key(), F.struct("*").alias("row"))
    sampled = rows.join(copies.filter("copies > 0"), join_keys).dropDuplicates(
        join_keys
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text", F.isnull("text")).alias("row_key")


def _sampling_rate(max_repeats: int) -> Column:
    """Return the capped sampling rate. A null tilt means minus infinity, for a quota of 0."""
    capped_rate = F.least(
        F.coalesce(F.expr("exp(tilt * size)"), F.lit(0.0)), F.lit(float(max_repeats))
    )
    return F.when(F.col("size") == 0, 1.0).otherwise(capped_rate)


def _weighted_sources(
    histogram: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    sources = histogram.groupBy("key").agg(F.expr("sum(count * size) AS source_size"))
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
            F.sum("weight").alias("given")
        )
        sources = sources.join(source_weights, "key", "left")
        weight = F.col("given")
    else:
        with_null_flag = sources.withColumn("is_null", F.isnull("key.source"))
        sources = with_global_row_number(with_null_flag, ["is_null", "key"], "place")
        weight_cycle = F.array(*(F.lit(float(value)) for value in weights))
        weight = weight_cycle[((F.col("place") - 1) % len(weights)).cast("int")]
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    return materialize(weighted, "sources")


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, so uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, words_left, weight_left = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not weight_left:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, words_left / weight_left)
        prev_n_capped = n_capped


def _build_strata(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each stratum's size statistics, source columns and ``share`` of the source's words."""
    strata = histogram.groupBy(_STRATUM_KEYS).agg(
        F.expr("sum(count * size) AS words"),
        F.expr("min(nullif(size, 0)) AS shortest"),
        F.expr("max(nullif(size, 0)) AS longest"),
        F.expr(
            "try_divide(sum(double(size) * size * count), sum(count * size)) AS typical"
        ),
    )
    share = F.zeroifnull(F.try_divide("words", "source_size"))
    return strata.join(sources, "key").withColumn("share", share)


def _solve_tilts(
    histogram: DataFrame, strata: DataFrame, max_repeats: int
) -> DataFrame:
    """Add each stratum's ``tilt`` by Newton's method, bisecting if a step leaves the bracket."""
    # The tilts that give the longest and the shortest document the mean rate bracket the root.
    log_rate = F.expr("ln(try_divide(target, source_size))")
    is_capped = F.col("target") >= F.col("source_size") * max_repeats
    bounds = log_rate / F.col("longest"), log_rate / F.col("shortest")
    initial_tilt = F.when(is_capped, bounds[1]).otherwise(log_rate / F.col("typical"))
    state = strata.withColumns(
        {"tilt": initial_tilt, "low": F.least(*bounds), "high": F.greatest(*bounds)}
    )
    rate = _sampling_rate(max_repeats)
    words = F.col("count") * F.col("size")
    curvature = F.when(rate < max_repeats, rate * words * F.col("size")).otherwise(0.0)
    is_unconverged = f"abs(gradient) > share * greatest(0.5, {_TOLERANCE} * target)"
    for _ in range(_MAX_STEPS):
        grouped = histogram.join(state, _STRATUM_KEYS).groupBy(*state.columns)
        gradient = _deterministic_sum(rate * words) - F.expr("share * target")
        evaluated = grouped.agg(
            gradient.alias("gradient"), _deterministic_sum(curvature).alias("hessian")
        )
        evaluated, n_unconverged = materialize_with_count(
            evaluated, "tilts", is_unconverged
        )
        if not n_unconverged:
            return evaluated
        state = _newton_step(evaluated, F.expr(is_unconverged)).drop(
            "gradient", "hessian"
        )
    raise ArithmeticError(f"The tilts did not converge in {_MAX_STEPS} steps")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals, so that the result is bitwise reproducible regardless of row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _newton_step(state: DataFrame, is_unconverged: Column) -> DataFrame:
    low = F.expr("if(gradient < 0, tilt, low)")
    high = F.expr("if(gradient > 0, tilt, high)")
    newton_tilt = F.expr("tilt - try_divide(gradient, hessian)")
    # Use the geometric mean: the bounds have the same sign and may be orders of magnitude apart.
    midpoint = F.signum(low) * F.sqrt(low * high)
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise(midpoint)
    tilt = F.when(is_unconverged, next_tilt).otherwise(F.col("tilt"))
    return state.withColumns({"tilt": tilt, "low": low, "high": high})


def _round_rates(doc_sizes: DataFrame, cells: DataFrame) -> DataFrame:
    """Round the rate up for the first ``round_ups`` documents of each size and down for the rest.

    To avoid skew, the n documents of a source and size are salted into sqrt(n) buckets (``lane``)
    for numbering. Each window then sorts about sqrt(n) rows, even for a large group of duplicates.
    """
    cell_keys = ["key", "size"]
    salted_keys = ["key", "size", "lane"]
    doc_rates = lookup_join(
        doc_sizes, materialize(_with_round_up_counts(cells), "rates"), cell_keys
    )
    doc_rates = doc_rates.withColumn(
        "lane", F.pmod("row_key", F.floor(F.sqrt("count")))
    )
    running_total = F.sum("rows").over(Window.partitionBy(cell_keys).orderBy("lane"))
    bucket_counts = doc_rates.groupBy(salted_keys).agg(F.count("*").alias("rows"))
    offsets = bucket_counts.select(
        *salted_keys, (running_total - F.col("rows")).alias("offset")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(salted_keys).orderBy("row_key", "doc_id")
    )
    is_rounded_up = F.col("offset") + rank_in_bucket <= F.col("round_ups")
    copies = F.floor("rate").cast("int") + is_rounded_up.cast("int")
    return doc_rates.join(offsets, salted_keys).withColumn("copies", copies)


def _with_round_up_counts(cells: DataFrame) -> DataFrame:
    """Compute how many documents to round up per source and size, in descending size order.

    The rounding error in words is carried forward, so short documents compensate for long ones.
    The collected arrays stay small: a source of n words has fewer than sqrt(2n) distinct sizes.
    """

    def make_state(residual: Column, round_ups: Column) -> Column:
        return F.struct(residual.alias("owed"), round_ups.alias("round_ups"))

    def round_cell(acc: Column, cell: Column) -> Column:
        fraction = cell["rate"] % 1
        size = cell["size"]
        count = cell["count"]
        residual = acc.owed + fraction * size * count
        nearest = F.least(F.greatest(F.floor(residual / size + 0.5), F.lit(0)), count)
        round_ups = F.when(fraction > 0, nearest).otherwise(0)
        return make_state(
            residual - round_ups * size, F.array_append(acc.round_ups, round_ups)
        )

    longest_first = F.sort_array(
        F.collect_list(F.struct("size", "count", "rate")), asc=False
    )
    sources = cells.groupBy("key", "source_size", "target").agg(
        longest_first.alias("cell")
    )
    final_state = F.aggregate(
        "cell", make_state(F.lit(0.0), F.array().cast("array<long>")), round_cell
    )
    exploded = sources.withColumn("round_ups", final_state.round_ups).select(
        "key", "source_size", "target", F.inline(F.arrays_zip("cell", "round_ups"))
    )
    return exploded.select("key", "source_size", "target", "cell.*", "round_ups")
