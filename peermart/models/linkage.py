"""Unsupervised record linkage of group members that are the same company under different names.

Two members are a candidate pair if they have reported in the same market (a service in an area) and
either have similar names, or one starts there soon after the other stops at about the same size.
Each pair is compared on names, markets and metrics. Expectation maximization then estimates the
distribution of comparison levels for matches and non-matches (Fellegi and Sunter, 1969;
Winkler, 1988).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.periods import month_number
from peermart.functions.text import fold_name
from peermart.model import StarSchema
from peermart.operators.components import connected_components
from peermart.operators.joins import lookup_join
from peermart.operators.similarity import find_similar_names
from peermart.operators.star import with_month
from peermart.scratch import materialize
from peermart.session import run_concurrently

_MARKET_KEYS = ["service_id", "area_id"]

# Names beyond this edit distance are treated as entirely different.
_MAX_EDIT_DISTANCE = 6


@dataclass(frozen=True)
class SuccessionRule:
    """Blocking rule that pairs an ending series with its possible successors, regardless of name.

    Two series are a candidate pair if at most ``max_gap_months`` lie between them and their active
    line counts, which both must report, differ by a factor of at most ``max_size_ratio``.
    """

    max_gap_months: int = 3
    max_size_ratio: float = 2.0

    def __post_init__(self) -> None:
        if self.max_gap_months < 0 or self.max_size_ratio <= 1:
            raise ValueError(
                "The gap must not be negative, and the ratio must be above 1"
            )


@dataclass(frozen=True)
class _Comparison:
    """A distance between two names' records, binned into levels by the thresholds in ``limits``.

    ``if_same`` and ``if_different`` are prior pseudo-counts of each level for matches and
    non-matches. The priors dominate only when there are few observed pairs.
    """

    name: str
    limits: tuple[float, ...]
    if_same: tuple[float, ...]
    if_different: tuple[float, ...]

    def grade(self) -> Column:
        """Return the comparison level: the number of thresholds exceeded, or -1 for a null value."""
        level_expr = " + ".join(
            f"int({self.name} > {threshold})" for threshold in self.limits
        )
        return F.expr(f"coalesce({level_expr}, -1)")


_COMPARISONS = (
    _Comparison("name_edits", (2, _MAX_EDIT_DISTANCE), (6, 1, 3), (0.2, 0.3, 9.5)),
    _Comparison("months_together", (0.05,), (9.9, 0.1), (4, 6)),
    _Comparison("markets_apart", (0.4, 0.5), (6, 3.5, 0.5), (0.5, 2, 7.5)),
    _Comparison("size_step", (0.05, 0.15, 0.4), (6, 3, 0.9, 0.1), (0.5, 1, 2, 6.5)),
    _Comparison("rate_step", (2, 6), (7, 2.5, 0.5), (1.5, 2.5, 6)),
    _Comparison("complaint_step", (0.1, 0.25), (7, 2.5, 0.5), (2, 3, 5)),
)


def link_companies(
    star: StarSchema,
    min_probability: float = 0.95,
    succession_rule: SuccessionRule = SuccessionRule(),
) -> DataFrame:
    """Return each member with its company's id, name and member count.

    A company takes the id and name of its oldest member. ``link_probability`` is the highest match
    probability among the links of the member's name, or null if it has none. Members with identical
    names always belong to the same company, as in the report.
    """
    names = star.groups.groupBy("group_name").agg(F.min("group_id").alias("name_id"))
    names = materialize(
        names.withColumn("folded", fold_name(F.col("group_name"))), "names"
    )
    members = materialize(
        lookup_join(star.groups, names.drop("folded"), ["group_name"]), "members"
    )
    series = materialize(_series(star, members.drop("group_name")), "series")
    similar_name_pairs, succession_pairs = run_concurrently(
        series.sparkSession,
        partial(_similar_name_candidates, names, series),
        partial(_succession_candidates, series, succession_rule),
    )
    pairs = _deduplicate_pairs(
        similar_name_pairs.union(succession_pairs), names, series
    )
    scored = _with_match_probability(
        materialize(_compare_pairs(pairs, series), "graded-pairs")
    )
    return _assign_companies(
        members, scored.filter(F.col("probability") >= min_probability)
    )


def relabel_by_company(star: StarSchema, companies: DataFrame) -> StarSchema:
    """Replace each member's name with its company name so that reports cover complete series."""
    return star._replace(
        groups=companies.selectExpr("group_id", "company_name AS group_name")
    )


def _series(star: StarSchema, name_ids: DataFrame) -> DataFrame:
    """Summarize facts per name and market. Sizes are log-scaled, so differences represent ratios."""
    facts = with_month(star.facts.filter("service_id IS NOT NULL"), star.months)
    month = month_number()
    log_size = F.log("active_lines")
    month_with_size = F.when(log_size.isNotNull(), month)
    summary = F.struct(
        # The set size is bounded by the number of calendar months.
        F.collect_set(month).alias("months"),
        F.min(month).alias("first"),
        F.max(month).alias("last"),
        F.min_by(log_size, month_with_size).alias("first_size"),
        F.max_by(log_size, month_with_size).alias("last_size"),
        F.avg(log_size).alias("size"),
        F.avg("answered_5d_rate").cast("double").alias("rate"),
        F.log(F.avg("complaint_index")).alias("complaints"),
    )
    facts_with_name_id = lookup_join(facts, name_ids, ["group_id"])
    return facts_with_name_id.groupBy("name_id", *_MARKET_KEYS).agg(
        summary.alias("record")
    )


def _similar_name_candidates(names: DataFrame, series: DataFrame) -> DataFrame:
    """Within each market, pair every name with its canonical name (the oldest with the same
    normalized form), and pair canonical names whose normalized forms are similar."""
    similar = materialize(
        find_similar_names(names.selectExpr("folded AS name").distinct()), "near"
    )
    name_markets = lookup_join(
        series.drop("record"), names.drop("group_name"), ["name_id"]
    )
    name_markets = materialize(name_markets, "present")
    keys = ["folded", *_MARKET_KEYS]
    canonical = materialize(
        name_markets.groupBy(*keys).agg(F.min("name_id").alias("oldest")), "oldest"
    )
    exact_pairs = lookup_join(name_markets, canonical, keys).select("name_id", "oldest")

    # Expand each pair from the name with fewer markets to limit fan-out from national groups.
    market_counts = materialize(canonical.groupBy("folded").count(), "reach")
    similar = lookup_join(similar, market_counts.toDF("name_a", "reach_a"), ["name_a"])
    similar = lookup_join(
        similar, market_counts.toDF("name_b", "reach_b"), ["name_b"]
    ).selectExpr(
        "if(reach_a <= reach_b, name_a, name_b) AS folded",
        "if(reach_a <= reach_b, name_b, name_a) AS near_fold",
    )
    fuzzy_pairs = lookup_join(canonical, materialize(similar, "near"), ["folded"]).join(
        canonical.toDF("near_fold", *_MARKET_KEYS, "neighbour"),
        ["near_fold", *_MARKET_KEYS],
    )
    return exact_pairs.union(fuzzy_pairs.select("oldest", "neighbour"))


def _succession_candidates(series: DataFrame, rule: SuccessionRule) -> DataFrame:
    """Pair series that stop in a market with series that start there, within the limits of ``rule``.

    Log sizes are bucketed so that sizes within the allowed ratio fall in the same or adjacent
    buckets, which turns the range join into an equi-join.
    """
    bucket_width = math.log(rule.max_size_ratio)
    records = series.select("name_id", *_MARKET_KEYS, "record.*")

    def find_boundary_months(offset: int, edge: str) -> DataFrame:
        """Return the months with no report ``offset`` months away, and the size at that time."""
        return records.selectExpr(
            "*",
            f"explode(array_except(months, transform(months, m -> m - ({offset})))) AS month",
        ).selectExpr(
            "name_id",
            *_MARKET_KEYS,
            "month",
            f"if(month = {edge}, {edge}_size, size) AS size",
        )

    bucket = F.floor(F.col("size") / bucket_width)
    starts = find_boundary_months(-1, "first").withColumn("band", bucket)
    month = F.col("month")
    stops = (
        find_boundary_months(1, "last")
        .withColumn(
            "month", F.explode(F.sequence(month + 1, month + 1 + rule.max_gap_months))
        )
        .withColumn("band", F.explode(F.sequence(bucket - 1, bucket + 1)))
        .withColumnsRenamed({"name_id": "stopping", "size": "stopping_size"})
    )
    joined = stops.join(starts, [*_MARKET_KEYS, "month", "band"])
    return joined.filter(F.expr("abs(size - stopping_size)") <= bucket_width).select(
        "stopping", "name_id"
    )


def _deduplicate_pairs(
    candidates: DataFrame, names: DataFrame, series: DataFrame
) -> DataFrame:
    """Return distinct candidate pairs as ``a`` and ``b``, where ``a`` has fewer ``markets``.

    Pairs are later expanded by the markets of ``a``, so this ordering avoids repeating a national
    group's thousands of markets for each local group it is paired with.
    """
    name_attrs = (
        series.groupBy("name_id")
        .agg(F.count("*").alias("markets"))
        .join(names, "name_id")
        .select("name_id", F.struct("markets", "name_id", "folded").alias("side"))
    )
    name_attrs, pairs = run_concurrently(
        series.sparkSession,
        partial(materialize, name_attrs, "sides"),
        partial(
            materialize,
            candidates.toDF("x", "y").filter("x != y").distinct(),
            "candidates",
        ),
    )
    pairs = lookup_join(pairs, name_attrs.toDF("x", "p"), ["x"])
    pairs = lookup_join(pairs, name_attrs.toDF("y", "q"), ["y"]).selectExpr(
        "least(p, q).name_id AS a",
        "greatest(p, q).name_id AS b",
        "least(p, q).markets AS markets",
        f"levenshtein(p.folded, q.folded, {_MAX_EDIT_DISTANCE}) AS name_edits",
    )
    return materialize(
        pairs.replace(-1, _MAX_EDIT_DISTANCE + 1, "name_edits").distinct(), "pairs"
    )


def _compare_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the comparison vector (``grades``) of each pair that shares a market."""
    size_diff_expr = (
        "CASE WHEN x.last < y.first THEN x.last_size - y.first_size"
        " WHEN y.last < x.first THEN y.last_size - x.first_size ELSE x.size - y.size END"
    )
    return (
        lookup_join(series.toDF("a", *_MARKET_KEYS, "x"), pairs, ["a"])
        .join(series.toDF("b", *_MARKET_KEYS, "y"), ["b", *_MARKET_KEYS])
        .groupBy("a", "b", "markets", "name_edits")
        .agg(
            F.expr(
                "sum(size(array_intersect(x.months, y.months)))"
                " / sum(least(size(x.months), size(y.months))) AS months_together"
            ),
            # Adding 1 to the denominator makes a single shared market weaker evidence than several.
            F.expr("1 - count(*) / (markets + 1) AS markets_apart"),
            F.expr(f"avg(abs({size_diff_expr})) AS size_step"),
            F.expr("abs(avg(x.rate - y.rate)) AS rate_step"),
            F.expr("abs(avg(x.complaints - y.complaints)) AS complaint_step"),
        )
        .select(
            "a",
            "b",
            F.array(*(comparison.grade() for comparison in _COMPARISONS)).alias(
                "grades"
            ),
        )
    )


def _assign_companies(members: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("a", "b")).toDF("name_id", "root")
    linked_names = (
        links.select(F.explode(F.array("a", "b")).alias("name_id"), "probability")
        .groupBy("name_id")
        .agg(F.max("probability").alias("link_probability"))
        .join(roots, "name_id", "left")
    )
    linked = lookup_join(
        members, materialize(linked_names, "linked-names"), ["name_id"], "left"
    )
    linked = linked.withColumn("company_id", F.coalesce("root", "name_id"))
    companies = linked.groupBy("company_id").agg(
        F.min_by("group_name", "group_id").alias("company_name"),
        F.count("*").alias("members"),
    )
    return lookup_join(
        linked, materialize(companies, "companies"), ["company_id"]
    ).select(
        "group_id",
        "group_name",
        "company_id",
        "company_name",
        "members",
        "link_probability",
    )


def _with_match_probability(pairs: DataFrame) -> DataFrame:
    """Add a match ``probability``, fitted on the driver from comparison vector counts (< 4,000 rows)."""
    vector_counts = sorted(pairs.groupBy("grades").count().collect())
    vectors = np.array([row["grades"] for row in vector_counts], dtype=int).reshape(
        -1, len(_COMPARISONS)
    )
    probabilities = _match_probabilities(
        vectors, np.array([row["count"] for row in vector_counts])
    )
    probability_lookup = pairs.sparkSession.createDataFrame(
        list(zip(vectors.tolist(), probabilities.tolist())),
        "grades array<int>, probability double",
    )
    return pairs.join(F.broadcast(probability_lookup), "grades")


def _match_probabilities(
    vectors: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> np.ndarray:
    """Estimate the match probability of each comparison vector by expectation maximization."""
    matches = non_matches = np.zeros(len(counts))
    for _ in range(iterations):
        odds = np.full(len(counts), (matches.sum() + 1) / (non_matches.sum() + 9))
        for comparison, levels in zip(_COMPARISONS, vectors.T):
            known = levels >= 0
            odds[known] *= _level_frequencies(
                levels[known], matches[known], comparison.if_same
            )
            odds[known] /= _level_frequencies(
                levels[known], non_matches[known], comparison.if_different
            )
        probabilities = odds / (1 + odds)
        matches = counts * probabilities
        non_matches = counts * (1 - probabilities)
    return probabilities


def _level_frequencies(
    levels: np.ndarray, weights: np.ndarray, prior: tuple[float, ...]
) -> np.ndarray:
    level_counts = np.bincount(levels, weights, minlength=len(prior)) + prior
    return level_counts[levels] / level_counts.sum()
