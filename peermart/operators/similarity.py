"""Edit-distance similarity join on names, using blocking to avoid comparing all pairs.

If a name is split into k + 1 segments, k edits leave at least one segment unchanged and close to
its original position. Only names that share such a segment need to be compared (Li, Deng, Wang and
Feng, "Pass-Join", VLDB 2011).

A frequent segment, such as "telecom", produces an oversized block. Removing it from two similar
names leaves them within k edits, so oversized blocks are split again on the remaining characters,
as long as that does not add too many comparisons. Blocks that remain oversized are salted to spread
them across tasks. The largest are instead blocked on variants with k wildcards, which only similar
names share. There are no false negatives, regardless of name length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.operators.components import connected_components
from peermart.operators.joins import lookup_join, repartition_small_input
from peermart.operators.star import facts_per_group
from peermart.scratch import materialize, materialize_with_count
from peermart.session import shuffle_partitions

# A block is oversized if it needs more comparisons than this.
BLOCK_COMPARISONS = 20_000

# Maximum ratio of comparisons after a split to before it. The margin allows splits that only
# remove a common segment.
_MAX_GROWTH_FACTOR = 1.25

_ENTRY_COLUMNS = ["name", "is_pivot", "surplus", "rest", "block"]


def find_similar_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return each similar pair once as name_a, name_b, distance. ``name`` must be unique."""
    return (
        candidate_pairs(names, max_distance)
        .selectExpr(
            "name_a",
            "name_b",
            f"levenshtein(name_a, name_b, {max_distance}) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )


def candidate_pairs(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate the candidate pairs (name_a, name_b) to compare. May contain duplicates."""
    blocks = _build_candidate_blocks(names, max_edits)
    pivots = blocks.filter("is_pivot").selectExpr("block", "name AS name_a")
    probes = blocks.filter("is_other").selectExpr("block", "name AS name_b")
    is_ordered = "(length(name_a), name_a) < (length(name_b), name_b)"
    return pivots.join(probes, "block").filter(is_ordered).drop("block")


def _build_candidate_blocks(names: DataFrame, max_edits: int) -> DataFrame:
    """Assign names to blocks that are cheap to compare, so that any two similar names share one.

    Each name has one *pivot* entry, which determines the segment boundaries, and one probe entry
    for each possible length difference (``surplus``) over a pivot. The initial blocking key is the
    pivot length.
    """
    roles = ", ".join(
        ["struct(true, 0)", *(f"struct(false, {n})" for n in range(max_edits + 1))]
    )
    entries = repartition_small_input(names).selectExpr(
        "name", f"inline(array({roles})) AS (is_pivot, surplus)"
    )
    entries = entries.selectExpr(
        "*", "name AS rest", "bigint(length(name) - surplus) AS block"
    )
    entries = materialize(
        _split_blocks_by_segment(entries, max_edits).select(_ENTRY_COLUMNS),
        "name-blocks",
    )
    small_blocks = []
    unsplit_blocks = []
    while True:
        oversized = _block_sizes(entries).filter(f"comparisons > {BLOCK_COMPARISONS}")
        oversized, oversized_count = materialize_with_count(oversized, "crowded")
        if not oversized_count:
            break
        with_sizes = lookup_join(entries, oversized, ["block"], "left")
        small_blocks.append(
            with_sizes.filter("comparisons IS NULL").select(_ENTRY_COLUMNS)
        )
        parents = materialize(
            _strip_common_affixes(with_sizes.filter("pivots > 0")), "name-blocks"
        )
        children = materialize(
            _split_blocks_by_segment(parents, max_edits).distinct(), "name-blocks"
        )
        to_split = materialize(
            _blocks_to_split(parents, children, max_edits), "worth-cutting"
        )
        unsplit_blocks.append(lookup_join(parents, to_split, ["block"], "left_anti"))
        entries = lookup_join(
            children, to_split.toDF("parent"), ["parent"], "left_semi"
        )
    finalized = reduce(DataFrame.union, [*small_blocks, entries.select(_ENTRY_COLUMNS)])
    finalized = finalized.selectExpr(
        "block", "name", "is_pivot", "NOT is_pivot AS is_other"
    )
    if not unsplit_blocks:
        return finalized
    columns = ["block", "name", "is_pivot", "others", "comparisons", "pivot_length"]
    remaining = materialize(
        reduce(DataFrame.union, (df.select(columns) for df in unsplit_blocks)), "uncut"
    )
    return finalized.union(_split_oversized_blocks(remaining, max_edits))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all names in a block. Edit distances are unchanged."""

    def prefix_length(expr: str) -> str:
        """Build SQL for the common prefix length. Comparing the min and max values is enough."""
        is_shared = f"n -> left(min({expr}), n) = left(max({expr}), n)"
        return f"array_max(filter(sequence(0, min(length(rest))), {is_shared}))"

    affix_lengths = entries.groupBy("block").agg(
        F.expr(f"{prefix_length('rest')} AS head"),
        F.expr(
            f"least({prefix_length('reverse(rest)')}, min(length(rest)) - {prefix_length('rest')}) AS tail"
        ),
    )
    trimmed = F.expr("substring(rest, head + 1, length(rest) - head - tail)")
    joined = lookup_join(entries, materialize(affix_lengths, "common-ends"), ["block"])
    return joined.withColumn("rest", trimmed).drop("head", "tail")


def _split_oversized_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Salt each block, or use wildcard blocking if a name has fewer variants than candidates."""
    variant_count = f"pow(2 * pivot_length + 1, {max_edits}) / factorial({max_edits})"
    wildcard_names = (
        entries.filter(f"others > {variant_count}").select("name").distinct()
    )
    salt_count = f"ceil(comparisons / {BLOCK_COMPARISONS})"
    salt = f"explode(if(is_pivot, array(pmod(xxhash64(name), {salt_count})), sequence(0, {salt_count} - 1)))"
    salted = (
        entries.filter(f"others <= {variant_count}")
        .selectExpr("*", f"{salt} AS tile")
        .selectExpr("xxhash64(block, tile)", "name", "is_pivot", "NOT is_pivot")
    )
    return salted.union(
        _wildcard_blocks(wildcard_names, max_edits).selectExpr(
            "block", "name", "true", "true"
        )
    )


def _wildcard_blocks(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate a blocking key for each placement of ``max_edits`` wildcards in a name.

    A wildcard either replaces a character or is inserted. This covers substitutions, insertions
    and deletions, so similar names share at least one key.
    """
    rows = names.repartition(shuffle_partitions(names.sparkSession), "name")
    rows = rows.selectExpr("name", "name AS rest", "0L AS block")
    for _ in range(max_edits):
        rows = rows.selectExpr(
            "*", "explode(sequence(0, 2 * length(rest))) AS blank"
        ).selectExpr(
            "name",
            "substring(rest, int((blank + 1) DIV 2) + 1) AS rest",
            "xxhash64(block, left(rest, int(blank DIV 2))) AS block",
        )
    return rows.selectExpr("name", "xxhash64(block, rest) AS block")


def _split_blocks_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a child block for every segment that could be unchanged.

    Some segment i has at most i edits before it and ``max_edits - i`` after it, which bounds its
    offset in the other name.
    """
    segment_shifts = ", ".join(
        f"struct({segment}, {shift})"
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.selectExpr(
            "*",
            "length(rest) - surplus AS span",
            f"inline(array({segment_shifts})) AS (piece, shift)",
        )
        .filter(f"if(is_pivot, shift = 0, abs(surplus - shift) <= {max_edits} - piece)")
        .selectExpr(
            "*",
            f"int(piece * span DIV {max_edits + 1}) + shift AS start",
            f"int((piece + 1) * span DIV {max_edits + 1}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= span + surplus")
        .selectExpr(
            "name",
            "is_pivot",
            "surplus",
            "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
            "xxhash64(block, piece, substring(rest, start + 1, stop - start)) AS child",
            "block AS parent",
        )
        .withColumnRenamed("child", "block")
    )


def _block_sizes(entries: DataFrame, *by: str) -> DataFrame:
    """Compute block sizes. Assume at least one pivot, so large blocks with none get dropped."""
    blocks = entries.groupBy(*by, "block").agg(
        F.expr("count_if(is_pivot) AS pivots"),
        F.expr("count_if(NOT is_pivot) AS others"),
        F.expr("min(length(rest) - surplus) AS letters_left"),
        F.expr("min(length(name) - surplus) AS pivot_length"),
    )
    return blocks.withColumn(
        "comparisons", F.expr("double(greatest(pivots, 1)) * others")
    )


def _blocks_to_split(
    parents: DataFrame, children: DataFrame, max_edits: int
) -> DataFrame:
    """Select the blocks that can be split without exceeding ``_MAX_GROWTH_FACTOR``.

    Segments must have at least two characters, or most pairs would end up in several blocks.
    """
    split_costs = (
        _block_sizes(children, "parent")
        .groupBy(F.col("parent").alias("block"))
        .agg(F.expr("sum(double(pivots) * others) AS afterwards"))
    )
    splittable = _block_sizes(parents).filter(f"letters_left >= {2 * (max_edits + 1)}")
    within_growth_limit = f"afterwards <= {_MAX_GROWTH_FACTOR} * comparisons"
    return (
        splittable.join(split_costs, "block")
        .filter(within_growth_limit)
        .select("block")
    )


def similar_members(groups: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return pairs of members whose lowercased names are equal or similar, lower id first."""
    members = groups.selectExpr(
        "lower(group_name) AS name", "struct(group_id, group_name)"
    )
    names = members.groupBy("name").count()
    duplicate_names = names.filter("count > 1")
    exact_matches = duplicate_names.selectExpr(
        "name AS name_a", "name AS name_b", "0 AS distance"
    )
    name_pairs = materialize(
        find_similar_names(names.select("name"), max_distance).unionByName(
            exact_matches
        ),
        "near",
    )
    with_member_a = materialize(
        lookup_join(members.toDF("name_a", "a"), name_pairs, ["name_a"]), "half-pairs"
    )
    return (
        lookup_join(
            repartition_small_input(with_member_a),
            members.toDF("name_b", "b"),
            ["name_b"],
        )
        .filter("distance > 0 OR a.group_id < b.group_id")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "distance")
        .selectExpr(
            "a.group_id AS group_id_a",
            "b.group_id AS group_id_b",
            "a.group_name AS name_a",
            "b.group_name AS name_b",
            "distance",
        )
    )


def spelling_clusters(
    groups: DataFrame, facts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each member's cluster (connected component of similar names) and the cluster size.

    The graph has one node per distinct name, so members with the same name add no edges.
    """
    members = groups.withColumn("name", F.lower("group_name"))
    name_pairs = find_similar_names(members.select("name").distinct(), max_distance)
    roots = connected_components(name_pairs.select("name_a", "name_b")).toDF(
        "name", "root"
    )
    clustered = (
        lookup_join(members, roots, ["name"], "left")
        .join(facts_per_group(facts), "group_id", "left")
        .select(
            "group_id", "group_name", "facts", F.coalesce("root", "name").alias("root")
        )
    )
    clustered = materialize(clustered, "clustered")
    clusters = clustered.groupBy("root").agg(
        F.min("group_id").alias("cluster_id"),
        F.min_by("group_name", "group_id").alias("cluster_name"),
        F.count("*").alias("members"),
        F.zeroifnull(F.sum("facts")).alias("cluster_facts"),
    )
    return lookup_join(clustered.select("group_id", "root"), clusters, ["root"]).drop(
        "root"
    )
