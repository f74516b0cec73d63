"""Look up names as wildcard patterns without cross-joining patterns and dimension members.

In a pattern, ``%`` matches any text, ``_`` matches one character, and a backslash escapes the next
character. Matching is case-insensitive.

Each member has two join keys, called *targets*: its lowercased name and that name's length.
Wildcard-only patterns match on length, so even ``%`` yields a few rows rather than one per member.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions import text
from peermart.operators.joins import lookup_join, repartition_small_input
from peermart.operators.members import match_status
from peermart.operators.ordering import with_global_row_number, top_rows_per_key
from peermart.scratch import materialize, materialize_with_count

# Names are indexed by n-grams of these sizes. Longer n-grams are more selective.
_ANCHOR_SIZES = (1, 2, 4, 8, 16)

# Patterns that share their rarest anchors form a block. Blocks are split by the next rarest anchor
# until they contain at most this many patterns or the patterns run out of anchors.
PATTERNS_PER_BLOCK = 8
_MAX_ANCHORS = 8

_AGE_ORDER = ["since", "group_name"]


def with_match_targets(members: DataFrame) -> DataFrame:
    """Explode each row into two, with the name target and length target of its ``group_name``."""
    key = F.lower("group_name")
    targets = F.array(_name_target(key), _length_target(F.length(key)))
    return members.withColumn("target", F.explode(targets))


def _name_target(key: Column) -> Column:
    return F.concat(F.lit("="), key)


def _length_target(length: Column) -> Column:
    return length.cast("string")


def find_matching_targets(patterns: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct matching pairs of ``pattern`` and ``target``.

    Both inputs need a ``group_name`` column; patterns are its lowercased values. Some returned
    targets may not belong to any member.
    """
    pattern = F.col("pattern")
    patterns = patterns.select(F.lower("group_name").alias("pattern"))
    patterns = patterns.filter(text.is_complete_pattern(pattern))
    names = members.select(F.lower("group_name").alias("name"))
    has_literal = pattern.rlike("[^%_]")
    literal_patterns = patterns.filter(~text.has_wildcard(pattern)).distinct()
    wildcard_patterns = patterns.filter(text.has_wildcard(pattern)).distinct()
    return (
        literal_patterns.withColumn("target", _name_target(text.unescape(pattern)))
        .unionByName(
            _match_patterns_by_anchor(
                wildcard_patterns.filter(has_literal), names.distinct()
            )
        )
        .unionByName(_match_by_length(wildcard_patterns.filter(~has_literal), names))
    )


def _match_by_length(patterns: DataFrame, names: DataFrame) -> DataFrame:
    min_length = text.min_match_length(F.col("pattern"))
    max_name_length = names.select(F.max(F.length("name"))).scalar()
    max_length = F.greatest(
        min_length, F.when(F.col("pattern").contains("%"), max_name_length)
    )
    return (
        patterns.withColumn("lengths", F.sequence(min_length, max_length))
        .select("pattern", F.explode("lengths").alias("length"))
        .select("pattern", _length_target(F.col("length")).alias("target"))
    )


def _match_patterns_by_anchor(patterns: DataFrame, names: DataFrame) -> DataFrame:
    return (
        candidate_matches(patterns, names)
        .filter(F.rlike("name", "regex"))
        .select("pattern", _name_target(F.col("name")).alias("target"))
        .distinct()
    )


def candidate_matches(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each ``pattern`` and its ``regex`` with every candidate ``name``, blocking on anchors.

    An *anchor* is a literal substring of a pattern. For patterns without ``%``, it also encodes its
    position and the name's length. A candidate must contain the pattern's rarest anchors, meet its
    minimum length and pass its character bitmask check.
    """
    names = repartition_small_input(names)
    pending_patterns = _with_ranked_anchors(patterns, names).withColumn(
        "block", F.lit(0).cast("long")
    )
    name_index = names.withColumn("has", text.character_bitmask(F.col("name")))
    name_index = name_index.withColumn("block", F.lit(0).cast("long"))
    candidates = []
    for depth in range(_MAX_ANCHORS):
        pending_patterns = pending_patterns.withColumn(
            "block", F.xxhash64("block", F.col("anchors")[depth])
        )
        pending_patterns = materialize(pending_patterns, "anchored")
        block_sizes, n_oversized = materialize_with_count(
            pending_patterns.groupBy("block").count(),
            "pattern-blocks",
            f"count > {PATTERNS_PER_BLOCK}",
        )
        name_index = _with_name_ngrams(name_index)
        name_index = name_index.withColumn("block", F.xxhash64("block", "anchor")).drop(
            "anchor"
        )
        if not n_oversized:
            candidates.append(lookup_join(name_index, pending_patterns, ["block"]))
            break
        name_index = lookup_join(name_index, block_sizes, ["block"]).distinct()
        name_index = materialize(name_index, "anchor-holders")
        should_split = f"count > {PATTERNS_PER_BLOCK} AND size(anchors) > {depth + 1}"
        with_block_size = lookup_join(pending_patterns, block_sizes, ["block"])
        ready_patterns = materialize(
            with_block_size.filter(f"NOT ({should_split})").drop("count"), "settled"
        )
        candidates.append(
            lookup_join(name_index.drop("count"), ready_patterns, ["block"])
        )
        pending_patterns = with_block_size.filter(should_split).drop("count")
        name_index = name_index.filter(f"count > {PATTERNS_PER_BLOCK}").drop("count")
    prefilter = "length(name) >= shortest AND has & needs = needs"
    candidate_pairs = reduce(DataFrame.unionByName, candidates)
    return candidate_pairs.filter(prefilter).select("pattern", "regex", "name")


def _with_ranked_anchors(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Add each pattern's rarest anchors, regex, minimum match length and character bitmask."""
    pattern_anchors = materialize(_pattern_anchors(patterns), "anchor-options")
    distinct_anchors = pattern_anchors.select("anchor").distinct()
    occurrences = lookup_join(
        _with_name_ngrams(names).select("anchor"),
        distinct_anchors,
        ["anchor"],
        "left_semi",
    )
    by_frequency = F.sort_array(
        F.collect_set(F.struct(F.zeroifnull("count"), "anchor"))
    )
    return (
        lookup_join(
            pattern_anchors, occurrences.groupBy("anchor").count(), ["anchor"], "left"
        )
        .groupBy("pattern")
        .agg(F.slice(by_frequency["anchor"], 1, _MAX_ANCHORS).alias("anchors"))
        .withColumn("regex", text.pattern_regex(F.col("pattern")))
        .withColumn("shortest", text.min_match_length(F.col("pattern")))
        .withColumn(
            "needs", text.character_bitmask(text.literal_text(F.col("pattern")))
        )
    )


def _pattern_anchors(patterns: DataFrame) -> DataFrame:
    """Build anchors from the longest indexed n-grams in each literal segment of each pattern."""
    sizes = F.lit(list(_ANCHOR_SIZES))
    token_offset = F.length(
        text.unescape(F.expr("array_join(slice(tokens, 1, place), '')"))
    )
    literal_segments = (
        patterns.withColumn(
            "tokens", text.pattern_tokens(_add_boundary_markers("pattern"))
        )
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .filter("token NOT IN ('%', '_')")
        .withColumns({"source": text.unescape(F.col("token")), "before": token_offset})
        .withColumn(
            "size",
            F.array_max(F.filter(sizes, lambda size: size <= F.length("source"))),
        )
    )
    length = text.min_match_length(_add_boundary_markers("pattern"))
    positional_hash = F.xxhash64("piece", F.col("before") + F.col("start"), length)
    anchor = F.when(F.array_contains("tokens", "%"), F.xxhash64("piece")).otherwise(
        positional_hash
    )
    return _explode_ngrams(literal_segments).select("pattern", anchor.alias("anchor"))


def _with_name_ngrams(names: DataFrame) -> DataFrame:
    """Emit two anchors per indexed n-gram of a name: one position-independent, one positional."""
    sized = names.withColumn("size", F.explode(F.lit(list(_ANCHOR_SIZES))))
    anchors = F.array(
        F.xxhash64("piece"), F.xxhash64("piece", "start", F.length("source"))
    )
    ngrams = _explode_ngrams(sized.withColumn("source", _add_boundary_markers("name")))
    return ngrams.select(*names.columns, F.explode(anchors).alias("anchor"))


def _add_boundary_markers(column: str) -> Column:
    """Add start and end markers so that prefix and suffix n-grams match only at that boundary."""
    return F.concat(F.lit("^"), column, F.lit("$"))


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("length(source) >= size")
        .withColumn("start", F.expr("explode(sequence(1, length(source) - size + 1))"))
        .withColumn("piece", F.expr("substring(source, start, size)"))
    )


def pattern_matches(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Like ``members.group_matches``, but treat the rows' names as patterns and add stored_name."""
    per_target = (
        with_match_targets(groups)
        .groupBy("target")
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct(*groups.columns)).alias("member"),
        )
    )
    return (
        find_matching_targets(rows, groups)
        .join(per_target, "target")
        .groupBy(F.col("pattern").alias("group_key"))
        .agg(
            F.sum("members").alias("group_matches"),
            F.min("member")["group_id"].alias("group_id"),
            F.min("member")["group_name"].alias("stored_name"),
        )
    )


def distinct_group_names(rows: DataFrame) -> DataFrame:
    return materialize(rows.select("group_name").dropna().distinct(), "spellings")


def resolve_patterns(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the match count per distinct ``group_name``, and the member if the match is unique."""
    group_names = distinct_group_names(rows).withColumn(
        "group_key", F.lower("group_name")
    )
    return (
        group_names.join(pattern_matches(group_names, groups), "group_key", "left")
        .withColumn("matches", F.zeroifnull("group_matches"))
        .select(
            "group_name",
            "matches",
            match_status().alias("status"),
            F.expr("if(matches = 1, group_id, NULL) AS group_id"),
            F.expr("if(matches = 1, stored_name, NULL) AS stored_name"),
        )
    )


def resolve_in_sequence(
    rows: DataFrame,
    groups: DataFrame,
    order: Sequence[str],
    max_length: int | None = None,
) -> DataFrame:
    """Simulate a row-by-row loader that looks up each name and inserts it if there is no match.

    Adds ``status`` (found, ambiguous, created or refused) and ``member_name`` to each row. An
    unmatched name is refused if it is already stored or longer than ``max_length``. Members are
    never deleted, so a row's status follows from when its first two matches were created.
    """
    rows = with_global_row_number(rows, order, "turn")
    first_seen = rows.groupBy("group_name").agg(F.min("turn").alias("since"))
    group_names = materialize(first_seen, "spellings")
    stored = groups.select("group_name", F.lit(0).cast("bigint").alias("since"))
    stored_matches = materialize(
        _oldest_matches(find_matching_targets(group_names, stored), stored),
        "old-matches",
    )

    def filter_by_stored_matches(fewer_than: int) -> DataFrame:
        is_nth_match = (F.lower("group_name") == F.col("pattern")) & (
            F.col("place") == fewer_than
        )
        return group_names.join(
            stored_matches.select("pattern", "place"), is_nth_match, "left_anti"
        )

    # Only names with no stored match can be created; new members affect only those with under two.
    candidates = filter_by_stored_matches(1).join(stored, "group_name", "left_anti")
    if max_length is not None:
        candidates = candidates.filter(F.length("group_name") <= max_length)
    candidates, count = materialize_with_count(candidates, "unstored")
    pairs = materialize(
        find_matching_targets(filter_by_stored_matches(2), candidates), "pattern-pairs"
    )
    created = _resolve_new_member_names(candidates, count, pairs)
    matches = stored_matches.unionByName(_oldest_matches(pairs, created)).drop("place")
    earliest_matches = (
        top_rows_per_key(matches, ["pattern"], _AGE_ORDER, 2, "place")
        .groupBy("pattern")
        .agg(
            F.min("since").alias("first_match"),
            F.expr("max(since) FILTER (WHERE place = 2) AS second_match"),
            F.min_by("group_name", "place").alias("first_name"),
        )
    )
    keyed = rows.withColumn("pattern", F.lower("group_name"))
    insert_flags = created.select(
        F.col("since").alias("turn"), F.lit(True).alias("creates")
    )
    status = (
        F.when(F.col("creates"), "created")
        .when(F.col("second_match") < F.col("turn"), "ambiguous")
        .when(F.col("first_match") < F.col("turn"), "found")
        .otherwise("refused")
    )
    member_name = (
        "CASE status WHEN 'created' THEN group_name WHEN 'found' THEN first_name END"
    )
    return (
        lookup_join(
            keyed,
            materialize(earliest_matches, "pattern-timelines"),
            ["pattern"],
            "left",
        )
        .join(insert_flags, "turn", "left")
        .withColumn("status", status)
        .selectExpr(
            *rows.drop("turn").columns, "status", f"{member_name} AS member_name"
        )
    )


def _oldest_matches(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the two oldest matching members per pattern, with their rank in ``place``."""
    oldest = top_rows_per_key(
        with_match_targets(members), ["target"], _AGE_ORDER, 2, "place"
    )
    return top_rows_per_key(
        pairs.join(oldest, "target").drop("target"), ["pattern"], _AGE_ORDER, 2, "place"
    )


def _resolve_new_member_names(
    candidates: DataFrame, size: int, pairs: DataFrame
) -> DataFrame:
    """Return which of the ``size`` candidates become members: those that match no older member.

    The rule is recursive, so it is solved by fixed-point iteration. Starting from all candidates,
    passes alternately underestimate and overestimate the result. Each pass resolves one link of the
    longest dependency chain, and the result is exact once consecutive estimates are equal in size.
    """

    def find_unmatched(members: DataFrame) -> tuple[DataFrame, int]:
        first_seen = (
            with_match_targets(members)
            .groupBy("target")
            .agg(F.min("since").alias("oldest"))
        )
        matches = (
            pairs.join(first_seen, "target")
            .groupBy("pattern")
            .agg(F.min("oldest").alias("oldest"))
        )
        has_older_match = (F.lower("group_name") == F.col("pattern")) & (
            F.col("oldest") < F.col("since")
        )
        return materialize_with_count(
            candidates.join(matches, has_older_match, "left_anti"), "unmatched"
        )

    created, previous_size = candidates, None
    while size != previous_size:
        previous_size = size
        created, size = find_unmatched(created)
    return created
