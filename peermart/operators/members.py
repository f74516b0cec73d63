"""Look up dimension members for incoming names and create any that are missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.functions.text import sql_string_literal, substrings
from peermart.model import GROUPS, MONTHS, Table
from peermart.operators.joins import lookup_join, small_lookup_join
from peermart.operators.ordering import first_row_per_key, with_global_row_number
from peermart.operators.star import max_id, with_service
from peermart.scratch import materialize

# Up to this many service names are inlined in the query plan to avoid a lookup join.
INLINE_SERVICES = 32


def with_service_matches(rows: DataFrame, services: DataFrame) -> DataFrame:
    """Add the count and lowest service_id of the services whose name contains ``service_key``."""
    names = services.select("service_id", F.lower("service").alias("name")).dropna(
        subset="name"
    )
    inline_names = names.limit(INLINE_SERVICES + 1).collect()
    if len(inline_names) > INLINE_SERVICES:
        matched = small_lookup_join(
            rows, _match_service_codes(rows, names), ["service_key"], "left"
        )
        return matched.fillna({"service_matches": 0})
    cases = [
        (f"contains({sql_string_literal(name)}, service_key)", key)
        for key, name in sorted(inline_names)
    ]
    count_sql = " + ".join(
        ["0L", *(f"if({condition}, 1, 0)" for condition, _ in cases)]
    )
    ids_sql = "".join(f"if({condition}, {key}L, NULL), " for condition, key in cases)
    return rows.selectExpr(
        "*",
        f"{count_sql} AS service_matches",
        f"coalesce({ids_sql}bigint(NULL)) AS service_id",
    )


def _match_service_codes(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Match distinct service codes by equi-joining them to name substrings of the same length."""
    codes = materialize(rows.select("service_key").dropna().distinct(), "service-codes")
    code_lengths = codes.select(F.collect_set(F.length("service_key"))).scalar()
    name_substrings = (
        names.withColumn("sizes", code_lengths)
        .withColumn("size", F.explode("sizes"))
        .withColumn("service_key", F.explode(substrings(F.col("name"), F.col("size"))))
    )
    matches = name_substrings.join(codes, "service_key", "left_semi").groupBy(
        "service_key"
    )
    aggregates = F.count("*").alias("service_matches"), F.min("service_id").alias(
        "service_id"
    )
    return materialize(matches.agg(*aggregates), "service-matches")


def group_matches(groups: DataFrame) -> DataFrame:
    """Return the member count and lowest group_id for each lowercased group name."""
    return groups.groupBy(F.lower("group_name").alias("group_key")).agg(
        F.count("*").alias("group_matches"), F.min("group_id").alias("group_id")
    )


def match_status(count_column: str = "matches", absent: str = "new") -> Column:
    """Return ``found`` for one match, ``ambiguous`` for several, otherwise the ``absent`` value."""
    count = F.col(count_column)
    return F.when(count == 1, "found").when(count > 1, "ambiguous").otherwise(absent)


def resolve_services(codes: DataFrame, services: DataFrame) -> DataFrame:
    """Add matches, status, service_id and stored_name to rows that have a ``service`` code."""
    names = services.withColumnRenamed("service", "stored_name")
    keyed = codes.withColumn("service_key", F.lower("service"))
    resolved = (
        with_service_matches(keyed, services)
        .withColumnRenamed("service_matches", "matches")
        .withColumn("status", match_status())
        .withColumn("service_id", F.expr("if(matches = 1, service_id, NULL)"))
    )
    return with_service(resolved, names, "left").select(
        *codes.columns, "matches", "status", "service_id", "stored_name"
    )


def missing_months(
    rows: DataFrame, months: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build members for periods missing from the dimension, with IDs in first-seen ``order``."""
    absent = rows.join(F.broadcast(months.select("period")), "period", "left_anti")
    return _assign_member_ids(absent, "period", order, MONTHS, months)


def missing_groups(
    rows: DataFrame, groups: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Build members for names missing from the dimension (ignoring case), spelled as first seen."""
    absent = lookup_join(rows, group_matches(groups), ["group_key"], "left_anti")
    return _assign_member_ids(absent, "group_key", order, GROUPS, groups)


def _assign_member_ids(
    absent: DataFrame,
    key: str,
    order: Sequence[str],
    table: Table,
    dimension: DataFrame,
) -> DataFrame:
    columns = dict.fromkeys([key, *order, *table.columns[1:]])
    new_members = with_global_row_number(
        first_row_per_key(absent.select(*columns), [key], order), order, "place"
    )
    member_id = F.col("place") + max_id(dimension, table.id_column)
    return new_members.withColumn(table.id_column, member_id).select(*table.columns)


def resolve_groups(
    group_names: DataFrame, groups: DataFrame, last_stored_id: int
) -> DataFrame:
    """Resolve each distinct ``group_name`` to a member and status. ``groups`` includes new members."""
    members = groups.groupBy(F.lower("group_name").alias("group_key")).agg(
        F.expr("if(count(*) = 1, min(group_name), NULL) AS member_name"),
        F.expr("if(count(*) = 1, min(group_id), NULL) AS group_id"),
        F.count_if(F.col("group_id") <= last_stored_id).alias("stored_matches"),
    )
    keyed = group_names.withColumn("group_key", F.lower("group_name"))
    return lookup_join(keyed, members, ["group_key"]).select(
        "group_name",
        match_status("stored_matches", absent="created").alias("status"),
        "member_name",
        F.expr("if(stored_matches = 1, group_id, NULL) AS stored_id"),
        "group_id",
    )
