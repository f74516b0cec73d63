"""Emulate a row-by-row loader that matches names as patterns against dimensions as they grow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.model import MAX_SERVICE_LENGTH, StarSchema
from peermart.operators import staging
from peermart.operators.joins import lookup_join
from peermart.operators.loading import Load, prepare_load
from peermart.operators.ordering import first_row_per_key
from peermart.operators.patterns import resolve_in_sequence
from peermart.operators.staging import ARRIVAL_ORDER
from peermart.scratch import materialize


def prepare_replayed_load(staged: DataFrame, stored: StarSchema) -> Load:
    """Prepare a load in which each row gets or creates its service, month and group, in that order.

    Service codes are looked up once per batch as ``%code%``; group names are used as patterns
    unchanged, once per row. An unmatched pattern is inserted verbatim. An ambiguous or rejected
    lookup skips the row and its remaining lookups, but dimension members that the row has already
    created are not rolled back.
    """
    rows = materialize(staging.deduplicate_rows(staged), "staged")
    rows = staging.with_lookup_keys(rows).drop("service_key", "group_key")
    rows = rows.withColumn("is_sound", staging.is_well_formed())

    join_keys = ["batch_id", "service", "is_sound"]
    valid_rows = rows.filter("is_sound").select(*join_keys, *ARRIVAL_ORDER[1:])
    lookups = first_row_per_key(valid_rows, join_keys, ARRIVAL_ORDER).select(
        *join_keys,
        F.struct(*ARRIVAL_ORDER).alias("first_row"),
        F.concat(F.lit("%"), "service", F.lit("%")).alias("group_name"),
    )
    services = _lookup_dimension(
        lookups, stored.services, ["first_row"], "service", MAX_SERVICE_LENGTH
    )
    rows = lookup_join(
        rows, services.drop("first_row", "group_name"), join_keys, "left"
    )

    lookups = rows.filter("service_key IS NOT NULL").select(*ARRIVAL_ORDER)
    groups = _lookup_dimension(lookups, stored.groups, ARRIVAL_ORDER, "group")
    rows = rows.join(groups.drop(*ARRIVAL_ORDER[:-1]), "row_id", "left").drop(
        "is_sound"
    )

    validated = staging.with_validation_results(
        rows, refused_service="service_key IS NULL", refused_group="group_key IS NULL"
    )
    resolved_names = {
        "service": F.coalesce("service_key", "service"),
        "group_name": F.coalesce("group_key", "group_name"),
    }
    resolved = validated.withColumn("turn", F.struct(*ARRIVAL_ORDER)).withColumns(
        resolved_names
    )
    resolved = materialize(resolved, "replayed")
    return prepare_load(resolved, stored, ["turn"], creating="service_key IS NOT NULL")


def _lookup_dimension(
    lookups: DataFrame,
    dimension: DataFrame,
    order_by: Sequence[str],
    prefix: str,
    max_length: int | None = None,
) -> DataFrame:
    """Add ``<prefix>_key`` (member name), ``<prefix>_id`` (if stored) and ``<prefix>_matches``."""
    members = dimension.toDF("member_id", "group_name")
    resolved = materialize(
        resolve_in_sequence(lookups, members, order_by, max_length), "lookups"
    )
    ids = members.groupBy(F.col("group_name").alias("member_name"))
    ids = materialize(ids.agg(F.min("member_id").alias(f"{prefix}_id")), "member-ids")
    results = lookup_join(resolved, ids, ["member_name"], "left").selectExpr(
        *lookups.columns,
        f"member_name AS {prefix}_key",
        f"{prefix}_id",
        f"CASE status WHEN 'ambiguous' THEN 2 WHEN 'found' THEN 1 ELSE 0 END AS {prefix}_matches",
    )
    return materialize(results, "found")
