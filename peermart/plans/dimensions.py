"""Jobs that look up, create, compare and merge dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.model import FACTS
from peermart.operators import members, patterns, repairs, similarity, staging
from peermart.operators.star import facts_per_group, max_id
from peermart.scratch import output_folder
from peermart.sources.mart import Mart
from peermart.sources.tables import read_star, read_table


def extend_month_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add staged months to a copy of the month dimension and return it with staged row counts."""
    months = read_table(spark, data_dir, "dim_month")
    staged = staging.well_formed_rows(read_table(spark, data_dir, "staged_metrics"))
    new_months = members.missing_months(staged, months, staging.ARRIVAL_ORDER)
    extended = _write_extended_dimension(months, new_months, output)
    staged_counts = staged.groupBy("period").agg(
        F.count_distinct("row_id").alias("staged_rows")
    )
    return extended.join(staged_counts, "period", "left").select(
        "period",
        "year",
        "month",
        (F.col("month_id") > max_id(months, "month_id")).alias("is_new"),
        F.zeroifnull("staged_rows").alias("staged_rows"),
        "month_id",
    )


def extend_group_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each staged name to an existing or new member in a copy of the group dimension."""
    groups = read_table(spark, data_dir, "dim_group")
    staged = staging.well_formed_rows(read_table(spark, data_dir, "staged_metrics"))
    new_groups = members.missing_groups(staged, groups, staging.ARRIVAL_ORDER)
    extended = _write_extended_dimension(groups, new_groups, output)
    staged_names = staged.select("group_name").distinct()
    return members.resolve_groups(staged_names, extended, max_id(groups, "group_id"))


def _write_extended_dimension(
    dimension: DataFrame, new_members: DataFrame, output: str | None
) -> DataFrame:
    spark = dimension.sparkSession
    output_dir = output_folder(spark, output, "dimension")
    dimension.write.parquet(output_dir)
    new_members.write.mode("append").parquet(output_dir)
    return spark.read.schema(dimension.schema).parquet(output_dir)


def resolve_service_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each batch's service codes by substring match against existing service names."""
    service_codes = (
        read_table(spark, data_dir, "staged_metrics")
        .filter("service IS NOT NULL")
        .groupBy("batch_id", "service")
        .agg(F.count_distinct("row_id").alias("staged_rows"))
    )
    return members.resolve_services(
        service_codes, read_table(spark, data_dir, "dim_service")
    ).select(
        "batch_id",
        "service",
        "matches",
        "status",
        "service_id",
        "stored_name",
        "staged_rows",
    )


def resolve_group_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged group name as a wildcard pattern against the existing members."""
    staged = read_table(spark, data_dir, "staged_metrics")
    return patterns.resolve_patterns(staged, read_table(spark, data_dir, "dim_group"))


def load_groups_by_running_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged rows to members like a row-by-row wildcard loader, to validate a migration."""
    staged = staging.well_formed_rows(read_table(spark, data_dir, "staged_metrics"))
    deduplicated = staged.select(*staging.ARRIVAL_ORDER).distinct()
    groups = read_table(spark, data_dir, "dim_group")
    resolved = patterns.resolve_in_sequence(deduplicated, groups, staging.ARRIVAL_ORDER)
    return resolved.select("row_id", "status", "member_name")


def similar_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all member pairs whose names are within an edit distance of two, ignoring case."""
    return similarity.similar_members(read_table(spark, data_dir, "dim_group"))


def cluster_group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members transitively by name similarity and count the facts in each cluster."""
    star = read_star(spark, data_dir)
    return similarity.spelling_clusters(star.groups, star.facts)


def merge_duplicate_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """In a copy of the mart, merge members that differ only in case, accents or whitespace.

    Returns each original member's surviving member and its fact counts before and after the merge.
    """
    star = read_star(spark, data_dir)
    mart = Mart.copy_of(star, output)
    return (
        repairs.merge_groups(mart)
        .join(facts_per_group(star.facts, "facts_before"), "group_id", "left")
        .join(facts_per_group(mart.read(FACTS), "facts_after"), "group_id", "left")
        .fillna(0)
    )
