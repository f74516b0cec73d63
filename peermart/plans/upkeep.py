"""Jobs that create, validate, repair and export the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from peermart.model import MART_TABLES, Table
from peermart.operators import constraints, repairs
from peermart.operators.star import denormalize_facts
from peermart.scratch import output_folder
from peermart.sources import wide_csv
from peermart.sources.folders import write_table
from peermart.sources.mart import Mart
from peermart.sources.tables import read_star, read_table


def create_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create and populate a mart, rerun its DDL, and return each column's type and row counts."""
    mart = Mart.copy_of(read_star(spark, data_dir), output).declare()
    return reduce(
        DataFrame.unionByName, (_describe_table(mart, table) for table in MART_TABLES)
    )


def _describe_table(mart: Mart, table: Table) -> DataFrame:
    df = mart.spark.table(mart.name_of(table.name))
    stack_args = ", ".join(
        f"'{name}', '{sql_type}', count({name})" for name, sql_type in df.dtypes
    )
    column_stats = df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS table_rows",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, filled_rows)",
    )
    return column_stats.select(
        "table_name", "column_name", "data_type", "table_rows", "filled_rows"
    )


def check_mart_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the mart's not-null, unique, length and foreign key constraints."""
    return constraints.check_mart(read_star(spark, data_dir))


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact references, such as those left by failed loads."""
    return constraints.find_unused_members(read_star(spark, data_dir))


def check_rates_against_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rates that are out of range or inconsistent with their underlying counts."""
    return constraints.find_implausible_rates(
        read_table(spark, data_dir, "fact_performance")
    )


def deduplicate_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate facts, keeping the last loaded row per grain key and quarantining the rest."""
    facts = read_table(spark, data_dir, "fact_performance")
    return repairs.write_deduplicated(
        facts, output_folder(spark, output, "deduplicated")
    )


def export_flat_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized fact table with month, service and group attributes."""
    flat_facts = denormalize_facts(read_star(spark, data_dir))
    return write_table(flat_facts, output_folder(spark, output, "flat-facts"))


def export_wide_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the mart as wide CSV sheets per year and service, and read them back."""
    labels = read_table(spark, data_dir, "metric_labels")
    output_dir = output_folder(spark, output, "sheets")
    wide_csv.write_sheets(read_star(spark, data_dir), labels, output_dir)
    return wide_csv.read_written_sheets(spark, output_dir)
