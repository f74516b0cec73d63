"""Export the mart as wide, semicolon-delimited sheets using Spark's built-in CSV writer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.model import GROUP_HEADER, LABEL_HEADER, METRIC_NAMES, StarSchema
from peermart.operators.star import join_dimensions
from peermart.session import run_concurrently
from peermart.sources.folders import make_folder

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

# Escape quotes only by doubling them, and preserve leading and trailing whitespace in names.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SHEET_SCHEMA = (
    "area_id bigint, group_id bigint, group_name string, label string, "
    + ", ".join(f"{column} string" for column in MONTH_COLUMNS)
)


def build_sheet_rows(star: StarSchema, labels: DataFrame) -> DataFrame:
    """Pivot a year's latest facts to monthly string columns per service, area, group and metric.

    A single aggregation selects each month's last loaded fact and pivots by month while all twelve
    metrics are still in one row. Metrics are unpivoted after the only shuffle.
    """
    grouping_keys = ["service_id", "area_id", "group_id", "group_name"]
    latest_per_month = [
        F.expr(f"max_by(figures, fact_id) FILTER (WHERE month = {month}) AS {column}")
        for month, column in enumerate(MONTH_COLUMNS, start=1)
    ]
    metric_strings = F.expr(
        f"array({', '.join(f'string({name})' for name in METRIC_NAMES)})"
    )
    return (
        join_dimensions(star.facts, star)
        .withColumn("figures", metric_strings)
        .groupBy(*grouping_keys)
        .agg(*latest_per_month)
        .select(
            "*", F.posexplode(F.lit(list(METRIC_NAMES))).alias("position", "metric")
        )
        .join(F.broadcast(labels), "metric")
        .selectExpr(
            *grouping_keys,
            "label",
            *(f"{name}[position] AS {name}" for name in MONTH_COLUMNS),
        )
        .dropna(how="all", subset=list(MONTH_COLUMNS))
    )


def write_sheets(star: StarSchema, labels: DataFrame, folder: str) -> None:
    """Export a mart to ``year=<year>/service_id=<id>``, using the source sheets' header format.

    Month headers differ by year, so each year is a separate write that reads only its own months.
    Years that already exist in the folder are not overwritten.
    """

    def write_year(year: int, month_ids: list[int]) -> None:
        facts = star.facts.filter(F.col("month_id").isin(month_ids))
        headers = {column: f"{year:04d}-{column[1:]}" for column in MONTH_COLUMNS}
        headers |= {"group_name": GROUP_HEADER, "label": LABEL_HEADER}
        sheet_rows = build_sheet_rows(
            star._replace(facts=facts), labels
        ).withColumnsRenamed(headers)
        sheet_rows.write.partitionBy("service_id").csv(
            f"{folder}/year={year}", lineSep="\n", **_CSV_OPTIONS
        )

    spark = star.facts.sparkSession
    months_by_year = (
        star.months.groupBy("year").agg(F.collect_list("month_id")).collect()
    )
    make_folder(spark, folder)
    run_concurrently(spark, *(partial(write_year, *row) for row in months_by_year))


def read_written_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read all years written by ``write_sheets``, with month columns named m01 to m12.

    Headers differ by year, so they are read as data rows and filtered out.
    """
    reader = spark.read.schema(f"{_SHEET_SCHEMA}, year int, service_id bigint")
    raw_rows = reader.csv(
        folder, multiLine=True, lineSep="\n", **_CSV_OPTIONS | {"header": False}
    )
    sheet_rows = raw_rows.filter(F.col("label") != LABEL_HEADER)
    return sheet_rows.select(
        "service_id", "year", *sheet_rows.drop("service_id", "year").columns
    )
