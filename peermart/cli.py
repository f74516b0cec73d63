"""The command line: load, check, report on and publish a mart."""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peermart.etl import load_folder
from peermart.model import METRIC_NAMES, PEERS, REPORT_METRIC, STANDARD_LAYOUT, Layout
from peermart.operators import constraints, merging, staging, trends
from peermart.operators.holding import QuarantinedBatches
from peermart.operators.loading import prepare_staged_load
from peermart.operators.replay import prepare_replayed_load
from peermart.scratch import discarding_intermediates
from peermart.session import build_session
from peermart.sources import wide_csv
from peermart.sources.database import Database, append_staged, export_star
from peermart.sources.folders import NumberedOutputs
from peermart.sources.mart import Mart
from peermart.sources.tables import SCHEMAS, default_labels

PASSWORD_VARIABLE = "PEERMART_DATABASE_PASSWORD"

_LOAD_FUNCTIONS_BY_MODE = {
    "append": merging.append,
    "new-grains": merging.append_new_grains,
    "upsert": merging.upsert,
    "replace": merging.replace_slices,
}


def load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new workbooks and CSV files of a folder, creating the mart where absent."""
    loader = load_folder(
        spark,
        options.source,
        options.mart,
        namespace=options.namespace,
        peers=options.peers,
        area_buckets=options.area_buckets,
        layout=Layout(
            options.group_header, options.label_header, options.preamble_rows
        ),
        file_order=("landed_at", "path"),
        wildcards=options.wildcards,
    )
    _show_status_summary(loader.outcomes(), "files")


def load_staged(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table of staged rows, creating the mart where absent."""
    mart = Mart(spark, options.mart, options.namespace)
    mart.declare(peers=options.peers, area_buckets=options.area_buckets)
    QuarantinedBatches(mart).finish_release()
    staged = _read_source(spark, options, "staged_metrics")
    if options.running_patterns:
        load = prepare_replayed_load(staged, mart.star())
    else:
        load = prepare_staged_load(staged, mart.star(), wildcards=options.wildcards)
    _LOAD_FUNCTIONS_BY_MODE[options.mode](mart, load)
    _show_status_summary(staging.batch_outcomes(load.rows), "batches")


def retry_held(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a Parquet table of corrections to the held batches, and load those that then fit."""
    held = QuarantinedBatches(_open_mart(spark, options))
    held.retry(_read_source(spark, options, "staged_corrections"))
    print(f"Batches still held: {held.rows().select('batch_id').distinct().count()}")


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print each month's mean change in a metric, and the gap of each peer."""
    star = _open_mart(spark, options).star()
    changes = trends.with_changes(trends.group_means(star, options.metric))
    trends.peer_report(changes, options.peers).orderBy("period").show(
        star.months.count()
    )


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the breaches of the mart's rules. The exit status is 1 if there are any."""
    breaches = constraints.check_mart(_open_mart(spark, options).star())
    counts = sorted(
        breaches.groupBy("table_name", "column_name", "rule").count().collect()
    )
    for table, column, rule, rows in counts:
        print(f"{table}.{column}: {rows} rows break the {rule} rule")
    return 1 if counts else 0


def publish_sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the mart as wide CSV sheets per year and service."""
    wide_csv.write_sheets(
        _open_mart(spark, options).star(), default_labels(spark), options.target
    )


def publish_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the mart into an empty relational database, with its rules and the report view."""
    database = _build_database(options)
    mart = _open_mart(spark, options)
    mart.log("unexported_facts").write(
        export_star(mart.star(), database, options.peers)
    )


def load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table of staged rows into the mart in a relational database."""
    load = append_staged(
        _read_source(spark, options, "staged_metrics"), _build_database(options)
    )
    for name, rows in {
        "skipped_rows": load.skipped_rows,
        "held_rows": load.held_rows,
    }.items():
        NumberedOutputs(spark, f"{options.logs}/{name}").write(rows)
    _show_status_summary(staging.batch_outcomes(load.rows), "batches")


def _read_source(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(options.source)


def _build_database(options: argparse.Namespace) -> Database:
    password = os.environ.get(PASSWORD_VARIABLE, "")
    return Database(options.url, options.user, password, options.connections)


def _open_mart(spark: SparkSession, options: argparse.Namespace) -> Mart:
    return Mart(spark, options.mart, options.namespace).open()


def _show_status_summary(outcomes: DataFrame, unit: str) -> None:
    totals = [F.sum(column).alias(column) for column in ("rows_skipped", "rows_loaded")]
    outcomes.groupBy("status").agg(F.count("*").alias(unit), *totals).orderBy(
        "status"
    ).show()


def _filled(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peermart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action, *required: str, with_peers: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        command.set_defaults(action=action)
        for option in required:
            command.add_argument(option, required=True, type=_filled)
        if "--mart" in required:
            command.add_argument(
                "--namespace", type=_filled, help="the mart's name in the catalog"
            )
        if with_peers:
            command.add_argument(
                "--peers", nargs="+", default=PEERS, help="the report's columns"
            )
        return command

    files = add(load_files, "--mart", "--source", with_peers=True)
    files.add_argument("--group-header", default=STANDARD_LAYOUT.group_header)
    files.add_argument("--label-header", default=STANDARD_LAYOUT.label_header)
    files.add_argument(
        "--preamble-rows", type=int, default=STANDARD_LAYOUT.preamble_rows
    )
    staged = add(load_staged, "--mart", "--source", with_peers=True)
    staged.add_argument("--mode", choices=_LOAD_FUNCTIONS_BY_MODE, default="append")
    staged.add_argument(
        "--running-patterns",
        action="store_true",
        help="look names up as a row-by-row loader would",
    )
    for loading in (files, staged):
        loading.add_argument(
            "--area-buckets", type=int, help="partitions per month of a new mart"
        )
        loading.add_argument(
            "--wildcards", action="store_true", help="group names are patterns"
        )
    add(retry_held, "--mart", "--source")
    printed = add(report, "--mart", with_peers=True)
    printed.add_argument("--metric", choices=METRIC_NAMES, default=REPORT_METRIC)
    add(check, "--mart")
    add(publish_sheets, "--mart", "--target")
    for delivery in (
        add(publish_database, "--mart", "--url", "--user", with_peers=True),
        add(load_database, "--source", "--logs", "--url", "--user"),
    ):
        delivery.add_argument("--connections", type=int, default=Database.connections)
        delivery.epilog = f"The password is in ${PASSWORD_VARIABLE}."
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    spark = build_session()
    with discarding_intermediates(spark):
        return options.action(spark, options) or 0
