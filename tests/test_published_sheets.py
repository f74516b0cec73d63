"""Test that group names round-trip through published CSV sheets."""

import random

from peermart.sources import wide_csv
from peermart.sources.formats import csv_records
from peermart.sources.tables import read_star, default_labels
from tests import samples
from tests.support import collect_rows


def test_names_round_trip_through_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(9)
    alphabet = [
        "a",
        "ç",
        "😀",
        " ",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
    ]
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(4000)]
    facts = [
        {"month_id": 1, "group_id": n, "reopen_rate": 0.5}
        for n, _ in enumerate(names, 1)
    ]
    data_dir = samples.write_tables(
        tmp_path / "tables",
        dim_month=samples.month_rows((2019, 1)),
        dim_service=samples.service_rows("SMP"),
        dim_group=samples.group_rows(*names),
        fact_performance=samples.fact_rows(*facts),
    )
    output_dir = tmp_path / "sheets"
    wide_csv.write_sheets(
        read_star(spark, data_dir), default_labels(spark), str(output_dir)
    )
    expected = [
        (group_id, name or None, "0.5000") for group_id, name in enumerate(names, 1)
    ]

    sheets_df = wide_csv.read_written_sheets(spark, str(output_dir))
    assert (
        sorted(collect_rows(sheets_df.select("group_id", "group_name", "m01")))
        == expected
    )

    parsed_files = [
        list(csv_records(path.read_bytes()))[1:] for path in output_dir.rglob("*.csv")
    ]
    assert (
        sorted(
            (int(row[1]), row[2], row[4]) for rows in parsed_files for row, _ in rows
        )
        == expected
    )
