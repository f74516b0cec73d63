"""Mart repairs: deduplicate facts from reruns and merge groups stored under multiple spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peermart.functions.text import fold_name
from peermart.model import FACTS, GRAIN_KEYS, GROUPS
from peermart.operators.joins import lookup_join
from peermart.scratch import materialize
from peermart.sources.folders import write_table
from peermart.sources.mart import Mart


def flag_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Add ``kept`` (true for the last loaded fact per grain key) and ``copies`` (rows per key).

    Facts with a null id in the grain key are never duplicates. Only ids are shuffled to find the
    duplicate keys, which are usually few enough to broadcast.
    """
    duplicate_keys = (
        facts.dropna(subset=list(GRAIN_KEYS))
        .groupBy(*GRAIN_KEYS)
        .agg(F.max("fact_id").alias("last_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        facts, materialize(duplicate_keys, "repeated-grains"), GRAIN_KEYS, "left"
    )
    return joined.selectExpr(
        *facts.columns,
        "coalesce(copies, 1) AS copies",
        "coalesce(fact_id = last_id, true) AS kept",
    )


def write_deduplicated(facts: DataFrame, folder: str) -> DataFrame:
    """Write deduplicated facts to the ``kept=true`` partition and duplicates to ``kept=false``.

    Returns the deduplicated table as written.
    """
    return (
        write_table(flag_duplicate_facts(facts), folder, ["kept"])
        .filter("kept")
        .drop("kept")
    )


def surviving_groups(groups: DataFrame) -> DataFrame:
    """Map each group to the oldest one with the same name, ignoring case, accents and spacing."""
    normalized = materialize(
        groups.withColumn("folded", fold_name(F.col("group_name"))), "folded"
    )
    survivors = normalized.groupBy("folded").agg(
        F.min("group_id").alias("survivor_id"),
        F.min_by("group_name", "group_id").alias("survivor_name"),
    )
    return lookup_join(normalized, survivors, ["folded"]).drop("folded", "group_name")


def merge_groups(mart: Mart) -> DataFrame:
    """Remap facts from duplicate groups to the surviving groups, then delete the duplicates.

    This order preserves referential integrity throughout, so an interrupted merge is safe to rerun.
    Returns the id mapping, which is also logged as ``group_merges``.
    """
    planned = surviving_groups(mart.read(GROUPS))
    id_map = mart.spark.read.schema(planned.schema).parquet(
        mart.log("group_merges").write(planned)
    )
    remaps = id_map.filter("group_id != survivor_id").select("group_id", "survivor_id")
    affected = mart.partitions_of(
        lookup_join(mart.read(FACTS), remaps, ["group_id"], "left_semi")
    )
    joined = lookup_join(affected, remaps, ["group_id"], "left")
    mart.replace_partitions(
        joined.withColumn("group_id", F.coalesce("survivor_id", "group_id"))
    )
    survivors = id_map.filter("group_id = survivor_id")
    mart.replace_groups(survivors.withColumnRenamed("survivor_name", "group_name"))
    return id_map
