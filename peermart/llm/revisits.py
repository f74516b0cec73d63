"""WARC payload deduplication using revisit records that reference the original response.

Only headers are shuffled by payload digest. They are aggregated to one original per digest before
any join, and skewed digests are salted.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peermart.llm.warc import serialize_record, write_archives
from peermart.operators.joins import lookup_join
from peermart.operators.ordering import latest
from peermart.scratch import discarding_intermediates, materialize

# The WARC 1.1 profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_deduplicated(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_bytes`` are deduplicated by SHA-1 digest: the page with the largest
    id becomes a response and the rest become revisits. Rows tied on that id and rows with a null
    id are all responses. Null ``html`` becomes an empty payload, payloads are never truncated, and
    a null ``url`` becomes ``about:blank``. Other columns are ignored. Empty input gives an archive
    with no records.
    """
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.concat(F.lit("sha1:"), F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    with discarding_intermediates(pages.sparkSession):
        revisits = _choose_revisits(captures, min_bytes)
        joined = captures.join(revisits, ["page_id", "digest"], "left")
        write_archives(joined.select(_build_record(date).alias("record")), folder)


def _choose_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages to write as revisits, with their ``original_id`` and ``original_url``."""
    eligible = captures.filter(
        F.isnotnull("page_id") & (F.octet_length("payload") >= min_bytes)
    )
    headers = materialize(eligible.drop("payload"), "capture-headers")
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("last"),
            F.count("*").alias("captures"),
        )
        .filter("captures > 1")
        .selectExpr("digest", "last.page_id AS original_id", "last.url AS original_url")
    )
    joined = lookup_join(
        headers.drop("url"), materialize(originals, "originals"), ["digest"]
    )
    return materialize(joined.filter("page_id != original_id").distinct(), "revisits")


def _record_id(page_id_col: str, url_col: str, date: Column) -> Column:
    """Build a name-based UUID, so revisits can derive the original's id and retries reuse ids."""
    name_hash = F.sha1(F.concat_ws(" ", page_id_col, url_col, "digest", date))
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _build_record(date: Column) -> Column:
    is_revisit = F.isnotnull("original_id")
    http_headers = F.format_string(
        _HTTP_HEADER_TEMPLATE, F.octet_length("payload")
    ).cast("binary")
    revisit_headers = {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original_id", "original_url", date),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": date,
    }
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        **{name: F.when(is_revisit, value) for name, value in revisit_headers.items()},
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    return serialize_record(headers, block)


def page_records(records: DataFrame) -> DataFrame:
    """Parse responses and revisits from ``read_archives``. Only responses have a ``payload``."""
    header = F.col("headers").getItem
    separator_pos = F.instr(F.decode("block", "ISO-8859-1"), "\r\n\r\n")
    body = F.substr("block", F.when(separator_pos > 0, separator_pos + 4).otherwise(1))
    return records.filter(header("warc-type").isin("response", "revisit")).select(
        header("warc-record-id").alias("record_id"),
        header("warc-type").alias("record_type"),
        header("page-id").try_cast("long").alias("page_id"),
        header("warc-target-uri").alias("url"),
        header("warc-payload-digest").alias("stated_digest"),
        F.when(header("warc-type") == "response", body).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``read_archives`` to its response on the payload digest header.

    Returns one row per response or revisit with ``record_id``, ``record_type``, ``page_id``,
    ``url``, and the stored payload's ``payload_bytes`` and hex SHA-1 ``payload_digest``. Revisits
    reference their response in ``refers_to`` (the page id) and ``refers_to_record``. If several
    responses match, the one with the largest page id is used. If none does, the two payload
    columns and the two reference columns are null.
    """
    payload_cols = {"payload_bytes": F.octet_length("payload").cast("long")}
    payload_cols["payload_digest"] = F.sha1("payload")
    headers = materialize(
        page_records(records).withColumns(payload_cols).drop("payload"), "headers"
    )
    responses = headers.filter("record_type = 'response'")
    revisits = headers.filter("record_type = 'revisit'").drop(*payload_cols)
    originals = latest(
        responses, ["stated_digest"], ["page_id", "record_id"]
    ).selectExpr(
        "stated_digest",
        *payload_cols,
        "page_id AS refers_to",
        "record_id AS refers_to_record",
    )
    resolved = lookup_join(revisits, originals, ["stated_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "stated_digest"
    )


def restored_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and binary ``html`` for every response and revisit.

    A revisit gets its response's payload, or null if the response is missing. Pass the result to
    ``write_deduplicated`` to merge several crawls into one set of archives.
    """
    revisits = resolve_revisits(records).filter("record_type = 'revisit'")
    revisits = revisits.selectExpr("page_id", "url", "refers_to_record AS record_id")
    responses = page_records(records).filter("record_type = 'response'")
    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = referenced.select("record_id", "payload").dropDuplicates(["record_id"])
    resolved = lookup_join(
        revisits, materialize(originals, "originals"), ["record_id"], "left"
    )
    columns = ["page_id", "url", "payload AS html"]
    return responses.selectExpr(columns).union(resolved.selectExpr(columns))
