"""A content-addressed archive of web records.

A captured page is a WARC record: a head of named fields followed by the
payload. The archive stores every distinct payload once, under its SHA-256
digest, and the exact heads of all records in a table of their own. Records are
put together again by joining the two on the digest, and every payload read is
hashed anew to prove that it is the one that was stored.

Of records with equal payloads, one is the response and the others are revisits
that refer to it, as in WARC files. :func:`write_warc_files` writes such files
for tools that know nothing of the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import land
from feedlens.operators.lineage import scratch_dir
from feedlens.sources.sinks import write_new

#: Payloads of fewer bytes are never replaced by a reference.
LEAST_BYTES = 100
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), page_id.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One line of a head, or nothing if ``value`` is null. Line breaks in the value are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(LINE)), F.lit(""))


def _read_field(name: str) -> Column:
    """The value of a field in ``head``, null if it has none."""
    value = F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def record_heads(pages: DataFrame, captured_at: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """A WARC head for each of ``pages`` (``page_id``, ``url``, ``html``): columns ``head`` and ``digest``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id becomes a response and the others revisit it; so does
    every page without an id. A repeated row of the response is a response too.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    facts = land(
        pages.select(
            F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")
        ),
        "page-digests",
    )
    copied = facts.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Both sides are read from files, so that adaptive execution can split a payload that very many pages share.
    firsts = land(copied.where("copies > 1 AND first_id IS NOT NULL").select("digest", "first_id"), "first-pages")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    length = F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    named = facts.join(firsts, "digest", "left").withColumns({"revisit": revisit, "http": http})
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(F.col("revisit"), _record_id(F.col("first_id")))),
        _field("WARC-Profile", F.when(F.col("revisit"), PROFILE)),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit(LINE),
        F.col("http"),
    )
    return named.select(head.alias("head"), "digest")


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2024-07-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``, which must not exist yet.

    ``payloads`` holds every distinct payload once, with its digest; ``heads``
    the head of every record (see :func:`record_heads`), one per row of
    ``pages``. A null html is an empty payload. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    # Copies meet within a task first, so one payload held by very many pages reaches the next task once per task.
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
    write_new(stored, f"{folder.rstrip('/')}/payloads")
    write_new(record_heads(pages, captured_at, least_bytes), f"{folder.rstrip('/')}/heads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its whole payload, revisits included.

    Columns: ``page_id``, ``record_type``, ``refers_to`` (the page whose record
    holds a revisit's payload), ``url``, ``head``, ``payload``,
    ``payload_bytes`` and ``payload_digest``. The last two are taken from the
    stored bytes; reading fails if those don't have the digest they are stored under.
    """
    base = folder.rstrip("/")
    actual = F.sha2("payload", 256)
    proven = F.when(actual == F.col("digest"), actual).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = spark.read.parquet(f"{base}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"), proven.alias("payload_digest")
    )
    page = r"<urn:x-page:(-?\d+)>"
    return (
        spark.read.parquet(f"{base}/heads")
        .join(payloads, "digest")
        .select(
            F.regexp_extract(_read_field("WARC-Record-ID"), page, 1).try_cast("bigint").alias("page_id"),
            _read_field("WARC-Type").alias("record_type"),
            F.regexp_extract(_read_field("WARC-Refers-To"), page, 1).try_cast("bigint").alias("refers_to"),
            _read_field("WARC-Target-URI").alias("url"),
            "head",
            "payload",
            "payload_bytes",
            "payload_digest",
        )
    )


def write_warc_files(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive in ``folder`` as uncompressed WARC 1.1 files to the new folder ``target``.

    A response is its head and payload, a revisit its head alone; two line
    breaks end a record. The bytes are those that the archive was given.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("head").cast("binary"), body).cast("string")
    read_archive(spark, folder).select(record.alias("value")).write.option("lineSep", LINE * 2).mode("errorifexists").text(target)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the checkpoint folder and read the records back, without heads and payloads."""
    folder = scratch_dir(pages.sparkSession, "archive")
    write_archive(pages, folder)
    return read_archive(pages.sparkSession, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
