"""Write pages as WARC archives and read them back, payloads in chunks.

A payload is never handled as one block: it travels as rows of a record
identifier and a chunk number, each with the digest of the payload up to
there. In the archive the first chunk is a ``response`` record and later ones
are its ``continuation`` segments. A payload that an earlier page already has
is stored as a ``revisit`` record without content.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import stored
from gavel.session import fresh_work_path

#: Characters of payload in a chunk: at most a megabyte in UTF-8.
CHUNK_CHARS = 262_144
#: Payloads below this many bytes are always stored in full.
MIN_REVISIT_BYTES = 100
CRLF = "\r\n"

CHUNK_SCHEMA = "page_id long, url string, chunk int, data string, chunk_bytes long, bytes long, digest string, last boolean"
READ_SCHEMA = "page_id long, record_type string, refers_to long, chunk int, data binary, bytes long, digest string, last boolean"


def payload_chunks(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The chunked record table: ``bytes`` and ``digest`` are those of the
    payload up to the end of the chunk, so the last chunk has the payload's."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for page_id, url, html in batch.itertuples(index=False):
                digest, done = hashlib.sha256(), 0
                for chunk, at in enumerate(range(0, max(1, len(html)), chunk_chars)):
                    data = html[at : at + chunk_chars]
                    block = data.encode()
                    digest.update(block)
                    done += len(block)
                    last = at + chunk_chars >= len(html)
                    rows.append((page_id, url, chunk, data, len(block), done, digest.hexdigest(), last))
                    held += len(data)
                    if held > 16 * CHUNK_CHARS:
                        yield pd.DataFrame(rows, columns=CHUNK_COLUMNS)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=CHUNK_COLUMNS)

    html = F.coalesce("html", F.lit("")).alias("html")
    return pages.where("page_id is not null").select("page_id", "url", html).mapInPandas(split, CHUNK_SCHEMA)


CHUNK_COLUMNS = [column.split()[0] for column in CHUNK_SCHEMA.split(", ")]
READ_COLUMNS = [column.split()[0] for column in READ_SCHEMA.split(", ")]


def _record(date: str) -> F.Column:
    """A whole WARC record but for the two line ends that close it."""
    first, revisit = F.col("chunk") == 0, F.col("refers_to").isNotNull()

    def line(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def urn(page_id: str, chunk: F.Column) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id), F.lit(":"), chunk, F.lit(">"))

    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    # A line end inside an address would end the header early.
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id")))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", urn("page_id", F.col("chunk"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        F.when(revisit, line("WARC-Refers-To", urn("refers_to", F.lit(0)))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.when(revisit | F.col("last") & first, "").otherwise(line("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(first, "").otherwise(line("WARC-Segment-Origin-ID", urn("page_id", F.lit(0)))),
        F.when(F.col("last"), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("chunk_bytes"))),
        F.lit(CRLF),
        F.when(revisit, "").otherwise(F.col("data")),
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files under ``path``.

    A null payload is empty, a row without ``page_id`` is left out, and of
    rows that share a ``page_id`` one is written. Of equal payloads the page
    with the smallest id has the content.
    """
    if not pages.groupBy("page_id").count().where("count > 1").isEmpty():
        pages = pages.dropDuplicates(["page_id"])
    payloads = stored(payload_chunks(pages).where("last").select("page_id", "bytes", "digest"), "payloads")
    firsts = payloads.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    copies = payloads.join(firsts.where("n > 1"), "digest").where("page_id > refers_to")
    revisits = stored(copies.select("page_id", "refers_to", F.col("digest").alias("payload_digest")), "revisits")
    chunks = payload_chunks(pages).join(revisits, "page_id", "left").where("refers_to is null or chunk = 0")
    whole = chunks.withColumn("digest", F.coalesce("payload_digest", "digest")).withColumn(
        "last", F.col("last") | F.col("refers_to").isNotNull()
    )
    # A record ends with two line ends, which the writer puts behind each row.
    records = whole.sortWithinPartitions("page_id", "chunk").select(_record(date).alias("value"))
    records.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of the archives under ``path``, ``digest`` and
    ``bytes`` being measured on the content that was read."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (content for batch in batches for content in batch["content"]):
            rows, held, digest, done = [], 0, hashlib.sha256(), 0
            with gzip.open(io.BytesIO(content)) as archive:
                while archive.readline():
                    fields = {}
                    while (text := archive.readline().decode().rstrip(CRLF)) != "":
                        name, _, value = text.partition(": ")
                        fields[name] = value
                    data = archive.read(int(fields["Content-Length"]))
                    archive.read(4)
                    page_id, chunk = map(int, fields["WARC-Record-ID"][10:-1].split(":"))
                    refers_to = int(fields["WARC-Refers-To"][10:-1].split(":")[0]) if "WARC-Refers-To" in fields else None
                    if chunk == 0:
                        digest, done = hashlib.sha256(), 0
                    digest.update(data)
                    done += len(data)
                    kind = "response" if fields["WARC-Type"] == "continuation" else fields["WARC-Type"]
                    rows.append((page_id, kind, refers_to, chunk, data, done, digest.hexdigest(), "WARC-Payload-Digest" in fields))
                    held += len(data)
                    if held > 16 * CHUNK_CHARS:
                        yield _read_rows(rows)
                        rows, held = [], 0
            yield _read_rows(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, READ_SCHEMA)


def _read_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=READ_COLUMNS).astype({"refers_to": "Int64"})


def page_records(archives: DataFrame) -> DataFrame:
    """Per page: size and digest of its payload, its record's type, and for a
    revisit the page that has the content."""
    pages = archives.where("last").select("page_id", "bytes", "digest", "record_type", "refers_to")
    contents = pages.where("refers_to is null").select(F.col("page_id").alias("content_id"), "bytes", "digest")
    revisits = pages.where("refers_to is not null").select("page_id", "record_type", "refers_to")
    columns = ("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    resolved = revisits.join(contents, F.col("refers_to") == F.col("content_id"))
    return pages.where("refers_to is null").select(*columns).unionByName(resolved.select(*columns))


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and say what each page's record holds."""
    path = fresh_work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    columns = ("page_id", "bytes", "digest", "record_type", "refers_to", "last")
    return page_records(stored(read_archives(spark, path).select(*columns), "archived"))
