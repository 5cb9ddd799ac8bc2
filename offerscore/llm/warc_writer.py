"""Writes web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    replace,
    sha1,
    sha2,
    unhex,
    when,
)

from offerscore.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_result,
    text_or_empty,
    workspace,
)
from offerscore.llm.warc_files import BLANK_LINE, GZIP, open_location
from offerscore.sources.files import hadoop_path, list_names

# The standard WARC 1.1 profile for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html``; return each file's ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response and
    the rest become revisits. Each task writes one hidden temporary file and then renames it, so retries do not
    duplicate output. The folder must be empty or absent, and on a file system shared by all executors.

    A null ``html`` becomes an empty payload, and a null id or URL is omitted from the header. Line breaks in URLs
    are percent-encoded. Null ids sort lowest, and rows tied for the largest id are all written as responses. Other
    columns are ignored, and an empty input produces no files.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, output_path = hadoop_path(spark, folder)
    fs.mkdirs(output_path)
    output_uri = fs.makeQualified(output_path).toString()

    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("identity", unhex(sha2("payload", 256)))
    large_pages = df.where(length("payload") >= min_revisit_bytes)
    payload_counts = large_pages.groupBy("identity").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    limit_arrow_batch_size(spark)
    with workspace(pages) as store:
        with_originals = df.join(
            store(payload_counts.where("copies > 1").drop("copies")), "identity", "left"
        )
        records = with_originals.select(
            _build_record(captured_at or datetime.now(timezone.utc)).alias("record")
        )
        write_partition = partial(_write_file, folder=output_uri, compress=compress)
        return checkpoint_result(
            records.mapInArrow(write_partition, "path string, records bigint")
        )


def _build_record(captured_at: datetime) -> Column:
    page_id = col("page_id")
    payload = col("payload")
    refers_to = when(~page_id.eqNullSafe(col("original")), col("original"))
    is_revisit = refers_to.isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": lit(
            captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1(payload)),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(refers_to)),
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body, lit(BLANK_LINE))


def _record_id(page_id: Column) -> Column:
    """Build a deterministic record id from the page id and payload hash, so a revisit can derive its original's."""
    return concat(
        lit("<"), concat_ws(":", lit("urn:page"), page_id, F.hex("identity")), lit(">")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header, including the trailing blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(
        concat_ws("\r\n", lit(first_line), *lines).cast("binary"), lit(BLANK_LINE)
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    first_batch = next((batch for batch in batches if len(batch)), None)
    if first_batch is None:
        return
    fs, root = open_location(folder)
    name = (
        f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            records = batch["record"].to_pylist()
            stream.write(
                b"".join(map(_compress_gzip_member, records) if compress else records)
            )
            record_count += len(records)
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})


def _compress_gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP)
    return compressor.compress(record) + compressor.flush()
