"""Reads WARC archives of any size as parallel byte-range splits with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so tasks first emit
every candidate record with the offset of its successor. The real records are those reachable through this chain
from the start of the file. Pointer jumping finds them in a logarithmic number of steps, first within each split
and then across splits using joins. Only offsets are shuffled.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    explode,
    least,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sequence,
    sha1,
    translate,
    upper,
    when,
    zeroifnull,
)

from offerscore.llm.frames import Materializer, checkpoint_result, workspace
from offerscore.llm.warc_files import (
    BLANK_LINE,
    BrokenRecordError,
    ArchiveSplit,
    parse_header_fields,
    open_location,
)
from offerscore.sources.tables import arrow_schema

# Each task processes several splits, holding one in memory at a time.
SPLIT_BYTES = 4 * 2**20
TASK_BYTES = 64 * 2**20
RECORD_SCHEMA = "path string, offset bigint, headers map<string, string>, http_headers map<string, string>, payload binary"

_LINK_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_BATCH_BYTES = 2**22
# The RFC 4648 Base32 alphabet and the equivalent digits for Spark's ``conv``.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    Header names are lowercased. For HTTP messages, ``payload`` is the body as stored; otherwise it is the whole
    content block and ``http_headers`` is null. A corrupt or truncated file fails the job and reports the offset.
    With ``salvage``, the records before that offset are returned instead. Empty folders and files yield no records.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("path", "length").where("length > 0")
    with workspace(files) as store:
        files = store(files)
        total_bytes, max_file_bytes = files.agg(
            zeroifnull(F.sum("length")), zeroifnull(F.max("length"))
        ).first()
        num_partitions = max(
            math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
        )

        def to_byte_ranges(starts: DataFrame) -> DataFrame:
            end = least(
                col("offset") - col("offset") % split_bytes + split_bytes, col("length")
            )
            return starts.select("path", "offset", end.alias("end")).where(
                "offset < end"
            )

        split_offsets = sequence(
            lit(0).cast("bigint"), col("length") - 1, lit(split_bytes).cast("bigint")
        )
        splits = to_byte_ranges(files.withColumn("offset", explode(split_offsets)))
        links = store(
            splits.repartition(num_partitions).mapInArrow(
                _link_candidates, _LINK_SCHEMA
            )
        )
        reachable = _resolve_split_offsets(
            files, links, math.ceil(max_file_bytes / split_bytes), store
        ).join(files, "path")
        chain_ends = reachable.groupBy("path", "length").agg(
            F.max("offset").alias("offset")
        )
        if not salvage and (broken := chain_ends.where("offset < length").first()):
            raise BrokenRecordError(
                f"{broken.path} breaks at offset {broken.offset}: no whole record starts there"
            )
        aligned_splits = checkpoint_result(to_byte_ranges(reachable))

    schema = arrow_schema(RECORD_SCHEMA)
    return aligned_splits.repartition(num_partitions).mapInArrow(
        lambda batches: _read_record_chains(batches, schema, salvage), RECORD_SCHEMA
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Convert response and revisit records back into the pages passed to ``write_archives``.

    For responses, ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the payload. Revisits have
    no ``html``; both values come from their headers and describe the page in ``refers_to``. Digests are normalized
    to lowercase hex, so revisits can be joined to responses regardless of which tool wrote the archive. A revisit
    that declares no SHA-1 has a null digest.
    """
    headers = col("headers")
    payload = col("payload")
    is_response = headers["warc-type"] == "response"
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = _sha1_digest_to_hex(headers["warc-payload-digest"])
    return records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        when(is_response, payload.cast("string")).alias("html"),
        when(is_response, length(payload).cast("bigint"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1(payload))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].try_cast("bigint").alias("refers_to"),
    )


def _sha1_digest_to_hex(digest_header: Column) -> Column:
    """Normalize a SHA-1 digest header to hex. Most crawlers use Base32, where 8 digits map to 10 hex digits."""
    digits = upper(
        regexp_extract(digest_header, "(?i)^sha-?1:([0-9a-f]{40}|[a-z2-7]{32})$", 1)
    )
    conv_digits = translate(digits, _BASE32, _CONV_DIGITS)
    hex_chunks = (
        lpad(conv(conv_digits.substr(start, 8), 32, 16), 10, "0")
        for start in range(1, 32, 8)
    )
    return lower(
        when(length(digits) == 40, digits).when(
            length(digits) == 32, concat(*hex_chunks)
        )
    )


def _resolve_split_offsets(
    files: DataFrame, links: DataFrame, max_splits: int, store: Materializer
) -> DataFrame:
    """Find where each file's record chain enters each split and where it ends, doubling the hop length each step."""
    keys = ["path", "offset"]
    reachable = files.select("path", lit(0).cast("bigint").alias("offset"))
    entry_offsets = (
        links.select("path", col("exit").alias("offset")).union(reachable).distinct()
    )
    hops = links.join(entry_offsets, keys, "left_semi").select(*keys, "exit")
    for step in range(max_splits.bit_length()):
        if step:
            next_hops = hops.toDF("path", "exit", "further")
            hops = hops.join(next_hops, ["path", "exit"]).select(
                *keys, col("further").alias("exit")
            )
        hops = store(hops)
        reachable = store(
            reachable.union(reachable.join(hops, keys).select("path", "exit"))
        )
    return reachable


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveSplit]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = open_location(row["path"])
        with fs.open_input_file(path) as file:
            yield row["path"], ArchiveSplit(file, row["offset"], row["end"])


def _link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each candidate with its successor and ``exit``, the offset where its chain leaves the split or breaks."""
    for path, split in _iter_splits(batches):
        offsets, successors = (
            np.array(list(split.candidate_links()), np.int64).reshape(-1, 2).T
        )
        tails = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            tails = tails[tails]
        paths = pa.repeat(path, len(offsets))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets,
                "successor": successors,
                "exit": successors[tails],
            }
        )


def _read_record_chains(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, salvage: bool
) -> Iterator[pa.RecordBatch]:
    """Read records from each verified start offset to the end of its split."""
    rows, buffered_bytes = [], 0
    for path, split in _iter_splits(batches):
        offset = split.start
        while offset < split.end:
            try:
                headers, block, next_offset = split.record(offset)
            except BrokenRecordError as error:
                if salvage:
                    break
                raise BrokenRecordError(
                    f"{path} breaks at offset {offset}: {error}"
                ) from error
            rows.append(
                {
                    "path": path,
                    "offset": offset,
                    "headers": headers,
                    **_parse_content_block(headers, block),
                }
            )
            buffered_bytes += len(block) + next_offset - offset
            offset = next_offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_content_block(headers: dict[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    header, _, body = block.partition(BLANK_LINE)
    return {"http_headers": parse_header_fields(header), "payload": body}
