"""Test WARC round trips and parsing of files whose payloads look like WARC records."""

import base64
import gzip
import hashlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

from offerscore.llm import warc_writer
from offerscore.llm.warc_reader import extract_pages, read_archives
from offerscore.llm.warc_writer import write_archives
from offerscore.sources.tables import local_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_conflicting_columns


def pages(spark, rows):
    pages_df = local_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return with_conflicting_columns(pages_df, "identity", "original", "record")


def record(block: bytes, content_length: int | None = None) -> bytes:
    length = len(block) if content_length is None else content_length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (length, block)
    )


def stored_member(content: bytes) -> bytes:
    """Build an uncompressed gzip member, so any nested members appear verbatim in the output."""
    return gzip.compress(content, compresslevel=0)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, compress
):
    large = "é" * 500
    tied = "t" * 1500
    small = "s" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        large,
        large,
        large,
        small,
        small,
        random_text(1, 30_000),
        record(b"quoted").decode() * 40,
    ]
    rows = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (None, None, large),
        (50, "a b", tied),
        (50, "a b", tied),
        (49, "x\r\nWARC-Type: revisit", tied),
    ]
    original_id = len(EDGE_CASE_TEXTS) + 2

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        target_id = {large: original_id, tied: 50}.get(html, page_id)
        content, type_and_reference = (
            (html or "", ("response", None))
            if target_id == page_id
            else (None, ("revisit", target_id))
        )
        digest = hashlib.sha1(payload).hexdigest()
        return (
            page_id,
            url and url.replace("\r\n", "%0D%0A"),
            content,
            len(payload),
            digest,
            *type_and_reference,
        )

    output_dir = tmp_path / "new archives"
    written = write_archives(
        pages(spark, rows), str(output_dir), compress=compress
    ).collect()
    assert sum(file.records for file in written) == len(rows) and len(written) == len(
        list(output_dir.iterdir())
    )
    actual = extract_pages(
        read_archives(spark, str(output_dir), split_bytes=20_000)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*row) for row in rows
    )
    contents = [
        gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        for file in output_dir.iterdir()
    ]
    assert b"".join(contents).count(large.encode()) == 1


def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path):
    expected = []
    for name, encode in {"plain.warc": bytes, "packed.warc.gz": stored_member}.items():
        embedded = encode(record(b"quoted")) * 9
        # Synthetic payloads: embedded archives, one that shares the outer record's terminator, and an invalid length.
        blocks = [
            b"",
            embedded,
            b"x" * 700,
            embedded[:-4],
            record(b"", 10**12),
            b"WARC/1.\x1f\x8b\x08",
            b"last",
        ] * 2
        encoded_records = [encode(record(block)) for block in blocks]
        (tmp_path / name).write_bytes(b"".join(encoded_records))
        expected += [
            (name, sum(map(len, encoded_records[:i])), block)
            for i, block in enumerate(blocks)
        ]
    (tmp_path / "empty.warc").touch()
    actual = read_archives(spark, str(tmp_path), split_bytes=97).collect()
    assert sorted(
        (row.path.rsplit("/", 1)[1], row.offset, row.payload) for row in actual
    ) == sorted(expected)


def test_normalizes_third_party_revisit_digests_to_hex(spark, tmp_path):
    expected = {"sha256:" + "a" * 64: None, "md5:" + "a" * 32: None, "sha1:short": None}
    for digest in (hashlib.sha1(b"page").digest(), bytes(20), b"\xff" * 20):
        base32 = base64.b32encode(digest).decode()
        digest_headers = (
            f"sha1:{base32}",
            f"SHA-1:{base32.lower()}",
            f"sha1:{digest.hex().upper()}",
        )
        expected |= dict.fromkeys(digest_headers, digest.hex())
    # Each synthetic revisit record uses its digest header as its URL.
    template = "revisit\r\nWARC-Target-URI: {0}\r\nWARC-Payload-Digest: {0}"
    revisits = (
        record(b"").replace(b"resource", template.format(header).encode())
        for header in expected
    )
    (tmp_path / "revisits.warc").write_bytes(b"".join(revisits))
    pages_df = extract_pages(read_archives(spark, str(tmp_path)))
    assert dict(pages_df.select("url", "payload_digest").collect()) == expected


def test_truncated_file_raises_with_offset_unless_salvage_is_enabled(spark, tmp_path):
    member = gzip.compress(record(b"whole"))
    # Deliberately truncate the second gzip member.
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-9])
    with pytest.raises(Exception, match=f"cut.warc.gz breaks at offset {len(member)}"):
        read_archives(spark, str(tmp_path)).collect()
    assert [
        row.payload
        for row in read_archives(spark, str(tmp_path), salvage=True).collect()
    ] == [b"whole"]


def test_write_is_idempotent_across_failed_and_duplicate_task_attempts(
    spark, tmp_path, monkeypatch
):
    def generate_batches(should_fail):
        yield pa.record_batch({"record": [record(b"first")]})
        if should_fail:
            raise ConnectionError
        yield pa.record_batch({"record": [record(b"second")]})

    with monkeypatch.context() as patch:
        patch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
        )
        with pytest.raises(ConnectionError):
            list(
                warc_writer._write_file(
                    generate_batches(should_fail=True), tmp_path.as_uri(), compress=True
                )
            )
        for _ in range(2):
            list(
                warc_writer._write_file(
                    generate_batches(should_fail=False),
                    tmp_path.as_uri(),
                    compress=True,
                )
            )
    assert [row.payload for row in read_archives(spark, str(tmp_path)).collect()] == [
        b"first",
        b"second",
    ]


def test_handles_empty_table_and_rejects_non_empty_output_directory(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))
