"""Test corpus reports on the sample tables against reference SQL, tokenizer libraries or held-out labels."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from offerscore.llm import queries, sql
from offerscore.llm.bpe import SPLIT_PATTERN, read_ranks
from offerscore.llm.segments import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_by_key, pairwise_auc

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def tables(samples):
    """Load the sample tables and append edge-case texts and duplicate pages."""
    sample_tables = {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet") for name in TABLES
    }
    htmls = EDGE_CASE_TEXTS + sample_tables["pages"]["html"].to_pylist()[:3] * 2
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [{"page_id": 10**6 + i, "html": html} for i, html in enumerate(htmls)],
    }
    extra_rows["pages"][-1]["url"] = "https://www.example.com/en/start"
    for name, rows in extra_rows.items():
        sample_tables[name] = pa.concat_tables(
            [
                sample_tables[name],
                pa.Table.from_pylist(rows, sample_tables[name].schema),
            ]
        )
    return sample_tables


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.archive_round_trip, sql.ARCHIVE_ROUND_TRIP, id="archives"),
        pytest.param(
            queries.deduplicated_passages, sql.DEDUPLICATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.near_duplicates, sql.NEAR_DUPLICATES, id="near duplicates"
        ),
    ],
)
def test_report_matches_reference_sql(spark, tables, folder, query, statement):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    assert_same_rows(query(spark, folder), connection.sql(statement).to_arrow_table())


def test_round_trip_digests(spark, folder, texts):
    ranks = read_ranks(resolve_tokenizer_path(queries.RANK_FILE))
    tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    actual = collect_by_key(queries.bpe_round_trip(spark, folder), "doc_id")
    for doc_id, text in texts.items():
        ids = tokenizer.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    actual = collect_by_key(queries.token_counts(spark, folder), "doc_id")
    for doc_id, text in texts.items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        assert actual[doc_id] == (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)


def test_flags_contaminated_documents_with_few_false_positives(
    spark, tables, folder, texts
):
    items = tables["benchmark"]["text"].to_pylist()
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, folder).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_line_deduplication_empties_duplicate_documents(spark, folder, texts):
    actual = collect_by_key(queries.deduplicated_lines(spark, folder), "doc_id")
    first_id_by_text = {}
    duplicate_ids = [
        doc_id
        for doc_id, text in sorted(texts.items())
        if first_id_by_text.setdefault(text, doc_id) != doc_id
    ]
    assert len(actual) == len(texts) and len(duplicate_ids) > 10
    assert all(
        actual[doc_id].text == ""
        for doc_id in duplicate_ids
        if actual[doc_id].n_lines > 0
    )


def test_every_page_gets_a_verdict(spark, tables, folder):
    actual = collect_by_key(queries.url_verdicts(spark, folder), "page_id").values()
    assert len(actual) == len(tables["pages"]) and {row.verdict for row in actual} == {
        "allow",
        "block",
    }
    assert {row.rule for row in actual} == {
        None,
        *(rule.name for rule in queries.URL_RULES),
    }


def test_quality_auc_and_accuracy_on_held_out_documents(spark, tables, folder):
    actual = collect_by_key(queries.quality_scores(spark, folder), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    labelled = [
        (row["quality"], actual[row["doc_id"]]) for row in tables["labels"].to_pylist()
    ]
    held_out = [
        (label, row.score, row.predicted) for label, row in labelled if row.held_out
    ]
    labels, scores, predictions = np.array(held_out).T
    assert pairwise_auc(labels, scores) > 0.95 and np.mean(labels == predictions) > 0.93
