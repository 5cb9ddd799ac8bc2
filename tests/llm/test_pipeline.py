"""Test the corpus pipeline on a small corpus in which each stage has something to remove."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offerscore.llm.bpe import decode, read_ranks
from offerscore.llm.queries import RANK_FILE
from offerscore.llm.segments import resolve_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    random_text,
)

EXTRA_COLUMNS = (*CONFLICTING_COLUMNS, "score", "leaks", "n_lines", "kept")
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "n_chars": "int64"}
    | dict.fromkeys(EXTRA_COLUMNS, "string")
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})

BENCHMARK_ITEM = random_text("item", 30)
BOILERPLATE = "\n".join(random_text(f"menu {line}", 6) for line in range(3))


def make_spam_text(seed):
    """Generate synthetic spam text."""
    return " ".join(
        random.Random(seed).choices(
            ["CLICK!!!", "$$$FREE", "jackpot***", "|login|"], k=100
        )
    )


def write_corpus(folder, texts, labels, benchmark_items):
    docs = [(doc_id, text, len(text or ""), *EXTRA_COLUMNS) for doc_id, text in texts]
    tables = {
        "documents": (docs, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark_items, BENCHMARK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each pipeline stage."""
    captured = []

    def capture_input(stage):
        return lambda spark, docs_df, folder: captured.append(
            docs_df.collect()
        ) or stage(spark, docs_df, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_drops_expected_documents_and_remainder_is_tokenized(
    spark, tmp_path, stage_inputs
):
    clean = {doc_id: random_text(doc_id, 120) for doc_id in range(100)} | {
        100: f"{BOILERPLATE}\n{random_text(100, 120)}"
    }
    clean |= {101: random_text(101, 20_000), None: random_text("no id", 120)}
    low_quality = {doc_id: make_spam_text(doc_id) for doc_id in range(200, 240)} | {
        240: None,
        241: "",
    }
    injected = {
        300: f"{random_text(300, 120)}\n{BOILERPLATE}",
        301: clean[100],
        302: clean[5],
        303: f"{clean[6]} w1",
        304: f"{random_text(304, 200)} {BENCHMARK_ITEM}",
    }
    labels = [(doc_id, 1) for doc_id in range(100)] + [
        (doc_id, 0) for doc_id in range(200, 230)
    ]
    folder = write_corpus(
        tmp_path,
        [*(clean | low_quality | injected).items(), (7, clean[7])],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    result = decode(
        corpus_pipeline.run(spark, folder),
        read_ranks(resolve_tokenizer_path(RANK_FILE)),
    ).collect()
    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(low_quality), {301, 302}, {303}, {304}]
    assert all(
        list(rows[0].asDict()) == DOCUMENTS_SCHEMA.names for rows in stage_inputs
    )
    assert {row.doc_id: row.decoded.decode() for row in result} == clean | {
        300: random_text(300, 120)
    }
    assert len(result) == len(clean) + 1
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.decoded), len(row.token_ids))
        for row in result
    )
    assert_extra_columns_unchanged(result)


def test_line_deduplication_does_not_mask_benchmark_contamination(spark, tmp_path):
    question = random_text("question", 20)
    answer = random_text("answer", 10)
    texts = [
        answer,
        f"{random_text(1, 30)} {question}\n{answer}",
        f"{random_text(2, 30)}\n{answer}",
    ]
    folder = write_corpus(tmp_path, enumerate(texts), [], [(1, f"{question} {answer}")])
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    decontaminated_df = corpus_pipeline.decontaminate(spark, deduplicated_df, folder)
    assert dict(decontaminated_df.select("doc_id", "text").collect()) == {
        0: answer,
        2: random_text(2, 30),
    }


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
