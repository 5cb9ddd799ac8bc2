"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains ``labels``
and ``benchmark``. All stages except the last preserve their input columns, regardless of name. Texts are
never truncated, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from offerscore.llm import bpe
from offerscore.llm.decontamination import drop_contaminated, find_contamination
from offerscore.llm.frames import unique_column_name, workspace
from offerscore.llm.line_dedup import drop_repeated_lines
from offerscore.llm.near_dedup import drop_near_duplicates
from offerscore.llm.quality import is_held_out, filter_by_quality, train_quality_model
from offerscore.llm.queries import RANK_FILE
from offerscore.llm.segments import resolve_tokenizer_path
from offerscore.operators.batches import use_all_cores
from offerscore.session import build_session
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table, write_table

LEAK_RULE = {"shingle_words": 5, "threshold": 0.8}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the compression-based quality classifier.

    Null and empty texts are dropped. Each row is classified by its text alone, even if its id is null or duplicated.
    """
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return filter_by_quality(docs, train_quality_model(docs, train_labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, update ``n_chars`` and drop documents with no lines left.

    Contaminated documents that lose any line are also dropped, as ``decontaminate`` could miss a partial benchmark item.
    Null and empty texts are kept. Null ids sort last, and rows with the same id and text get the same result.
    """
    temp_col = unique_column_name(docs)
    text_bytes = octet_length("text")
    flagged = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), output=temp_col, **LEAK_RULE
    )
    bytes_if_contaminated = when(size(temp_col) > 0, text_bytes)
    deduplicated = drop_repeated_lines(
        flagged.withColumn(temp_col, bytes_if_contaminated)
    )
    cleaned = deduplicated.where(
        col(temp_col).isNull() | (col(temp_col) == text_bytes)
    ).drop(temp_col)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate rows with the same id and text.

    Rows with a null id or null or empty text are kept unclustered. Texts sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), **LEAK_RULE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with losslessly encoded ``token_ids`` and add the token count as ``n_tokens``.

    All rows are kept. Null and empty texts produce no tokens.
    """
    encoded = bpe.encode(
        use_all_cores(docs), bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    The last stage overwrites ``output``, which defaults to a new path in the shared checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(docs) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "tokens"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="Parquet folder to replace with the result")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
