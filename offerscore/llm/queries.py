"""Predefined corpus reports over a data directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from offerscore.llm import bpe
from offerscore.llm.decontamination import find_contamination
from offerscore.llm.frames import text_or_empty
from offerscore.llm.line_dedup import remove_repeated_lines
from offerscore.llm.near_dedup import find_near_duplicate_groups
from offerscore.llm.quality import (
    QUALITY_THRESHOLD,
    is_held_out,
    score_quality,
    train_quality_model,
)
from offerscore.llm.segments import resolve_tokenizer_path
from offerscore.llm.substring_dedup import remove_repeated_passages
from offerscore.llm.token_counts import count_tokens
from offerscore.llm.url_filter import (
    UrlRule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from offerscore.llm.warc_reader import extract_pages, read_archives
from offerscore.llm.warc_writer import write_archives
from offerscore.operators.batches import use_all_cores
from offerscore.sources.scratch import new_scratch_path
from offerscore.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))
    docs = use_all_cores(read_table(spark, data_dir, "documents"))
    return bpe.audit_round_trip(docs, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    docs = use_all_cores(read_table(spark, data_dir, "documents"))
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, its matched benchmark items, their count and maximum containment."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines or runs of lines removed, and the number of lines removed."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's size, digest and type."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = extract_pages(read_archives(spark, archive_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and the SHA-256 of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    digest = sha2(_normalize_whitespace(text_or_empty()), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.8 on 4-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to a model trained on the seed labels."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, train_url_model(generate_seed_labels(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted class, from a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"[\x09-\x0D]\s*|\x20\s+", " "))
