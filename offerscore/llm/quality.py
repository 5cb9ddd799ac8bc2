"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. The bytes saved by the good dictionary, per byte
of input, are calibrated to a probability by a logistic regression fitted on documents held out from both
dictionaries. Training reads a bounded sample; scoring is a map over the documents with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
)

from offerscore.functions.scores import sigmoid
from offerscore.llm.frames import (
    make_arrow_udf,
    hash_sample,
    text_or_empty,
    unique_column_name,
    with_outputs,
    workspace,
)

# Compress in blocks. Otherwise a long text's own history dominates and both dictionaries give about the same size.
BLOCK_BYTES = 512
COMPRESSION_LEVEL = 3
# Text length at which the saving gets half weight. Very short texts compress similarly under any dictionary.
HALF_EVIDENCE_BYTES = 64
QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class CompressionDictionaries:
    """Serialized zstandard dictionaries for good and bad text."""

    good: bytes
    bad: bytes

    def saving(self, spark: SparkSession, text: Column) -> Column:
        """Return the compressed size under the bad dictionary minus that under the good one, per byte of text."""
        return make_arrow_udf(spark, self._savings, "double")(text.cast("binary"))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.good, self.bad))
        options = {
            "level": COMPRESSION_LEVEL,
            "write_content_size": False,
            "write_dict_id": False,
        }
        return [
            zstandard.ZstdCompressor(dict_data=dictionary, **options)
            for dictionary in dictionaries
        ]

    def _savings(self, texts: pa.Array) -> pa.Array:
        contents = texts.to_pylist()
        blocks = [
            [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
            for text in contents
        ]
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(map(len, map(compressor.compress, text_blocks)))
                    for text_blocks in blocks
                ]
            )
            for compressor in self._compressors
        )
        return pa.array(
            (bad_sizes - good_sizes) / np.maximum([len(text) for text in contents], 1)
        )


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries and the weights applied to ``_calibration_terms`` to get the log-odds of a good document."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_blocks: int = 10_000,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Fit the classifier on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_documents`` labelled texts are sampled by hash. Half are used for calibration; the rest supply at
    most ``max_blocks`` blocks per class to train the dictionaries. Other labels, null ids and null or empty texts
    are excluded. Duplicate rows count once, and a text with both labels counts for both classes. If there are no
    labelled texts, every text scores 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    with workspace(docs) as store:
        matched_labels = store(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = store(hash_sample(matched_labels, max_documents))
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = store(texts.where("text != ''").select("text", "quality").distinct())
        if sample.count() > max_documents:
            sample = store(hash_sample(sample, max_documents))
        is_calibration = pmod(F.hash("text"), lit(2)) == 0
        good_dict, bad_dict = (
            _train_dictionary(
                sample.where(~is_calibration & (col("quality") == label)),
                max_blocks,
                dictionary_bytes,
            )
            for label in (1, 0)
        )
        dictionaries = CompressionDictionaries(good_dict, bad_dict)
        calibration_df = sample.where(is_calibration).withColumn(
            "saving", dictionaries.saving(docs.sparkSession, col("text"))
        )
        calibration_rows = calibration_df.select(
            "quality", *_calibration_terms(col("saving"))
        ).collect()
    calibration_data = np.array(sorted(calibration_rows), float).reshape(-1, 4)
    return QualityModel(
        dictionaries,
        tuple(_fit_logistic(calibration_data[:, 1:], calibration_data[:, 0]).tolist()),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that the full ``text`` is good. The score depends only on the text.

    A null or empty text scores 0. Rows are scored independently, so null ids, duplicate rows and empty input
    need no special handling.
    """

    def build_outputs(saving: Column) -> dict[str, Column]:
        log_odds = sum(
            term * weight
            for term, weight in zip(
                _calibration_terms(saving), model.weights, strict=True
            )
        )
        return {
            output_col: when(text_or_empty() == "", 0.0).otherwise(sigmoid(log_odds))
        }

    return with_outputs(
        docs,
        model.dictionaries.saving(docs.sparkSession, text_or_empty()),
        build_outputs,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    score_col = f"{unique_column_name(docs)}score"
    return (
        score_quality(docs, model, score_col)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set for model evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _train_dictionary(
    texts: DataFrame, max_blocks: int, dictionary_bytes: int
) -> bytes:
    content = col("text").cast("binary")
    starts = sequence(lit(1), F.length(content), lit(BLOCK_BYTES))
    exploded = texts.select(content.alias("content"), explode(starts).alias("start"))
    blocks = exploded.select(
        substring("content", col("start"), BLOCK_BYTES).alias("block")
    )
    return _build_dictionary(
        hash_sample(blocks, max_blocks).toArrow()["block"].to_pylist(), dictionary_bytes
    )


def _build_dictionary(blocks: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a dictionary, falling back to the concatenated raw blocks if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, blocks, k=200, d=8, steps=1, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:dictionary_bytes]


def _calibration_terms(saving: Column) -> list[Column]:
    length = octet_length(text_or_empty()).cast("double")
    length_weight = length / (length + HALF_EVIDENCE_BYTES)
    return [lit(1.0), length_weight, length_weight * saving * 100]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1, n_iter: int = 30
) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    The L2 penalty keeps the weights finite when the classes are perfectly separable or one is absent.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(n_iter):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return weights
