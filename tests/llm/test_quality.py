"""Test the compression-based quality classifier on held-out texts and edge cases."""

import random

import numpy as np
import pytest

from offerscore.llm.quality import filter_by_quality, score_quality, train_quality_model
from offerscore.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    with_edge_case_ids,
)

# Synthetic vocabularies indexed by label: 0 is low quality and 1 is high quality.
VOCABULARIES = (
    "CLICK!!! $$$FREE winner### cheap%%% BUY-NOW jackpot*** |menu| login>>".split(),
    "the river carries silt towards a valley where farmers have grown barley since early times".split(),
)


def make_text(quality, seed, n_words=150):
    return " ".join(random.Random(seed).choices(VOCABULARIES[quality], k=n_words))


def labels(spark, rows):
    return local_table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(doc_id, make_text(doc_id % 2, doc_id)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (0, 1),
        (3, None),
        (5, 7),
        (400, 1),
        (401, 0),
        (999, 1),
    ]
    docs_df = documents(
        spark, [*rows, rows[7], (400, None), (401, ""), (None, "no id")]
    )
    return docs_df, labels(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def classifier(training):
    return train_quality_model(*training, max_documents=300)


def test_classifies_held_out_texts(spark, classifier):
    docs_df = documents(
        spark,
        [
            (doc_id, make_text(doc_id % 2, -doc_id, 20 + doc_id))
            for doc_id in range(1, 101)
        ],
        "score",
    )
    filtered_df = filter_by_quality(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 101, 2))


def test_edge_case_scores_depend_only_on_full_text(spark, classifier):
    long_good = make_text(1, 1, 50_000)
    good_prefix_spam = f"{make_text(1, 1, 3000)} {make_text(0, 1, 50_000)}"
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, good_prefix_spam, long_good, long_good]
    )
    actual = score_quality(documents(spark, rows, "score"), classifier).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= row.score == scores[row.text] <= 1 for row in actual
    )
    assert (
        scores[None] == scores[""] == 0
        and scores[good_prefix_spam] < 0.1
        and scores[long_good] > 0.9
    )
    assert_extra_columns_unchanged(actual)


def test_model_is_independent_of_partitioning(training, classifier):
    docs_df, labels_df = training
    assert (
        train_quality_model(
            docs_df.repartition(5), labels_df.repartition(2), max_documents=300
        )
        == classifier
    )


@pytest.mark.parametrize(
    ("label", "lowest", "highest"), [(None, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_training_with_null_or_single_class_labels(spark, label, lowest, highest):
    docs_df = documents(spark, [(doc_id, make_text(1, doc_id)) for doc_id in range(12)])
    model = train_quality_model(
        docs_df, labels(spark, [(doc_id, label) for doc_id in range(8)])
    )
    scores = np.array([row.score for row in score_quality(docs_df, model).collect()])
    assert lowest <= scores.min() and scores.max() <= highest


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, train_quality_model(empty_df, labels(spark, []))
        ).collect()
        == []
    )
