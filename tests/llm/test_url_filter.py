"""Test URL rules against hand-computed results and the model on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from offerscore.llm.boosted_trees import fit_boosted_trees
from offerscore.llm.queries import URL_RULES
from offerscore.llm.url_features import lexical_features
from offerscore.llm.url_filter import (
    UrlRule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from offerscore.sources.tables import local_table
from tests.llm.support import assert_extra_columns_unchanged, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
# Each entry is (URL, expected host, expected path, expected matching rule).
CASES = [
    ("https://Shop.COM/A?b#c", "shop.com", "/A", "com/"),
    ("https://shop.com", "shop.com", "", None),
    ("https://shop.com?next=/en/", "shop.com", "", None),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
    (
        "http://a.www.example.com/en/x",
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/"),
    ("http://example.com/EN/x", "example.com", "/EN/x", "com/"),
    ("http://a.net/fr/http://b.com/", "a.net", "/fr/http://b.com/", "net/fr/"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None),
    ("ftp://ÉX.org/a\nb#/es/", "Éx.org", "/a\nb", None),
    (
        "http://a.net/es/" + "long/" * 20_000,
        "a.net",
        "/es/" + "long/" * 20_000,
        "net/es/",
    ),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def make_labelled_urls(seed, n_urls):
    """Generate URLs labelled as blocked only if they have a random host, many query parameters or a bad suffix."""
    rng, rows = random.Random(seed), []
    for _ in range(n_urls):
        variant = rng.randrange(6)
        host = (
            f"{rng.getrandbits(48):x}"
            if variant == 0
            else rng.choice(["news", "library", "my-garden"])
        )
        query = "&".join(
            f"k{i}=v"
            for i in range(rng.randint(5, 9) if variant == 1 else rng.randint(0, 2))
        )
        suffix = "bad" if variant == 2 else rng.choice(["org", "com"])
        path = "part/" * rng.randrange(3) + str(rng.randrange(999))
        rows.append((f"https://{host}.example.{suffix}/{path}?{query}", variant < 3))
    return rows


def test_longest_matching_rule_applies_and_untrained_model_allows_unmatched_urls(spark):
    pages_df = with_conflicting_columns(
        local_table(spark, [case[:1] for case in CASES], "url string"),
        "host",
        "rule",
        "verdict",
    )
    untrained_model = train_url_model(
        local_table(spark, [("https://a.org/", None)], LABELLED_URL_SCHEMA)
    )
    actual = classify_urls(pages_df, untrained_model, URL_RULES).collect()
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert [(row.url, row.host, row.path, row.rule) for row in actual] == CASES
    assert [row.verdict for row in actual] == [
        verdicts.get(case[3], "allow") for case in CASES
    ]
    assert {row.block_probability for row in actual} == {0.5}
    assert_extra_columns_unchanged(actual)
    assert classify_urls(pages_df.limit(0), untrained_model).collect() == []


def test_seed_labels_apply_rules_before_host_keywords_and_block_on_ties(spark):
    rules = [UrlRule("allow", "org"), UrlRule("block", "org"), UrlRule("allow", "com")]
    blocked = {"http://a.org/x", "http://best-casino7.net/"}
    allowed = {"http://casino.com/", "http://casinos.net/", "http://a.net/casino", None}
    pages_df = local_table(spark, [(url,) for url in blocked | allowed], "url string")
    assert dict(generate_seed_labels(pages_df, rules).collect()) == {
        url: url in blocked for url in blocked | allowed
    }
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "org")


def test_lexical_features_match_hand_computed_values(spark):
    def extract_features(url):
        columns = [
            value.alias(name) for name, value in lexical_features(lit(url)).items()
        ]
        return spark.range(1).select(*columns).first().asDict()

    actual = extract_features("http://a-1.org/x/22?k=v&l#m&n")
    expected = {
        "length": 29,
        "host_depth": 2,
        "path_depth": 2,
        "parameters": 2,
        "digit_ratio": 3 / 29,
    }
    assert {name: actual[name] for name in expected} == expected
    assert extract_features("aab🙂")["entropy"] == pytest.approx(1.5) and set(
        extract_features("").values()
    ) == {0}


def test_model_trained_on_bounded_sample_classifies_held_out_urls(spark):
    training_df = local_table(
        spark,
        [*make_labelled_urls(1, 4000), (None, True), (None, True)],
        LABELLED_URL_SCHEMA,
    )
    model = train_url_model(
        with_conflicting_columns(training_df, "numbers"), max_urls=1000
    )
    predictions = classify_urls(
        local_table(spark, make_labelled_urls(2, 600), LABELLED_URL_SCHEMA), model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.98
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(features[:2000], labels[:2000], trees=30, depth=3)
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
