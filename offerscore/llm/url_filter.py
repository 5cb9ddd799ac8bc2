"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Training uses a bounded sample. Inference is map-only and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    concat,
    lit,
    split,
    struct,
    when,
)

from offerscore.llm.arrays import bind
from offerscore.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from offerscore.llm.frames import (
    make_arrow_udf,
    hash_sample,
    text_or_empty,
    with_outputs,
)
from offerscore.llm.url_features import (
    extract_host,
    lexical_features,
    extract_path,
    extract_suffixes,
)

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
PRIOR_URLS = 20
# Train on out-of-fold suffix rates to avoid target leakage through rare suffixes.
FOLDS = 5
# Keywords common in the hostnames of gambling, adult, pharmacy and piracy spam.
SEED_WORDS = (
    "betting",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "torrent",
    "warez",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"{self} needs the verdict allow or block, and a host in lower case"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


class SuffixRates(NamedTuple):
    """The overall block rate and the per-suffix block rates for each kind of suffix."""

    overall: float
    by_kind: Mapping[str, pd.Series]

    def of(self, suffixes: pd.DataFrame) -> np.ndarray:
        """Target-encode each suffix as its block rate minus the overall rate. Unseen suffixes map to 0."""
        encoded = [
            rates.reindex(suffixes[kind], fill_value=self.overall)
            for kind, rates in self.by_kind.items()
        ]
        return np.column_stack(encoded) - self.overall


class UrlModel(NamedTuple):
    """A boosted-tree URL classifier whose inputs are the lexical features followed by the encoded suffixes."""

    suffix_rates: SuffixRates
    trees: BoostedTrees

    def block_probabilities(
        self, lexical: pa.StructArray, suffixes: pa.StructArray
    ) -> pa.Array:
        """Predict the block probability of each URL in a batch."""
        features = np.hstack(
            [
                _structs_to_pandas(lexical).to_numpy(float),
                self.suffix_rates.of(_structs_to_pandas(suffixes)),
            ]
        )
        return pa.array(self.trees.probabilities(features))


def generate_seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], keywords: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return each ``url`` with a weak ``blocked`` label, for crawls without manual labels.

    A matching rule determines the label. Other URLs are labelled blocked if a host token is in ``keywords``, and
    allowed otherwise. Without these negative examples, the model would block everything the rules do not cover.
    """
    url = text_or_empty("url")
    has_keyword = arrays_overlap(
        split(extract_host(url), "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    return pages.select(
        "url",
        coalesce(_match_rule(url, rules)["verdict"] == "block", has_keyword).alias(
            "blocked"
        ),
    )


def train_url_model(
    labelled: DataFrame, *, max_urls: int = 100_000, trees: int = 40, depth: int = 4
) -> UrlModel:
    """Fit the model on ``url`` and the boolean ``blocked``, using a hash-based sample of at most ``max_urls`` rows.

    Null labels are dropped, null URLs are treated as empty, and rows are deduplicated.
    """
    examples = (
        labelled.select(
            text_or_empty("url").alias("url"), F.col("blocked").cast("boolean")
        )
        .dropna()
        .distinct()
    )
    sample = (
        hash_sample(examples, max_urls)
        .select("blocked", *_model_inputs(F.col("url")))
        .toArrow()
    )
    labels = sample["blocked"].to_numpy().astype(float)
    lexical, suffixes = (
        _structs_to_pandas(sample[name].combine_chunks())
        for name in ("numbers", "endings")
    )

    oof_rates = np.zeros(suffixes.shape)
    folds = np.arange(len(labels)) % FOLDS
    for held_out in (folds == fold for fold in range(FOLDS)):
        oof_rates[held_out] = _compute_suffix_rates(
            suffixes[~held_out], labels[~held_out]
        ).of(suffixes[held_out])
    features = np.hstack([lexical.to_numpy(float), oof_rates])
    return UrlModel(
        _compute_suffix_rates(suffixes, labels),
        fit_boosted_trees(features, labels, trees, depth),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, the matched ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with block rules winning ties. If no rule matches, a URL is blocked
    when its probability exceeds the threshold. Null URLs are treated as empty; like any URL without ``://``, they
    have an empty host and path and fall back to the model. Rows are classified independently, regardless of URL
    length, so null ids, duplicate rows and empty inputs need no special handling.
    """
    url = text_or_empty("url")
    probability = make_arrow_udf(
        pages.sparkSession, model.block_probabilities, "double"
    )(*_model_inputs(url))

    def build_outputs(result: Column) -> dict[str, Column]:
        model_verdict = when(result["probability"] > threshold, "block").otherwise(
            "allow"
        )
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": result["rule"]["name"],
            "verdict": coalesce(result["rule"]["verdict"], model_verdict),
            "block_probability": result["probability"],
        }

    result = struct(
        _match_rule(url, rules).alias("rule"), probability.alias("probability")
    )
    return with_outputs(pages, result, build_outputs)


def _match_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, or null if none matches."""

    def find_first_match(url_parts: Column) -> Column:
        matches = (
            when(
                url_parts["host"].endswith(f".{rule.host}")
                & url_parts["path"].startswith(rule.path),
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(
                rules,
                key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
            )
        )
        return coalesce(
            *matches, lit(None).cast("struct<name: string, verdict: string>")
        )

    return bind(
        struct(
            concat(lit("."), extract_host(url)).alias("host"),
            extract_path(url).alias("path"),
        ),
        find_first_match,
    )


def _model_inputs(url: Column) -> list[Column]:
    groups = {"numbers": lexical_features(url), "endings": extract_suffixes(url)}
    return [
        struct(*(col.alias(name) for name, col in cols.items())).alias(kind)
        for kind, cols in groups.items()
    ]


def _structs_to_pandas(structs: pa.StructArray) -> pd.DataFrame:
    return pa.RecordBatch.from_struct_array(structs).to_pandas()


def _compute_suffix_rates(suffixes: pd.DataFrame, labels: np.ndarray) -> SuffixRates:
    overall = (labels.sum() + 1) / (len(labels) + 2)
    groups = {
        kind: pd.Series(labels).groupby(suffixes[kind].to_numpy()) for kind in suffixes
    }
    rates = {
        kind: (group.sum() + PRIOR_URLS * overall) / (group.size() + PRIOR_URLS)
        for kind, group in groups.items()
    }
    return SuffixRates(overall, rates)
