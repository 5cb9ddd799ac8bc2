"""Column expressions for URL parsing and lexical feature extraction."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
)

from offerscore.functions.common import ratio_or_zero

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty without ``://``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL. Features are null only if the URL is null."""
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": ratio_or_zero(_count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": ratio_or_zero(_count_matches(host, "[0-9]"), length(host)),
        "entropy": _entropy(url),
        "parameters": _count_matches(query, "[^&;]+"),
    }


def extract_suffixes(url: Column) -> dict[str, Column]:
    """Extract the host suffixes and file extension for which the model learns block rates."""
    host = extract_host(url)
    return {
        "top_level_domain": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "subdomain": substring_index(host, ".", -3),
        "extension": _ascii_lower(
            regexp_extract(extract_path(url), r"\.(\w{1,8})\z", 1)
        ),
    }


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the character distribution, in bits per character."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
