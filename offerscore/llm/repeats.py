"""Finds and removes long duplicate spans of words or lines across a corpus using seed-and-extend matching.

1. Deduplicate exact copies and join documents on their winnowed anchors.
2. Use the earliest seed of each shared anchor as its pivot. Extend every other seed against the pivot in both
   directions, so the number of comparisons is linear rather than quadratic in a passage's occurrences.
3. Two later seeds may match each other where they differ from the pivot, so compare the windows that no match
   covered by hash. This makes the result exact.
4. Merge overlapping matches into maximal spans and remove them from the text.

Anchors and windows are aggregated before the shuffle. The joins back to them are between materialized tables,
so adaptive query execution can split skewed keys. No row ever collects data from more than one document.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    min_by,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from offerscore.llm.frames import (
    Materializer,
    make_arrow_udf,
    checkpoint_result,
    text_digest,
    text_or_empty,
    unique_column_name,
    with_lookup,
    with_outputs,
)
from offerscore.llm.hashing import unit_bounds
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.winnowing import ANCHORS_TYPE, CONTEXTS_TYPE, Winnowing

UnitHasher = Callable[[pa.Array], RaggedArray]

_MAX_ID = 2**63 - 1
_END_OF_TEXT = 2**31 - 1
_REMOVAL_SCHEMA = (
    "struct<units: bigint, spans: array<struct<start: int, end: int>>, rest: binary>"
)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def as_sequences(docs: DataFrame, content: Column) -> DataFrame:
    """Select the input columns for ``find_duplicate_spans``: ``rank`` (corpus order), ``digest`` and ``content``."""
    return docs.select(
        _rank().alias("rank"),
        text_digest(text_or_empty()).alias("digest"),
        content.alias("content"),
    )


def find_duplicate_spans(
    sequences: DataFrame,
    hash_units: UnitHasher,
    winnowing: Winnowing,
    keep_first: bool,
    store: Materializer,
) -> DataFrame:
    """For each text with duplicates, return the ``spans`` of units to remove from its first row and later copies.

    ``hash_units`` converts a batch of ``content`` to unit hashes. A span covers windows that also occur elsewhere
    or, with ``keep_first``, that also occur earlier.
    """
    spark = sequences.sparkSession
    anchors_udf = make_arrow_udf(
        spark, lambda content: winnowing.anchors(hash_units(content)), ANCHORS_TYPE
    )
    anchored = sequences.select(
        "rank", "digest", anchors_udf("content").alias("anchors")
    ).where("size(anchors) > 0")
    texts = store(
        anchored.groupBy("digest")
        .agg(
            F.min("rank").alias("rank"),
            count("*").alias("copies"),
            F.first("anchors").alias("anchors"),
        )
        .withColumn("doc", _document_key())
    )

    seeds = texts.select("doc", inline("anchors"))
    shared_anchors = store(
        seeds.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor")
    )
    anchors_by_doc = store(
        seeds.join(shared_anchors, "anchor")
        .groupBy("doc")
        .agg(collect_list("anchor").alias("wanted"))
    )

    def extract_contexts(content: pa.Array, anchors: pa.Array) -> pa.Array:
        return winnowing.contexts(
            hash_units(content), RaggedArray.from_lists(anchors).values
        )

    candidates = sequences.select(_document_key().alias("doc"), "content").join(
        anchors_by_doc, "doc"
    )
    contexts = candidates.select(
        "doc",
        make_arrow_udf(spark, extract_contexts, CONTEXTS_TYPE)(
            "content", "wanted"
        ).alias("contexts"),
    )
    matches = store(
        _extend_seed_matches(
            store(contexts.select("doc", inline("contexts"))), winnowing.window, store
        )
    )

    all_spans = _matched_spans(matches, keep_first).union(
        _leftover_spans(matches, winnowing.window, keep_first, store)
    )
    spans_by_doc = all_spans.groupBy("doc").agg(collect_set("span").alias("spans"))
    duplicates = (
        texts.drop("anchors")
        .join(spans_by_doc, "doc", "left")
        .where("copies > 1 OR spans IS NOT NULL")
    )
    first_row_spans = (
        col("spans")
        if keep_first
        else when(col("copies") > 1, _full_text_span()).otherwise(col("spans"))
    )
    return checkpoint_result(
        duplicates.select(
            "digest", col("rank").alias("first_rank"), first_row_spans.alias("spans")
        )
    )


def remove_duplicate_spans(
    docs: DataFrame,
    duplicates: DataFrame,
    separators: bytes,
    count_as: str,
    prefix: str = "",
) -> DataFrame:
    """Remove the spans from ``text`` and add the unit count, ``n_removed`` and the merged ``removed_spans``.

    The names of the three added columns start with ``prefix``.
    """
    lookup_col = f"{unique_column_name(docs)}repeats"
    joined = with_lookup(docs, text_digest(text_or_empty()), duplicates, lookup_col)
    spans = when(_rank() > col(lookup_col)["first_rank"], _full_text_span()).otherwise(
        col(lookup_col)["spans"]
    )
    remove_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts, batch_spans: _remove_spans_batch(texts, batch_spans, separators),
        _REMOVAL_SCHEMA,
    )

    def build_outputs(result: Column) -> dict[str, Column]:
        n_removed = aggregate(
            result["spans"],
            lit(0),
            lambda acc, span: acc + (span["end"] - span["start"]),
        )
        return {
            "text": coalesce(result["rest"].cast("string"), col("text")),
            f"{prefix}{count_as}": result["units"],
            f"{prefix}n_removed": n_removed.cast("bigint"),
            f"{prefix}removed_spans": result["spans"],
        }

    return with_outputs(
        joined, remove_udf(text_or_empty(), sort_array(spans)), build_outputs
    ).drop(lookup_col)


def _rank() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))


def _document_key() -> Column:
    """Return a sortable key that distinguishes texts even when they share an id."""
    return struct("rank", col("digest")["high"].alias("hash"))


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _full_text_span() -> Column:
    return array(_span(lit(0), lit(_END_OF_TEXT)))


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(first, second, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _extend_seed_matches(
    contexts: DataFrame, window_size: int, store: Materializer
) -> DataFrame:
    """Return each seed's ``left`` and ``right`` match lengths against its pivot, and its ``leftover`` windows."""
    context = col("context")
    lead = col("lead")
    start = col("starts")[0]
    seeds = contexts.withColumns(
        {
            "place": struct("doc", (start + lead).alias("position")),
            "before": reverse(F.slice(context, 1, lead)),
            "onward": F.slice(context, lead + 1, size(context) - lead),
        }
    )
    earliest_seed = min_by(struct("place", "before", "onward"), "place")
    pivots = store(
        seeds.groupBy("anchor").agg(
            earliest_seed.alias("pivot"), count("*").alias("seeds")
        )
    )
    extended = seeds.join(pivots, "anchor").withColumns(
        {
            "left": _common_prefix_length(col("before"), col("pivot.before")),
            "right": _common_prefix_length(col("onward"), col("pivot.onward")),
        }
    )

    left, right = col("left"), col("right")
    offsets = sequence(lit(0), size(context) - window_size)
    uncovered = F.filter(
        offsets,
        lambda offset: (offset < lead - left) | (offset + window_size > lead + right),
    )

    def hash_window(offset: Column) -> Column:
        return struct(
            xxhash64(F.slice(context, offset + 1, window_size)).alias("hash"),
            (start + offset).alias("start"),
        )

    return extended.select(
        "place",
        when(
            (left + right >= window_size) & (col("place") != col("pivot.place")),
            col("pivot.place"),
        ).alias("twin"),
        "left",
        "right",
        "starts",
        size(context).alias("length"),
        when(col("seeds") > 2, transform(uncovered, hash_window)).alias("leftover"),
    )


def _matched_spans(matches: DataFrame, keep_first: bool) -> DataFrame:
    """Return the spans that match a pivot, plus the spans of contexts repeated within a document."""

    def select_spans(df: DataFrame, location_col: str) -> DataFrame:
        position = col(location_col)["position"]
        return df.select(
            f"{location_col}.doc",
            _span(position - col("left"), position + col("right")).alias("span"),
        )

    occurrences = matches.where("size(starts) > 1").select(
        "*", posexplode("starts").alias("occurrence", "start")
    )
    within_doc_spans = occurrences.where(col("occurrence") >= int(keep_first)).select(
        "place.doc", _span(col("start"), col("start") + col("length")).alias("span")
    )
    pivot_matches = matches.where("twin IS NOT NULL")
    spans = select_spans(pivot_matches, "place").union(within_doc_spans)
    if keep_first:
        return spans
    pivot_extents = pivot_matches.groupBy("twin").agg(
        F.max("left").alias("left"), F.max("right").alias("right")
    )
    return spans.union(select_spans(pivot_extents, "twin"))


def _leftover_spans(
    matches: DataFrame, window_size: int, keep_first: bool, store: Materializer
) -> DataFrame:
    """Find duplicates among the windows that differ from their pivot. Every copy of such a window is in this set."""
    windows = matches.select("place.doc", inline("leftover")).withColumn(
        "place", struct("doc", "start")
    )
    extra_aggs = [F.min("place").alias("first")] if keep_first else []
    hash_counts = windows.groupBy("hash").agg(count("*").alias("uses"), *extra_aggs)
    duplicates = windows.join(store(hash_counts.where("uses > 1")), "hash")
    to_remove = duplicates.where("place > first") if keep_first else duplicates
    return to_remove.select(
        "doc", _span(col("start"), col("start") + window_size).alias("span")
    )


def _remove_spans_batch(
    texts: pa.Array, spans: pa.Array, separators: bytes
) -> pa.Array:
    """Remove spans from a batch of texts, returning structs that match ``_REMOVAL_SCHEMA``.

    ``rest`` is null when nothing is removed. Each text's spans must be sorted.
    """
    data = RaggedArray.from_bytes(texts)
    starts, ends = unit_bounds(data, separators)
    bounds = np.column_stack([field.to_numpy() for field in spans.flatten().flatten()])
    spans_by_row = RaggedArray.from_sizes(
        bounds, spans.value_lengths().fill_null(0).to_numpy()
    )
    merged = [[] for _ in texts]
    cleaned = [None] * len(texts)
    for row in np.flatnonzero(spans_by_row.sizes):
        row_offset = data.offsets[row]
        unit_slice = slice(*starts.offsets[row : row + 2])
        merged[row] = _merge(
            np.minimum(spans_by_row.row(row), unit_slice.stop - unit_slice.start)
        )
        cleaned[row] = _remove_spans(
            data.row(row).tobytes(),
            starts.values[unit_slice] - row_offset,
            ends[unit_slice] - row_offset,
            merged[row],
        )
    fields = [
        pa.array(starts.sizes),
        pa.array(merged, _ARROW_SPANS),
        pa.array(cleaned, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, names=["units", "spans", "rest"])


def _merge(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    max_ends = np.maximum.accumulate(spans[:, 1])
    gaps = np.flatnonzero(spans[1:, 0] > max_ends[:-1])
    return list(
        zip(spans[[0, *(gaps + 1)], 0].tolist(), max_ends[[*gaps, -1]].tolist())
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span with its trailing separators, or with its leading separators if it ends the text."""
    if spans == [(0, len(starts))]:
        return b""
    parts, cursor = [], 0
    for start, end in spans:
        is_last = end == len(starts)
        parts.append(text[cursor : ends[start - 1] if is_last else starts[start]])
        cursor = ends[-1] if is_last else starts[end]
    return b"".join([*parts, text[cursor:]])
