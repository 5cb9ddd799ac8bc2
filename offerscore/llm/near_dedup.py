"""Groups near-duplicate documents using LSH banding over their HyperMinHash sketches.

1. Sketch every text and deduplicate exact copies.
2. Bucket the texts by band. Full shingle sets are fetched only for texts that share a bucket.
3. Compare each text with the pivot (the most central text) of each of its buckets, which connects a cluster of
   near-duplicates with about one comparison per member.
4. Exhaustively search the buckets that still contain multiple components for edges between those components.

Every edge is first estimated from the sketches and then verified on the full sets, so there are no false positives.
The false negative rate is about 3 in a million for a pair right at the threshold, and 2 in a billion at 0.85.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    struct,
)

from offerscore.llm import hyperminhash
from offerscore.llm.components import connected_components
from offerscore.llm.frames import (
    Materializer,
    make_arrow_udf,
    splittable,
    checkpoint_result,
    text_digest,
    text_or_empty,
    workspace,
)
from offerscore.llm.hashing import (
    WHITE_SPACE,
    to_exact_fraction,
    shingle_sets,
    unit_hashes,
)
from offerscore.llm.ragged import RaggedArray
from offerscore.llm.verification import verify_candidate_pairs


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each document is represented by the distinct shingles of its full text, with A-Z lowercased and words split on
    ASCII whitespace; a text shorter than ``shingle_words`` is a single shingle. Two documents share an edge when the
    Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that document is kept.

    Null, empty and blank texts have no shingles and no edges. Rows that share an id are treated as one document, with
    the edges of all its texts. A row with a null id has no edges and a null component, and is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    threshold_fraction = to_exact_fraction(threshold)
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    rows = rows.withColumn("digest", text_digest(col("text")))
    with workspace(docs) as store:
        sketches = store(_compute_sketches(rows, shingle_words))
        texts = store(_deduplicate_texts(sketches, hyperminhash.band_width(threshold)))
        canonical_ids = store(
            texts.where("copies > 1").select("digest", col("doc_id").alias("other_id"))
        )
        exact_edges = (
            sketches.join(canonical_ids, "digest")
            .where("doc_id != other_id")
            .select("doc_id", "other_id")
        )

        members = store(_bucket_members(texts))
        sets = store(
            _fetch_shingle_sets(
                rows, texts.join(members, "text_no", "left_semi"), shingle_words
            )
        )
        pivot_edges = verify_candidate_pairs(
            _group_by_pivot(members), sets, threshold_fraction, store
        )
        roots = connected_components(exact_edges.union(pivot_edges), store)
        remaining_edges = store(
            verify_candidate_pairs(
                _build_unresolved_groups(members, roots, store),
                sets,
                threshold_fraction,
                store,
            )
        )
        if not remaining_edges.isEmpty():
            roots = connected_components(roots.union(remaining_edges), store)

        labelled = _with_component(sketches.select("doc_id", "n_shingles"), roots)
        result = labelled.withColumnRenamed("component", "component_id")
        return checkpoint_result(
            result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` keeps with the same options. Columns are unchanged.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """
    id_counts = (
        find_near_duplicate_groups(docs, **options).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = checkpoint_result(
        id_counts.where("NOT kept OR count > 1").drop("count")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(duplicate_ids, join_condition, "left_anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    return shingle_sets(unit_hashes(pc.ascii_lower(texts), WHITE_SPACE), shingle_words)


def _compute_sketches(df: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = _shingles(texts, shingle_words)
        fields = [pa.array(sets.sizes), hyperminhash.pack(hyperminhash.sketch(sets))]
        return pa.StructArray.from_arrays(fields, names=["n_shingles", "registers"])

    sketch_udf = make_arrow_udf(
        df.sparkSession, sketch_batch, "struct<n_shingles: bigint, registers: binary>"
    )
    return df.withColumn("sketch", sketch_udf("text")).select(
        "doc_id", "digest", "sketch.*"
    )


def _deduplicate_texts(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return one row per distinct text that has shingles and a non-null id, keeping its smallest id.

    ``text_no`` is stable only once the result is materialized.
    """

    def compute_band_keys(registers: pa.Array) -> pa.Array:
        return hyperminhash.band_keys(
            hyperminhash.unpack_registers(registers), band_width
        ).to_lists()

    bands_udf = make_arrow_udf(
        sketches.sparkSession, compute_band_keys, "array<bigint>"
    )
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "registers"))
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
    )
    return texts.withColumn("bands", bands_udf("registers")).withColumn(
        "text_no", monotonically_increasing_id()
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. A text's ``centrality`` is the total size of its buckets."""
    entries = texts.select(
        "text_no", "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    shared_buckets = splittable(
        entries.groupBy("bucket")
        .agg(count("*").alias("bucket_size"))
        .where("bucket_size > 1")
    )
    centrality = F.sum("bucket_size").over(Window.partitionBy("text_no"))
    return entries.join(shared_buckets, "bucket").withColumn("centrality", centrality)


def _fetch_shingle_sets(
    df: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    shingles_udf = make_arrow_udf(
        df.sparkSession,
        lambda texts: _shingles(texts, shingle_words).to_lists(),
        "array<bigint>",
    )
    candidate_texts = df.join(candidates, ["doc_id", "digest"]).select(
        "text_no", "doc_id", "registers", "text"
    )
    return (
        candidate_texts.dropDuplicates(["text_no"])
        .withColumn("shingles", shingles_udf("text"))
        .drop("text")
    )


def _pivot_value(column_name: str) -> Column:
    """Return an aggregate expression that selects a column from a bucket's pivot, its most central text."""
    return max_by(column_name, struct("centrality", bitwise_not("doc_id"), "text_no"))


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one candidate group per pivot from all buckets with that pivot. The pivot is the group's probe."""
    pivots = splittable(
        members.groupBy("bucket").agg(_pivot_value("text_no").alias("group"))
    )
    columns = [
        "group",
        "text_no",
        "n_shingles",
        "doc_id AS component",
        "text_no = group AS is_probe",
    ]
    return members.join(pivots, "bucket").selectExpr(*columns).distinct()


def _build_unresolved_groups(
    members: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Group multi-component buckets by their pivot's component. Members of other components are the probes."""
    labelled = store(_with_component(members.where("bucket_size > 2"), roots))
    is_mixed = F.min("component") != F.max("component")
    buckets = labelled.groupBy("bucket").agg(
        _pivot_value("component").alias("group"), is_mixed.alias("is_mixed")
    )
    columns = [
        "group",
        "text_no",
        "n_shingles",
        "component",
        "component != group AS is_probe",
    ]
    return (
        labelled.join(splittable(buckets.where("is_mixed")), "bucket")
        .selectExpr(*columns)
        .distinct()
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")
