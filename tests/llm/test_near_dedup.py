"""Tests for near-duplicate grouping against brute force, HyperMinHash sketches and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from offerscore.llm import hyperminhash, verification
from offerscore.llm.components import connected_components
from offerscore.llm.frames import workspace
from offerscore.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from offerscore.llm.ragged import RaggedArray
from offerscore.sources.tables import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    get_shingles,
    split_words,
    with_edge_case_ids,
    random_words,
)


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_texts():
    """Generate chains and clusters of edits around the similarity threshold, plus texts sharing only boilerplate."""
    rng, texts = random.Random(0), []
    for cluster_id, (length, n_variants) in enumerate(
        [(12, 8), (40, 25), (60, 25), (90, 60), (400, 12), (20_000, 3)]
    ):
        versions = [random_words(cluster_id, length)]
        for _ in range(n_variants):
            edited = list(rng.choice(versions[-3:] if cluster_id % 2 else versions))
            for _ in range(rng.randint(0, 1 + length // 30)):
                edited[rng.randrange(length)] = f"edit{rng.randrange(3)}"
            versions.append(edited)
        texts += map(" ".join, versions)
    texts += [
        f"{random_text('boilerplate', 80)} {random_text(n, n)}" for n in range(5, 45)
    ]
    texts += [
        random_text("edge", 11),
        random_text("edge", 13),
        random_text("beyond", 10),
        random_text("beyond", 12),
    ]
    texts += ["A  b\nÉ", "a b É", "a b é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_texts", [verification.BLOCK_TEXTS, 6])
def test_groups_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(verification, "BLOCK_TEXTS", block_texts)
    texts = make_near_duplicate_texts()
    rows = [
        *with_edge_case_ids([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts]),
        (None, texts[0]),
        (3, texts[1]),
    ]
    doc_sets = [
        (doc_id, get_shingles(split_words((text or "").encode().lower().decode()), 4))
        for doc_id, text in rows
    ]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in doc_sets
        if shingles and doc_id is not None
    ]
    roots = reference_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    )
    expected = [
        (key, len(shingles), roots.get(key, key), roots.get(key, key) == key)
        for key, shingles in doc_sets
    ]
    assert len(set(roots.values())) > 20

    actual = find_near_duplicate_groups(
        documents(spark, rows, "n_shingles", "kept"), shingle_words=4
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_deduplicates_large_cluster_and_preserves_columns(spark):
    original = random_text("original", 120)
    rows = [
        (n, [original, f"{original} copy {n}", random_text(n, 30)][n % 3])
        for n in range(1500)
    ]
    docs = documents(spark, rows + rows[:3] * 50, "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(2, 1500, 3),
    ]


def test_prunes_candidates_below_threshold_before_verification(spark, monkeypatch):
    placement_counts = []
    original_place = verification._place
    monkeypatch.setattr(
        verification,
        "_place",
        lambda groups: placement_counts.append(original_place(groups).count())
        or original_place(groups),
    )
    template = random_text("template", 104)
    rows = [
        (n, " ".join([template, *(f"own{n}x{word}" for word in range(16))]))
        for n in range(2000)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows)).where("NOT kept").isEmpty()
    )
    # A tiled all-pairs search over the whole group would replicate each text 31 times.
    assert placement_counts[0] < 10 * len(rows) and placement_counts[1] < len(rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (-5, -7),
        (-7, -5),
        (9000, 9000),
    ]
    edges_df = local_table(spark, edges, "one bigint, other bigint")
    with workspace(edges_df) as store:
        actual = dict(connected_components(edges_df, store).collect())
    assert actual == {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }


def sketch_pairs(size, overlap, pairs):
    """Sketch pairs of random sets with ``size`` elements each and ``overlap`` elements in common."""
    elements = np.random.default_rng(size).integers(
        -(2**63), 2**63, (pairs, 2 * size - overlap)
    )
    sides = elements[:, :size], elements[:, -size:]
    return [
        hyperminhash.sketch(RaggedArray.from_sizes(side.ravel(), np.full(pairs, size)))
        for side in sides
    ]


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_an_lsh_band_and_pass_similarity_filter(size):
    first, second = sketch_pairs(size, size * 8 // 9, pairs=500)
    first_keys, second_keys = (
        hyperminhash.band_keys(sketches, hyperminhash.band_width(0.8))
        for sketches in (first, second)
    )
    assert (
        RaggedArray(first_keys.values == second_keys.values, first_keys.offsets)
        .sums()
        .min()
        > 0
    )
    estimates = [
        hyperminhash.estimate_jaccard(a, size, b[None], np.array([size]))[0]
        for a, b in zip(first, second)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert min(estimates) > hyperminhash.min_candidate_similarity(0.8)


def test_disjoint_sets_match_expected_collision_rate():
    first, second = sketch_pairs(400, 0, pairs=8000)
    collisions = np.count_nonzero((first == second) & (first > 0)) / len(first)
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(400, np.array([400]))[0], rel=0.15
    )


def test_register_encodes_leading_zeros_and_mantissa():
    smallest = 0b0001_1010000001 << 50 | 7
    larger = 0b001 << 61 | 7
    [registers] = hyperminhash.sketch(
        RaggedArray.from_sizes(np.array([larger, smallest]), np.array([2]))
    )
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010000001
        and np.count_nonzero(registers) == 1
    )
