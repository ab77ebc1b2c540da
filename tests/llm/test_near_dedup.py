from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import queries, queries_sql
from modelyard.llm.components import find_connected_components
from modelyard.llm.minmax import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from modelyard.llm.near_dedup import cluster_near_duplicates
from modelyard.llm.text_arrays import mix64
from modelyard.sources.tables import create_small_df
from modelyard.workspace import materialize
from tests.llm import corpora
from tests.llm.corpora import Texts, random_text, table
from tests.support import (
    assert_matches_sql,
    records,
    track_shuffle_bytes,
    collect_sorted_tuples,
)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force(texts: Texts, shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def corpus() -> Texts:
    chain_words = random_text(1, 1000).split()
    threshold_words = random_text(2, 104).split()
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 240, 8)),
        *(edited(random_text(3, 150), seed, seed % 5) for seed in range(60)),
        *(f"{random_text(4, 100)} {random_text(seed, 16)}" for seed in range(100, 140)),
        *(
            f"{random_text(4, 100)} {random_text(seed, 15)} other"
            for seed in range(100, 105)
        ),
        *(" ".join(threshold_words[:n]) for n in (104, 84, 67)),
        *["Same  Words\nhere", "same words HERE", "É", "é", " ", "ab " * 9],
        *[random_text(5, 20_000), edited(random_text(5, 20_000), 1, 200)],
    ]
    random.Random(0).shuffle(texts)
    return corpora.with_edge_case_texts(texts)


@pytest.mark.parametrize(
    ("size", "division"), [(5, {}), (4, {}), (5, {"block_shingles": 1500})]
)
def test_components_match_brute_force(spark, size, division):
    texts = corpus()
    clustered_df = cluster_near_duplicates(
        table(spark, texts), SimilarityConfig(size), **division
    ).drop("text")
    assert collect_sorted_tuples(clustered_df) == brute_force(texts, size)


def test_templated_pages_cluster_exactly_and_shuffle_scales_linearly(spark):
    words = random_text(0, 400).split()
    shuffle_sizes = []
    for n_pages in (2000, 8000):
        # Every tenth word takes one of two values and appears in four shingles that contain no other varying word.
        bitmasks = np.random.default_rng(0).integers(0, 2**40, n_pages)
        pages = [
            " ".join(
                w if i % 10 != 5 else f"{w}_{bits >> i // 10 & 1}"
                for i, w in enumerate(words)
            )
            for bits in bitmasks.tolist()
        ]
        shingle_diff_counts = (
            4 * np.bitwise_count(bitmasks[:a] ^ bitmasks[a]).astype(int)
            for a in range(n_pages)
        )
        adjacency = (
            np.flatnonzero(100 * (397 - n) >= 80 * (397 + n))
            for n in shingle_diff_counts
        )
        edges = [
            (a, b) for a, neighbors in enumerate(adjacency) for b in neighbors.tolist()
        ]
        docs = materialize(table(spark, dict(enumerate(pages))))
        with track_shuffle_bytes(spark) as get_shuffle_bytes:
            actual = collect_sorted_tuples(
                cluster_near_duplicates(docs, SimilarityConfig(4)).select(
                    "doc_id", "component_id"
                )
            )
        assert dict(actual) == reference_connected_components(range(n_pages), edges)
        shuffle_sizes.append(get_shuffle_bytes())
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1), st.integers(1, 100)
)
def test_candidate_pruning_has_no_false_negatives(raw_sets, min_percent):
    config = SimilarityConfig(min_percent=min_percent)
    hashed_sets = [
        np.sort(mix64(np.array(list(values), np.uint64))) for values in raw_sets
    ]
    candidate_pairs = {
        frozenset((i, j)) for i, js in config.possible_partners(hashed_sets) for j in js
    }
    for (i, a), (j, b) in combinations(enumerate(raw_sets), 2):
        assert {i, j} in candidate_pairs or 100 * len(a & b) < min_percent * len(a | b)


def test_max_int64_id_is_not_treated_as_null(spark):
    max_id = 2**63 - 1
    rows = [
        (max_id, "same words"),
        (None, "same words"),
        (None, "other words"),
        (max_id, ""),
    ]
    clustered_df = cluster_near_duplicates(table(spark, rows))
    assert collect_sorted_tuples(
        clustered_df.select("doc_id", "component_id", "kept")
    ) == [
        (None, None, True),
        (None, max_id, False),
        *[(max_id, max_id, True)] * 2,
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [(4, a), (4, a), (None, a), (None, b), (7, c), (7, a), (8, None), (8, None)]
    result = records(
        cluster_near_duplicates(
            corpora.with_conflicting_columns(table(spark, rows)), once=True
        )
    )
    corpora.assert_columns_preserved(result, "kept")
    assert len(result) == 6
    assert {
        (r["doc_id"], r["text"]): (r["component_id"], r["kept"]) for r in result
    } == {
        (4, a): (4, True),
        (None, a): (4, False),
        (7, a): (4, False),
        (None, b): (None, True),
        (7, c): (7, True),
        (8, None): (8, True),
    }


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_job_matches_sql(spark, sample_dir):
    result = queries.near_copy_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.NEAR_COPY_GROUPS)


def test_connected_components_of_chains_stars_and_self_loops(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 130)),
        (300, 300),
        (5, 5),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_connected_components(create_small_df(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(roots) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    words = random_text(0, 120).split()
    shingle_sets = compute_shingle_sets(
        pa.array([" ".join(words[:100]), " ".join(words[20:])]), 1
    )
    a, b = compute_signatures(shingle_sets, 4000, seed=1)
    min_hash_estimate, max_hash_estimate = (a == b).reshape(2, -1).mean(axis=1)
    assert (min_hash_estimate, max_hash_estimate) == pytest.approx(
        (80 / 120, 80 / 120), abs=0.025
    )


def test_lsh_banding_bounds_false_negative_rate_at_threshold():
    config = SimilarityConfig()
    assert (1 - 0.8**config.band_rows) ** config.n_bands <= 1e-6
