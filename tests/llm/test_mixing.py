from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from modelyard.llm import queries
from modelyard.llm.draws import multivariate_hypergeometric, permute_index
from modelyard.llm.mixing import mix
from modelyard.sources.tables import create_small_df
from tests.llm import corpora
from tests.llm.corpora import random_text, words_of
from tests.support import executed_plan, records, read_table_rows, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *(
        (i, random_text(i, 10 + 7 * (i % 9)), "hot" if i % 3 else "ébZ"[i // 3 % 3])
        for i in range(90)
    ),
    *((100 + i, text, None) for i, text in enumerate(corpora.EDGE_CASE_TEXTS)),
    (200, random_text(200, 20_000), "hot"),
    (201, None, "empty"),
    (None, "no id", ""),
    (2**63 - 1, "no id", ""),
]


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(usage: list[dict], rows: list[tuple]) -> None:
    targets = reference_targets(rows)
    sampled_words = Counter()
    assert len(usage) == len(rows)
    assert {r["doc_id"]: r["size"] for r in usage} == {
        i: len(words_of(t)) for i, t, _ in rows
    }
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_meets_targets_and_balances_shards_with_edge_case_rows(spark):
    docs = corpora.with_conflicting_columns(
        create_small_df(spark, ROWS + ROWS[:5], SCHEMA)
    )
    mixture = mix(docs, (3, 1, 2), 1.5, 2, block_words=32, shard_blocks=16)
    usage = records(mixture.usage())
    assert_meets_targets(usage, ROWS)

    pieces = records(mixture.pieces)
    shards = defaultdict(dict)
    word_keys = set()
    for p in pieces:
        shards[p["shard"]][p["position"]] = (p["source"], p["epoch"], p["block"])
        doc_epoch_key = p["doc"], p["variant"], p["epoch"]
        word_keys |= {
            (*doc_epoch_key, p["first_word"] + i) for i in range(p["n_words"])
        }
    blocks = [block for shard in shards.values() for block in shard.values()]
    assert len(shards) > 64 and {len(shard) for shard in shards.values()} <= {15, 16}
    assert all(sorted(shard) == list(range(len(shard))) for shard in shards.values())
    assert len(set(blocks)) == len(blocks) and len(word_keys) == sum(
        p["n_words"] for p in pieces
    )

    mixed_docs = records(mixture.whole_documents())
    corpora.assert_columns_preserved(mixed_docs)
    assert {(row["doc_id"], row["text"], row["source"]) for row in mixed_docs} <= set(
        ROWS
    )
    midpoint_placements = sorted(
        (
            placement["shard"],
            placement["position"],
            placement["block_offset"],
            row["doc_id"],
        )
        for row in usage
        for placement in row["places"]
        if 0 <= row["size"] // 2 - placement["first_word"] < placement["n_words"]
    )
    assert [row["doc_id"] for row in mixed_docs] == [
        doc_id for *_, doc_id in midpoint_placements
    ]


def test_sampled_blocks_determine_usage_and_placements_reconstruct_stream(spark):
    rows = [(i, " ".join(f"{i}:{j}" for j in range(50)), "web") for i in range(40)]
    mixture = mix(
        create_small_df(spark, rows, SCHEMA), [1], 0.5, block_words=16, shard_blocks=8
    )
    sampled_blocks = {row.block for row in mixture.pieces.collect()}
    assert len(sampled_blocks) == 63 and max(sampled_blocks) > 100

    blocks = defaultdict(lambda: [None] * 16)
    for row in records(mixture.usage()):
        assert row["taken"] == sum(placement["n_words"] for placement in row["places"])
        for shard, position, offset, first_word, n_words in map(
            dict.values, row["places"]
        ):
            words = rows[row["doc_id"]][1].split()[first_word : first_word + n_words]
            blocks[shard, position][offset : offset + n_words] = words
    stream = [word for _, block in sorted(blocks.items()) for word in block]
    assert len(set(stream) - {None}) == 1000 and stream.count(None) == 8


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = create_small_df(spark, ROWS, SCHEMA)
    weights = {"hot": 1, None: 2}
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            mix(docs.repartition(n), weights, 0.5, block_words=64, seed=seed).pieces
        )
        for n, seed in ((1, 1), (5, 1), (1, 2))
    )
    assert baseline == repartitioned != reseeded
    assert {row.source for row in mix(docs, weights).pieces.collect()} == {"hot", None}


def test_empty_table(spark):
    mixture = mix(create_small_df(spark, [], SCHEMA), (3, 1, 2))
    assert mixture.usage().collect() == mixture.whole_documents().collect() == []


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_trials = [5, 0, 3, 4], 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(6), col("id")
    )
    outcomes = spark.range(n_trials).groupBy(sample_col).count().collect()
    assert all(sum(sample) == 6 for sample, _ in outcomes)
    for sample, observed in outcomes:
        expected = (
            n_trials * math.prod(map(math.comb, counts, sample)) / math.comb(12, 6)
        )
        assert abs(observed - expected) < 4.5 * math.sqrt(expected)


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_bijective(spark, size):
    permuted_df = spark.range(size).select(permute_index(col("id"), lit(size), lit(7)))
    assert collect_sorted_tuples(permuted_df) == [(i,) for i in range(size)]


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(sample_dir, "documents")
    ]
    usage = queries.source_mix(spark, sample_dir)
    assert_meets_targets(records(usage), rows)
    assert not any(
        operator in executed_plan(usage)
        for operator in ("Python", "Arrow", "Cartesian")
    )
