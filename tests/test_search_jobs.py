from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from modelyard.plans import benchmarks, embeddings, search
from modelyard.sources.index_store import IndexStore
from modelyard.sources.outputs import Outputs
from tests import brute_force
from tests.support import collect_by_key, records, read_table_rows


def check_neighbour_recall(
    result: dict, queries: list, base: list, cosines: np.ndarray
) -> float:
    """Assert each query has ten distinct, sorted, correctly scored neighbours; return recall@10."""
    index_by_id = {row["vec_id"]: i for i, row in enumerate(base)}
    assert len(result) == 10 * len(queries)
    n_hits = 0
    for query, true_scores in zip(queries, cosines):
        neighbours = [result[query["vec_id"], rank] for rank in range(1, 11)]
        sort_keys = [(-row["score"], row["neighbor_id"]) for row in neighbours]
        assert sort_keys == sorted(set(sort_keys))
        scores = np.array([row["score"] for row in neighbours])
        assert_allclose(
            scores,
            [true_scores[index_by_id[r["neighbor_id"]]] for r in neighbours],
            atol=1e-6,
        )
        n_hits += np.sum(scores >= np.sort(true_scores)[-10] - 1e-6)
    return n_hits / len(result)


def n_correct(queries: list, base: list, cosines: np.ndarray) -> int:
    predicted = [base[i]["target"] for i in cosines.round(9).argmax(axis=1)]
    return sum(
        p is not None and p == query["target"] for p, query in zip(predicted, queries)
    )


def test_invalid_vectors_are_quarantined(spark, awkward_dir, out):
    search.knn_exact_top_k(spark, awkward_dir, out=out)
    valid_ids = {row["vec_id"] for row in brute_force.usable_vectors(awkward_dir)}
    rejected = collect_by_key(Outputs(spark, out).quarantined("vectors"), "id")
    assert (
        set(rejected)
        == {r["vec_id"] for r in read_table_rows(awkward_dir, "intent_vectors")}
        - valid_ids
    )
    reasons = {row["problem"] for row in rejected.values()}
    assert reasons == {"missing", "wrong_length", "not_finite", "zero"}


def test_projected_search_with_reranking_has_high_recall(spark, data_dir):
    result = collect_by_key(
        search.projected_search_rerank(spark, data_dir), "query_id", "rank"
    )
    assert (
        check_neighbour_recall(result, *brute_force.vector_holdout_split(data_dir))
        >= 0.9
    )


@pytest.mark.parametrize(
    "job", [search.approximate_neighbor_graph, search.refined_neighbor_graph]
)
def test_neighbour_graph_has_high_recall(spark, data_dir, job):
    rows = brute_force.usable_vectors(data_dir)
    cosines = brute_force.directions(rows) @ brute_force.directions(rows).T
    np.fill_diagonal(cosines, -np.inf)
    result = collect_by_key(job(spark, data_dir), "vec_id", "rank")
    assert check_neighbour_recall(result, rows, rows, cosines) >= 0.9


def test_centroids_converge_and_list_statistics_are_correct(spark, data_dir):
    points = brute_force.directions(brute_force.usable_vectors(data_dir))
    centroid_rows = records(search.ivf_train_centroids(spark, data_dir))
    assert [row["list_id"] for row in centroid_rows] == list(range(64))
    centroids = np.array([row["centroid"] for row in centroid_rows])
    assert_allclose(np.linalg.norm(centroids, axis=1), 1)
    cosines = points @ centroids.T
    assignments = cosines.round(9).argmax(axis=1)
    for i, row in enumerate(centroid_rows):
        member_cosines = cosines[assignments == i, i]
        assert row["n_vectors"] == len(member_cosines)
        assert row["mean_cosine"] == (
            pytest.approx(member_cosines.mean()) if len(member_cosines) else None
        )

    def kmeans_objective(initial_centroids: np.ndarray, iterations: int) -> float:
        return (
            (
                points
                @ brute_force.refine_centroids(points, initial_centroids, iterations).T
            )
            .max(1)
            .mean()
        )

    assert kmeans_objective(centroids, 1) - kmeans_objective(centroids, 0) < 0.005
    random_centroids = np.random.default_rng(0).choice(points, 64, replace=False)
    assert kmeans_objective(centroids, 0) >= 0.97 * kmeans_objective(
        random_centroids, 10
    )


def test_stored_index_assigns_each_vector_to_nearest_centroid(spark, data_dir, out):
    rows = brute_force.usable_vectors(data_dir)
    points = brute_force.directions(rows)
    result = collect_by_key(search.ivf_build_index(spark, data_dir, out=out), "vec_id")
    members = [result[row["vec_id"]] for row in rows]
    assert len(result) == len(rows)
    store = IndexStore(spark, f"{out}/index")
    cosines = points @ store.centroids().T
    list_ids = np.array([m["list_id"] for m in members])
    assert (list_ids == cosines.round(9).argmax(axis=1)).all()
    assert_allclose(
        [m["centroid_cosine"] for m in members], cosines.max(axis=1), atol=1e-8
    )
    assert_allclose([m["unit_emb"] for m in members], points, atol=1e-6)

    nonempty_lists = np.unique(list_ids)
    means = brute_force.unit(
        [points[list_ids == i].mean(axis=0) for i in nonempty_lists]
    )
    assert (
        np.mean(nonempty_lists[(points @ means.T).argmax(axis=1)] == list_ids) >= 0.95
    )

    first_list_df = store.members().read_cluster(int(nonempty_lists[0]))
    assert set(collect_by_key(first_list_df, "id")) == {
        m["vec_id"] for m in members if m["list_id"] == nonempty_lists[0]
    }
    index = store.open()
    neighbours = records(index.search(first_list_df.select("id", "vector")))
    assert [row["score"] for row in neighbours] == pytest.approx([1] * len(neighbours))


def test_stored_index_search_has_high_recall(spark, data_dir):
    rows = brute_force.usable_vectors(data_dir)
    cosines = brute_force.directions(rows) @ brute_force.directions(rows).T
    result = collect_by_key(
        search.search_stored_index(spark, data_dir), "query_id", "rank"
    )
    assert check_neighbour_recall(result, rows, rows, cosines) >= 0.9


def test_single_probe_returns_nearest_neighbour_in_assigned_list(spark, data_dir):
    queries, base, cosines = brute_force.vector_holdout_split(data_dir)
    result = collect_by_key(search.ivf_search_one_probe(spark, data_dir), "vec_id")
    assert len(result) == len(queries) + len(base)
    indexed_rows = [result[row["vec_id"]] for row in base]
    assert {(r["is_query"], r["neighbor_id"], r["score"]) for r in indexed_rows} == {
        (False, None, None)
    }
    list_ids = np.array([row["list_id"] for row in indexed_rows])
    n_hits = 0
    n_compared = 0
    for query, scores in zip(queries, cosines.round(9)):
        row = result[query["vec_id"]]
        best_index = np.where(list_ids == row["list_id"], scores, -np.inf).argmax()
        assert row["is_query"] and row["neighbor_id"] == base[best_index]["vec_id"]
        assert row["score"] == pytest.approx(scores[best_index], abs=1e-8)
        n_hits += scores[best_index] >= scores.max() - 1e-6
        n_compared += np.sum(list_ids == row["list_id"])
    if len(queries) >= 150:
        assert n_hits >= 0.6 * len(queries)
        assert n_compared < 0.05 * cosines.size


def test_accuracy_benchmark(spark, data_dir, out):
    queries, base, cosines = brute_force.vector_holdout_split(data_dir)
    result = collect_by_key(
        benchmarks.nn_accuracy_benchmark(spark, data_dir, out=out), "n_lists"
    )
    correct = n_correct(queries, base, cosines)
    n = len(queries)
    assert tuple(result.pop(0).values()) == pytest.approx(
        (0, n, correct, correct / n, 1, len(base))
    )
    assert list(result) == [8, 16, 64, 128]
    for n_lists, row in result.items():
        assert (row["n_queries"], row["accuracy"]) == (
            n,
            pytest.approx(row["n_correct"] / n),
        )
        if n >= 150:
            assert row["recall"] >= 0.55 and abs(row["accuracy"] - correct / n) <= 0.15
            assert row["mean_candidates"] < 3 * len(base) / n_lists
    throughput = Outputs(spark, out).last_report()["queries_per_second"]
    assert (
        list(throughput) == ["0", "8", "16", "64", "128"]
        and min(throughput.values()) > 0
    )


def test_accuracy_benchmark_accepts_custom_table_and_vector_column(
    spark, tiny_dir, out
):
    n_rows = embeddings.embed_intent_corpus(spark, tiny_dir, out=out).count()
    table_paths = {"intent_vectors": f"{out}/embeddings"}
    result = benchmarks.nn_accuracy_benchmark(
        spark,
        table_paths,
        column="proj16",
        width=16,
        key=("file_id", "row_no"),
        list_counts=[1],
    )
    exact, single_list = records(result.drop("n_lists"))
    assert (
        exact == single_list and exact["n_queries"] + exact["mean_candidates"] == n_rows
    )


def test_load_benchmark(spark, data_dir, out):
    _, base, cosines = brute_force.vector_holdout_split(data_dir, parts=10)
    result = collect_by_key(
        benchmarks.ann_load_benchmark(spark, data_dir, out=out), "n_lists"
    )
    assert list(result) == [n for n in benchmarks.QUERY_BUDGETS if n <= len(base)]
    for n_lists, row in result.items():
        best_scores = cosines[: benchmarks.QUERY_BUDGETS[n_lists]].max(axis=1)
        assert (row["n_indexed"], row["n_queries"]) == (len(base), len(best_scores))
        assert row["mean_score"] <= best_scores.mean() + 1e-8
        if n_lists == 0:
            assert (row["mean_score"], row["mean_candidates"]) == (
                pytest.approx(best_scores.mean()),
                len(base),
            )
        elif len(best_scores) >= 90:
            assert row["mean_score"] >= best_scores.mean() - 0.05
            assert row["mean_candidates"] < 20 + 3 * len(base) / n_lists
    assert list(Outputs(spark, out).last_report()["settings"]) == list(map(str, result))


def test_projection_sweep_matches_brute_force_for_each_column(spark, data_dir):
    queries, base, _ = brute_force.vector_holdout_split(data_dir)
    projected = collect_by_key(
        embeddings.random_project_embeddings(spark, data_dir), "vec_id"
    )
    result = collect_by_key(
        benchmarks.projection_accuracy_sweep(spark, data_dir), "vector_column"
    )
    assert set(result) == {"emb", "proj128", "proj64", "proj32", "proj16", "proj8"}
    for column, row in result.items():
        query_vectors, base_vectors = (
            brute_force.unit([(r | projected[r["vec_id"]])[column] for r in split])
            for split in (queries, base)
        )
        correct = n_correct(queries, base, query_vectors @ base_vectors.T)
        assert tuple(row.values()) == (
            column,
            len(queries),
            correct,
            correct / len(queries),
        )


def test_recall_and_candidate_count_increase_with_n_probe(spark, data_dir):
    queries, base, _ = brute_force.vector_holdout_split(data_dir)
    rows = records(benchmarks.ivf_probe_sweep(spark, data_dir).orderBy("n_probe"))
    probes, n_queries, recalls, candidate_counts = zip(*(row.values() for row in rows))
    assert probes == (1, 2, 4, 8, 16, 64) and set(n_queries) == {len(queries)}
    assert list(recalls) == sorted(recalls) and list(candidate_counts) == sorted(
        candidate_counts
    )
    assert (recalls[-1], candidate_counts[-1]) == (1, len(base))
    if len(queries) >= 150:
        assert recalls[0] >= 0.45 and recalls[3] >= 0.9
        assert all(
            n < 3 * n_probe / 64 * len(base)
            for n_probe, n in zip(probes, candidate_counts)
        )


def test_corpus_holdout_is_classified_by_nearest_neighbour(spark, data_dir, out):
    models = brute_force.models(data_dir)
    pairs = [
        p | {"emb": models.embedding(p["intent"], 77)}
        for p in brute_force.load_corpus_pairs(data_dir)
    ]
    queries, base = brute_force.holdout_split(pairs, "file_id", "row_no")
    cosines = brute_force.directions(queries) @ brute_force.directions(base).T
    result = collect_by_key(
        search.embed_and_classify_corpus(spark, data_dir, out=out), "file_id", "row_no"
    )
    assert len(result) == len(queries)
    for query, scores in zip(queries, cosines):
        row = result[query["file_id"], query["row_no"]]
        assert row["target"] == query["target"]
        assert row["score"] == pytest.approx(scores.max(), abs=1e-5)
        assert row["predicted"] in {
            b["target"] for b, s in zip(base, scores - scores.max()) if s > -1e-5
        }
    correct = sum(row["predicted"] == row["target"] for row in result.values())
    assert Outputs(spark, out).last_report()["accuracy"] == correct / len(queries)


def test_request_texts_are_matched_to_nearest_utterance(spark, data_dir):
    models = brute_force.models(data_dir)
    texts = brute_force.load_accepted_texts(data_dir, "embed")
    corpus = {
        (pair["intent"], pair["target"])
        for pair in brute_force.load_corpus_pairs(data_dir)
    }
    vectors = {
        intent: brute_force.unit(models.embedding(intent, 16)) for intent, _ in corpus
    }
    corpus_matrix = np.array(list(vectors.values()))
    result = collect_by_key(
        search.classify_request_intents(spark, data_dir), "request_id", "text_no"
    )
    assert set(result) == set(texts)
    for key, row in result.items():
        query_vector = brute_force.unit(models.embedding(texts[key], 16))
        best_score = pytest.approx((corpus_matrix @ query_vector).max(), abs=1e-5)
        assert (row["intent"], row["target"]) in corpus
        assert (
            row["score"] == best_score
            and vectors[row["intent"]] @ query_vector == best_score
        )
