"""Vector search benchmarks: accuracy and speed by list count, probe count and projection width."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from modelyard.operators.datasets import take_first, train_test_split
from modelyard.operators.metrics import accuracy
from modelyard.operators.search import (
    ExactSearch,
    IvfIndex,
    VectorSet,
    ivf_train,
    ivf_train_all,
    knn_join,
    nn_classify,
    probe_depths,
)
from modelyard.operators.search.kmeans import COARSE_TOLERANCE
from modelyard.operators.vectors import (
    PROJECTION_WIDTHS,
    projection_name,
    random_project,
)
from modelyard.plans.inputs import (
    VECTOR_COLUMN,
    VECTOR_KEY,
    VECTOR_WIDTH,
    split_holdout,
    read_search_vectors,
)
from modelyard.sources.outputs import Outputs
from modelyard.sources.tables import Inputs, create_small_df
from modelyard.workspace import materialize

# Number of load test queries per IVF list count; 0 lists means exact search.
QUERY_BUDGETS = {
    0: 1000,
    8: 100,
    16: 500,
    32: 1000,
    64: 1000,
    128: 2000,
    512: 20_000,
    1024: 20_000,
    4096: 20_000,
    8192: 20_000,
    16384: 100_000,
}


def nn_accuracy_benchmark(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    list_counts: Sequence[int] = (8, 16, 64, 128),
    out: str | None = None,
) -> DataFrame:
    """Compare exact search (0 lists) with single-probe IVF indexes on the same 20% holdout set.

    To use an embedding table other than ``intent_vectors``, pass its vector ``column``, that
    column's ``width`` and its ``key``. The report records queries per second for each setting.
    """
    outputs = Outputs(spark, out, "nn_accuracy_benchmark")
    split = split_holdout(read_search_vectors(spark, data, column, width, key, outputs))
    base, rows, qps = VectorSet(split.train), [], {}

    def record_metrics(
        n_lists: int, neighbors_df: DataFrame, start_time: float
    ) -> None:
        summary_df = nn_classify(neighbors_df, "target").selectExpr(
            "count(*)",
            "count_if(is_correct)",
            "avg(int(is_correct))",
            "avg(int((score >= best_score) IS TRUE))",
            "avg(n_candidates)",
        )
        rows.append((n_lists, *summary_df.collect()[0]))
        qps[n_lists] = split.n_test / (perf_counter() - start_time)

    exact_search, start_time = ExactSearch(base), perf_counter()
    # Carry each query's vector and best exact score, so recall can be computed without a join.
    truth_df = exact_search.search(split.test.selectExpr("*", "vector AS query"))
    truth_df = materialize(truth_df.selectExpr("*", "score AS best_score"))
    record_metrics(
        0, truth_df.withColumn("n_candidates", lit(split.n_train)), start_time
    )

    queries_df = truth_df.selectExpr("id", "query AS vector", "target", "best_score")
    for n_lists, trained in zip(
        list_counts, ivf_train_all(base, list_counts), strict=True
    ):
        index = IvfIndex.build(base, trained, keep=False)
        index.join.store(k=1, n_queries=split.n_test)
        start_time = perf_counter()
        record_metrics(n_lists, index.search(queries_df), start_time)

    outputs.report(queries_per_second=qps)
    schema = """n_lists int, n_queries bigint, n_correct bigint,
        accuracy double, recall double, mean_candidates double"""
    return create_small_df(spark, rows, schema)


def ann_load_benchmark(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    two_level_lists: int = 2048,
    out: str | None = None,
) -> DataFrame:
    """Load-test exact search and IVF indexes of up to 16,384 lists on a 10% holdout set.

    Each setting builds its own index and runs its own query budget. Settings run sequentially so
    that they do not affect each other's reported build time and queries per second. Indexes with
    at least ``two_level_lists`` lists are built with two levels of centroids.
    """
    outputs = Outputs(spark, out, "ann_load_benchmark")
    vectors_df = read_search_vectors(spark, data, column, width, key, outputs)
    split = train_test_split(vectors_df, ["id"], test_size=0.1)
    base = VectorSet(split.train.drop("target"))
    holdout_df = split.test.drop("target")
    budgets = {
        n: min(b, split.n_test) for n, b in QUERY_BUDGETS.items() if n <= split.n_train
    }
    queries_by_budget = {
        budget: (
            holdout_df
            if budget == split.n_test
            else take_first(holdout_df, ["id"], budget)
        )
        for budget in set(budgets.values())
    }

    rows, timings = [], {}
    for n_lists, budget in budgets.items():
        build_start = perf_counter()
        if n_lists == 0:
            index = ExactSearch(base)
            n_candidates = split.n_train
        else:
            two_levels = n_lists >= two_level_lists
            trained = ivf_train(
                base, n_lists, tolerance=COARSE_TOLERANCE, two_levels=two_levels
            )
            index = IvfIndex.build(base, trained)
            n_candidates = "n_candidates"
            index.join.prepare(k=1)
        build_end = perf_counter()
        hits_df = index.search(queries_by_budget[budget])
        summary = hits_df.selectExpr(
            "count(*)", "avg(score)", f"avg({n_candidates})"
        ).collect()[0]
        rows.append((n_lists, split.n_train, *summary))
        timings[n_lists] = {
            "build_seconds": build_end - build_start,
            "queries_per_second": budget / (perf_counter() - build_end),
        }

    outputs.report(settings=timings)
    schema = """n_lists int, n_indexed bigint, n_queries bigint,
        mean_score double, mean_candidates double"""
    return create_small_df(spark, rows, schema)


def projection_accuracy_sweep(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
) -> DataFrame:
    """Compare exact nearest-neighbour accuracy on the full vectors and each random projection."""
    split = split_holdout(read_search_vectors(spark, data, column, width, key))
    df = materialize(random_project(split.rows, "vector")).withColumnRenamed(
        "vector", "emb"
    )

    def classify(vector_col: str) -> DataFrame:
        queries_df, base_df = (
            df.filter(predicate).selectExpr("id", f"{vector_col} AS vector", "target")
            for predicate in ("is_test", "NOT is_test")
        )
        predictions_df = nn_classify(knn_join(queries_df, base_df, 1), "target")
        return predictions_df.withColumn("vector_column", lit(vector_col))

    prediction_dfs = map(classify, ["emb", *map(projection_name, PROJECTION_WIDTHS)])
    return accuracy(
        reduce(DataFrame.unionByName, prediction_dfs),
        "predicted",
        "target",
        ["vector_column"],
    )


def ivf_probe_sweep(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    n_lists: int = 64,
    probes: Sequence[int] = (1, 2, 4, 8, 16, 64),
    k: int = 10,
) -> DataFrame:
    """Compute recall and the mean number of candidates for each IVF probe count.

    A single exact search gives the probe depth of every true neighbour, which is enough to
    evaluate all probe counts at once.
    """
    split = split_holdout(read_search_vectors(spark, data, column, width, key))
    base = VectorSet(split.train.drop("target"))
    index = IvfIndex.build(base, ivf_train(base, n_lists), keep=False)
    depths_df = probe_depths(index, split.test, k, max(probes))

    sizes = f"array({', '.join(f'{size}L' for size in [*index.sizes, 0])})"
    n_candidates = (
        f"aggregate(slice(probe_order, 1, n_probe), 0L, (n, list) -> n + {sizes}[list])"
    )
    is_first = "coalesce(rank, 1) = 1"
    return (
        depths_df.withColumn("n_probe", explode(lit(list(probes))))
        .groupBy("n_probe")
        .agg(
            expr(f"count_if({is_first}) AS n_queries"),
            expr("try_divide(count_if(depth <= n_probe), count(rank)) AS recall"),
            expr(f"avg(IF({is_first}, {n_candidates}, NULL)) AS mean_candidates"),
        )
    )
