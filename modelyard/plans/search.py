"""Jobs for nearest-neighbour search, classification and inverted-file (IVF) indexing.

Any embedding table, such as the output of ``embed_intent_corpus``, can be used in place of
``intent_vectors``: pass its vector ``column``, that column's ``width`` and its ``key``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, size

from modelyard.functions.arrow import to_matrix, unit_rows
from modelyard.operators.inference import embed_texts
from modelyard.operators.metrics import accuracy, accuracy_by_class
from modelyard.operators.search import (
    IvfIndex,
    VectorSet,
    approximate_knn,
    index_members,
    ivf_add,
    ivf_train,
    knn_join,
    nn_classify,
    projected_knn,
)
from modelyard.operators.search.approximate import measure_recall, estimate_n_probes
from modelyard.operators.search.descent import refined_graph
from modelyard.operators.search.kmeans import max_lists
from modelyard.operators.skew import deal_out, lookup
from modelyard.operators.vectors import average_unit_vectors
from modelyard.plans.embeddings import embed_intent_corpus
from modelyard.plans.inputs import (
    REQUEST_TOKENS,
    VECTOR_COLUMN,
    VECTOR_KEY,
    VECTOR_WIDTH,
    read_corpus_pairs,
    split_holdout,
    read_search_vectors,
    read_embed_request_texts,
)
from modelyard.sources.compressed_store import CompressedStore
from modelyard.sources.corpus import select_embedding_columns
from modelyard.sources.index_store import IndexStore
from modelyard.sources.outputs import Outputs
from modelyard.sources.registry import load_text_encoder
from modelyard.sources.tables import (
    Inputs,
    compute_fingerprint,
    read_parquet,
    create_small_df,
    stream_table,
    table_path,
)
from modelyard.streaming.vectors import append_to_index, classify_stream
from modelyard.workspace import materialize

_MAX_BROADCAST_ANSWERS = 50_000
"""At about 200 bytes each, more answers than this exceed Spark's default broadcast limit."""


def _select_neighbors(neighbors: DataFrame, id_alias: str) -> DataFrame:
    return neighbors.filter("rank > 0").selectExpr(
        f"id AS {id_alias}", "rank", "neighbor_id", "score"
    )


def knn_exact_top_k(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    out: str | None = None,
) -> DataFrame:
    """Find each held-out vector's exact nearest neighbours. Invalid vectors are quarantined."""
    outputs = Outputs(spark, out, "knn_exact_top_k")
    split = split_holdout(read_search_vectors(spark, data, column, width, key, outputs))
    neighbors = knn_join(split.test.drop("target"), split.train.drop("target"), k)
    return _select_neighbors(neighbors, "query_id")


def nn_accuracy_by_class(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
) -> DataFrame:
    """Compute the 1-NN accuracy and the most frequent misclassification for each class."""
    split = split_holdout(read_search_vectors(spark, data, column, width, key))
    neighbors = knn_join(split.test.filter("target IS NOT NULL"), split.train, 1)
    return accuracy_by_class(nn_classify(neighbors, "target"), "predicted", "target")


def projected_search_rerank(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    narrow_width: int = 32,
) -> DataFrame:
    """Retrieve candidates using a low-dimensional projection, then rerank on the full vectors."""
    split = split_holdout(
        read_search_vectors(spark, data, column, width, key).drop("target")
    )
    neighbors = projected_knn(split.test, split.train, k, width=narrow_width)
    return _select_neighbors(neighbors, "query_id")


def approximate_neighbor_graph(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    reach: float = 0.4,
) -> DataFrame:
    """Build an approximate k-NN graph, excluding self-matches, without comparing all pairs."""
    vectors = VectorSet(
        read_search_vectors(spark, data, column, width, key).drop("target")
    )
    neighbors = approximate_knn(vectors, vectors, k, reach=reach, skip_self=True)
    return _select_neighbors(neighbors, "vec_id")


def refined_neighbor_graph(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    min_change: float = 0.01,
) -> DataFrame:
    """Build an approximate k-NN graph with NN-descent, which explores neighbours of neighbours.

    The cost is roughly linear in the table size, but each vector is shuffled many times. Unless
    the table is very large, ``approximate_neighbor_graph`` is several times faster.
    """
    vectors = read_search_vectors(spark, data, column, width, key).drop("target")
    return _select_neighbors(refined_graph(vectors, k, min_change=min_change), "vec_id")


def ivf_train_centroids(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    n_lists: int = 64,
) -> DataFrame:
    """Train IVF centroids and return them with each list's size and mean cosine similarity."""
    centroids = ivf_train(read_search_vectors(spark, data, column, width, key), n_lists)
    list_stats = zip(
        centroids.vectors, centroids.sizes, centroids.cosine_sums, strict=True
    )
    rows = [
        (i, vector, n, cosine_sum / n if n else None)
        for i, (vector, n, cosine_sum) in enumerate(list_stats)
    ]
    schema = "list_id int, centroid array<double>, n_vectors bigint, mean_cosine double"
    return create_small_df(spark, rows, schema)


def _build_index(
    vectors: DataFrame, outputs: Outputs, n_lists: int = 64, two_levels: bool = False
) -> IndexStore:
    centroids = ivf_train(
        vectors, n_lists, max_moved=0.04, two_levels=two_levels
    ).vectors
    index = IndexStore(outputs.spark, outputs.folder("index"))
    index.rebuild(centroids, index_members(vectors, centroids, two_levels))
    return index


def ivf_build_index(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    n_lists: int = 64,
    two_levels: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Train centroids, assign each vector to its nearest centroid, and store the IVF index.

    With thousands of lists, ``two_levels`` is much faster, but occasionally assigns a vector to a
    centroid that is not quite the nearest.
    """
    outputs = Outputs(spark, out, "ivf_build_index")
    vectors = read_search_vectors(spark, data, column, width, key, outputs)
    members = _build_index(vectors, outputs, n_lists, two_levels).members().read()
    return members.selectExpr(
        "id AS vec_id", "list_id", "centroid_cosine", "vector AS unit_emb"
    )


def ivf_search_one_probe(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    n_lists: int = 64,
) -> DataFrame:
    """Return each vector's IVF list and, for held-out vectors, the nearest neighbour in it."""
    split = split_holdout(read_search_vectors(spark, data, column, width, key))
    base = VectorSet(split.train.drop("target"))
    index = IvfIndex.build(base, ivf_train(base, n_lists))
    queries = ivf_add(split.test, index.centroids).selectExpr(
        "id", "vector", "list_id AS own_list"
    )
    query_results = index.search(queries).selectExpr(
        "id AS vec_id",
        "true AS is_query",
        "own_list AS list_id",
        "neighbor_id",
        "score",
    )
    base_assignments = index.members.selectExpr(
        "id AS vec_id", "false AS is_query", "list_id"
    )
    return query_results.unionByName(base_assignments, allowMissingColumns=True)


def search_stored_index(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    n_probe: int = 8,
    index_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Query a stored index with every vector, first building it from them if none is given.

    ``index_path`` is the ``index`` folder of ``ivf_build_index`` or ``stream_index_append``.
    """
    if index_path is None:
        outputs = Outputs(spark, out, "search_stored_index")
        vectors = read_search_vectors(spark, data, column, width, key, outputs)
        index = _build_index(vectors, outputs)
    else:
        vectors = read_search_vectors(spark, data, column, width, key)
        index = IndexStore(spark, index_path)
    neighbors = index.open().search(
        vectors.drop("target"), k, n_probe, min_candidates=k
    )
    return _select_neighbors(neighbors, "query_id")


def search_compressed_index(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    k: int = 10,
    code_bytes: int = 32,
    min_recall: float = 0.9,
    index_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Search a quantized index for the held-out vectors' neighbours, then rerank them exactly.

    If no index exists at ``index_path``, one is built from the base set, with about sqrt(n) lists
    and enough probes to reach ``min_recall``. The report contains the recall on sampled queries,
    with a ``fail`` verdict if it is below ``min_recall``.
    """
    outputs = Outputs(spark, out, "search_compressed_index")
    split = split_holdout(
        read_search_vectors(spark, data, column, width, key, outputs).drop("target")
    )
    base = VectorSet(split.train)
    queries = VectorSet(split.test)
    if not base.n_rows:
        return _select_neighbors(knn_join(queries, base, k), "query_id")
    store = CompressedStore(spark, index_path or outputs.folder("index"))
    if not (index_path and store.exists()):
        n_lists = min(math.isqrt(base.n_rows), max_lists(width))
        index = IvfIndex.build(base, ivf_train(base, n_lists, two_levels=True))
        # Split the allowed recall loss evenly between probing and quantization.
        store.rebuild(
            index, code_bytes, estimate_n_probes(index, k, (1 + min_recall) / 2)
        )

    neighbors = store.open().search(queries.rows, k, store.n_probe(), min_candidates=k)
    neighbors = (
        outputs.table("neighbors").replace(_select_neighbors(neighbors, "id")).read()
    )
    recall = measure_recall(neighbors, queries, base, k)
    verdict = "pass" if recall >= min_recall else "fail"
    outputs.report(verdict=verdict, recall=recall, n_probe=store.n_probe())
    return _select_neighbors(neighbors, "query_id")


def index_and_search_corpus(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = "proj32",
    width: int = 32,
    n_lists: int = 64,
    out: str | None = None,
) -> DataFrame:
    """Embed the corpus, index 80% of it, and classify the held-out 20% using the stored index.

    Returns every utterance with its vector and IVF list. Held-out utterances also include their
    nearest neighbour.
    """
    outputs = Outputs(spark, out, "index_and_search_corpus")
    key = ("file_id", "row_no")
    embed_intent_corpus(spark, data, out=outputs.path)
    embedding_inputs = {"intent_vectors": outputs.folder("embeddings")}
    split = split_holdout(
        read_search_vectors(spark, embedding_inputs, column, width, key, outputs)
    )
    centroids = ivf_train(split.train, n_lists, max_moved=0.04).vectors
    store = IndexStore(spark, outputs.folder("index"))
    store.rebuild(centroids, index_members(split.train, centroids))

    def build_key_exprs(prefix: str) -> list[str]:
        parts = f"split({prefix}id, ':')"
        return [
            f"bigint({parts}[0]) AS {prefix}file_id",
            f"int({parts}[1]) AS {prefix}row_no",
        ]

    vectors = split.rows.withColumn("list_id", lit(None).cast("int"))
    if split.n_train:
        vectors = materialize(ivf_add(vectors, centroids))
    probe_lists_expr = "array_compact(array(list_id)) AS lists"
    queries = vectors.filter("is_test").selectExpr("id", "vector", probe_lists_expr)
    base_labels = split.train.selectExpr("id AS neighbor_id", "target AS predicted")
    neighbors = lookup(
        store.open().join.search(queries, 1), base_labels, ["neighbor_id"], "left"
    )
    predictions = vectors.join(neighbors, "id", "left").selectExpr(
        *(*build_key_exprs(""), "target", "is_test AS is_query", "vector", "list_id"),
        *(*build_key_exprs("neighbor_"), "score", "predicted"),
    )
    predictions = outputs.table("predictions").replace(predictions).read()
    outputs.report(
        **accuracy(predictions.filter("is_query"), "predicted", "target")
        .first()
        .asDict()
    )
    return predictions


def _split_holdout_with_stats(corpus: DataFrame) -> tuple[VectorSet, VectorSet]:
    """Split an embedded corpus into query and base sets, without extra scans to size them.

    Sizes are estimated from the row counts and the ID and label bytes collected during the split,
    plus the vector width, which is the same for all rows.
    """
    observation = Observation()
    text_bytes = expr("sum(octet_length(concat_ws('', id, target))) AS text_bytes")
    split = split_holdout(corpus.observe(observation, text_bytes))
    # Filter the original corpus: the split's rows would recompute the observed metric on each pass.
    queries = corpus.filter(split.rule)
    base = corpus.filter(f"NOT ({split.rule})").drop("file_id", "row_no")
    if not split.n_train:
        return VectorSet(queries), VectorSet(base)
    width = corpus.select(size("vector")).first()[0]

    def to_vector_set(df: DataFrame, n_rows: int) -> VectorSet:
        n_bytes = (
            n_rows * (4 * width + 8 * len(df.columns)) + observation.get["text_bytes"]
        )
        return VectorSet.of_known_size(df, n_rows, width, n_bytes)

    return to_vector_set(queries, split.n_test), to_vector_set(base, split.n_train)


def embed_and_classify_corpus(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Embed and store the corpus, then classify a 20% holdout by nearest neighbour.

    A restart with the same ``out`` and unchanged input resumes from the stored embeddings.
    """
    outputs = Outputs(spark, out, "embed_and_classify_corpus")
    embeddings = embed_intent_corpus(spark, data, out=outputs.path).selectExpr(
        "concat(file_id, ':', row_no) AS id",
        "emb AS vector",
        "file_id",
        "row_no",
        "target",
    )
    queries, base = _split_holdout_with_stats(embeddings)
    neighbors = knn_join(queries, base, 1)
    predictions = nn_classify(neighbors, "target").select(
        "file_id", "row_no", "target", "predicted", "score"
    )
    predictions = outputs.table("predictions").replace(predictions).read()
    outputs.report(**accuracy(predictions, "predicted", "target").first().asDict())
    return predictions


def classify_request_intents(
    spark: SparkSession, data: Inputs, *, out: str | None = None
) -> DataFrame:
    """Match each request text to the most similar corpus utterance and return it with its class."""
    outputs = Outputs(spark, out, "classify_request_intents")
    encoder = load_text_encoder(spark, data)
    pairs = read_corpus_pairs(outputs, data)

    def compute_embeddings(distinct_texts: DataFrame) -> DataFrame:
        repartitioned = deal_out(distinct_texts, "id")
        return materialize(
            embed_texts(repartitioned, "id", encoder, REQUEST_TOKENS, "vector")
        )

    # Both sides have many duplicate texts, so deduplicate before embedding and searching.
    texts = read_embed_request_texts(spark, data, outputs).withColumnRenamed(
        "text", "id"
    )
    utterances = pairs.groupBy(expr("intent AS id")).agg(expr("min(target) AS target"))
    queries = VectorSet(compute_embeddings(texts.select("id").distinct()))
    neighbors = knn_join(queries, compute_embeddings(utterances), 1)
    # Spark greatly underestimates the size of the search results. Rebalance small results so that
    # it measures them before broadcasting; large ones are never broadcast and need only the join's
    # own shuffle.
    can_broadcast = queries.n_rows <= _MAX_BROADCAST_ANSWERS
    if not can_broadcast:
        # A tiled search leaves its results partitioned by id. A skewed key (a frequent text) can be
        # split only if the join does not reuse that partitioning, so join on a copy of the key.
        neighbors = neighbors.withColumn("id", expr("string(binary(id))")).hint("merge")
    return lookup(texts, neighbors, ["id"], rebalance=can_broadcast).selectExpr(
        "request_id",
        "text_no",
        "neighbor_id AS intent",
        "neighbor_target AS target",
        "score",
    )


def _read_vector_stream(
    spark: SparkSession,
    data: Inputs,
    column: str,
    key: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream ``intent_vectors``. For non-default columns, infer the schema from existing files."""
    uses_default_columns = (column, tuple(key)) == (VECTOR_COLUMN, VECTOR_KEY)
    schema = (
        None
        if uses_default_columns
        else read_parquet(spark, table_path(data, "intent_vectors")).schema
    )
    vector_stream = stream_table(spark, data, "intent_vectors", files_per_batch, schema)
    return select_embedding_columns(vector_stream, column, key).drop("intent")


def stream_index_append(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    files_per_batch: int | None = None,
    interval: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Append streamed vectors to the index stored at ``out``, without retraining its centroids.

    If no index exists yet, one is created with each class's normalized mean as a centroid.
    """
    outputs = Outputs(spark, out, "stream_index_append")
    index = IndexStore(spark, outputs.folder("index"))
    if not index.exists():
        labelled = read_search_vectors(spark, data, column, width, key).filter(
            "target IS NOT NULL"
        )
        class_means = average_unit_vectors(labelled, ["target"], "vector", width)
        class_means = class_means.filter("exists(mean, x -> x != 0)")
        max_classes = max_lists(width)
        means_table = class_means.orderBy("target").limit(max_classes + 1).toArrow()
        if len(means_table) > max_classes:
            raise ValueError(
                f"over {max_classes} classes: build the index with ivf_build_index first"
            )
        centroids = unit_rows(to_matrix(means_table["mean"]))
        index.rebuild(centroids, index_members(labelled.limit(0), centroids))

    vector_stream = _read_vector_stream(spark, data, column, key, files_per_batch)
    quarantine = outputs.table("quarantine/arrivals")
    checkpoint = outputs.folder("checkpoint")
    query = append_to_index(
        vector_stream, width, index, quarantine, checkpoint, interval
    )
    query.awaitTermination()
    return (
        index.members().read().selectExpr("id AS vec_id", "list_id", "centroid_cosine")
    )


def stream_nn_classify(
    spark: SparkSession,
    data: Inputs,
    *,
    column: str = VECTOR_COLUMN,
    width: int = VECTOR_WIDTH,
    key: Sequence[str] = VECTOR_KEY,
    base: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Classify streamed vectors by their exact nearest neighbour in a stored base set.

    ``base`` is the path to the labelled vectors. They are stored on the first run, and every valid
    incoming vector is a query. If it is omitted, the table's holdout split is replayed against the
    remaining rows. New files change that split, so they restart the replay. In both modes, the
    predictions do not depend on how the rows are batched.
    """
    outputs = Outputs(spark, out, "stream_nn_classify")
    query_filter = "true"
    if base is None:
        fingerprint = compute_fingerprint(
            spark, data, "intent_vectors", settings=(column, width, tuple(key))
        )
        outputs = Outputs(spark, outputs.folder(f"hold_out_{fingerprint}"))
        split = split_holdout(
            read_search_vectors(spark, data, column, width, key, keep=False)
        )
        base_table = outputs.table("base").replace(split.train, fingerprint)
        query_filter = split.rule
    elif not (base_table := outputs.table("base")).exists():
        base_table.replace(
            read_search_vectors(spark, {"intent_vectors": base}, column, width, key)
        )

    queries = _read_vector_stream(spark, data, column, key, files_per_batch).filter(
        query_filter
    )
    predictions_table = outputs.table("answers")
    checkpoint = outputs.folder("checkpoint")
    query = classify_stream(
        queries, width, base_table.read(), predictions_table, checkpoint, interval
    )
    query.awaitTermination()
    return predictions_table.read().withColumnRenamed("id", "vec_id")
