"""Jobs that apply each operator to its full input table, with production settings.

Like the jobs in ``plans``, these are functions of ``(spark, data)``. They return counts and digests
instead of the operators' texts and ids, so that two runs are cheap to compare. ``queries_sql`` has
SQL equivalents for several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from modelyard.llm import (
    bpe,
    documents,
    fill_in_middle,
    quality,
    token_files,
    url_filter,
)
from modelyard.llm.alignment import align
from modelyard.llm.inner_products import NormIndex
from modelyard.llm.license_templates import (
    STANDARD_TEMPLATES,
    SYSTEM_LICENSE_DIR,
    load_full_text_templates,
)
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.minmax import SimilarityConfig
from modelyard.llm.mixing import Mixture, mix
from modelyard.llm.near_dedup import cluster_near_duplicates
from modelyard.llm.neighbors import ForestIndex
from modelyard.llm.piece_cache import vocabulary_path
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.llm.suffix_dedup import remove_earlier_repeats
from modelyard.operators.skew import repartition_small_scan
from modelyard.sources.tables import Inputs, read_parquet, read_table, create_small_df
from modelyard.workspace import new_work_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _read(spark: SparkSession, data: Inputs, table: str, *columns: str) -> DataFrame:
    """Read columns of a table, repartitioning it if it is small and has fewer files than cores."""
    df = read_table(spark, data, table).select(*columns)
    return (
        repartition_small_scan(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def _read_texts(spark: SparkSession, data: Inputs) -> DataFrame:
    return _read(spark, data, "documents", "doc_id", "text")


def _sha256(column: Column | str, name: str) -> Column:
    return sha2(column, 256).alias(name)


def score_quality_from_labels(
    spark: SparkSession, docs: DataFrame, data: Inputs
) -> DataFrame:
    """Score ``docs`` against the subset that ``labels`` marks as good and does not flag toxic."""
    trusted = read_table(spark, data, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return quality.score_quality(docs, quality.fit_log_ratios(docs, trusted))


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5 times the corpus, cycling weights 3, 1, 2, in at most two epochs."""
    return mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data: Inputs) -> DataFrame:
    """Mix the sources to their target weights, and report the words used from each document."""
    return build_standard_mixture(
        _read(spark, data, "documents", "doc_id", "text", "source")
    ).usage()


def quality_verdicts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Score each document by heuristic rules and by its similarity to the trusted documents."""
    return score_quality_from_labels(spark, _read_texts(spark, data), data).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def earlier_repeats(
    spark: SparkSession, data: Inputs, min_bytes: int = 100
) -> DataFrame:
    """Remove long byte strings that occurred earlier, and summarize the result per document."""
    return remove_earlier_repeats(_read_texts(spark, data), min_bytes).select(
        "doc_id",
        (octet_length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data: Inputs, k: int = 10) -> DataFrame:
    """Find the approximate nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data, "embeddings")
    return ForestIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k)


def near_copy_groups(
    spark: SparkSession, data: Inputs, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents, and mark the first of each cluster as kept."""
    clustered = cluster_near_duplicates(
        _read_texts(spark, data), SimilarityConfig(shingle_words)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def token_file_index(
    spark: SparkSession,
    data: Inputs,
    out: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read the files back and summarize them."""
    output_path = out or new_work_folder(spark, "tokens")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, vocabularies)
    token_files.write_tokens(
        read_table(spark, data, "documents"), output_path, tokenizer_path, end_id=2
    )
    tokens_df = token_files.read_tokens(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data: Inputs, vocabularies: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    ranks_path = vocabulary_path(RANK_FILE, vocabularies)
    return bpe.round_trip(_read_texts(spark, data), ranks_path).select(
        "doc_id",
        "n_tokens",
        _sha256("ids", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def document_licenses(
    spark: SparkSession, data: Inputs, license_texts: str = SYSTEM_LICENSE_DIR
) -> DataFrame:
    """List the licences that each document grants or mentions, and their strictest terms.

    Long licences are also matched by their full text if the ``license_texts`` directory has it.
    """
    templates = (*STANDARD_TEMPLATES, *load_full_text_templates(license_texts))
    return scan_licenses(_read_texts(spark, data), templates).drop("text")


def page_verdicts(
    spark: SparkSession, data: Inputs, rules: str | None = None
) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL.

    ``rules`` is the path of a Parquet table of ``host, path, verdict`` that replaces ``URL_RULES``.
    """
    schema = "host string, path string, verdict string"
    rules_df = (
        read_parquet(spark, rules, schema)
        if rules
        else create_small_df(spark, URL_RULES, schema)
    )
    classified = url_filter.classify_urls(
        read_table(spark, data, "pages"), url_filter.build_rule_index(rules_df)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(
    spark: SparkSession, data: Inputs, min_words: int = 35
) -> DataFrame:
    """Remove passages that occur more than once, and summarize the result per document."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data), min_words)
    return deduplicated.withColumn("words", documents.words(col("kept"))).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(array_join("words", " "), "kept_sha256"),
    )


def highest_inner_products(spark: SparkSession, data: Inputs, k: int = 5) -> DataFrame:
    """Find the exact top-k inner products for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data, "embeddings")
    return NormIndex.build(vectors, scale=256).search(
        vectors.filter("vec_id % 50 = 0"), k
    )


def infilling_examples(spark: SparkSession, data: Inputs, seed: int = 7) -> DataFrame:
    """Apply a line-level fill-in-the-middle (FIM) transform to each document, then reverse it."""
    config = fill_in_middle.InfillingConfig(seed)
    examples = fill_in_middle.apply_fim(_read_texts(spark, data), config)
    return fill_in_middle.restore(examples, config).select(
        *("doc_id", col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"),
        _sha256("output", "output_sha256"),
        _sha256("restored", "restored_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data: Inputs, vocabularies: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report how common its links are."""
    tokenizer_paths = (
        vocabulary_path(name, vocabularies) for name in (TOKENIZER_FILE, PIECE_FILE)
    )
    alignment = align(read_table(spark, data, "documents"), *tokenizer_paths)
    groups = alignment.groups().filter("groups != ''")
    digests = groups.select("text_key", _sha256("groups", "groups_sha256"))
    return alignment.per_document(
        alignment.measures().join(digests, "text_key", "left")
    )
