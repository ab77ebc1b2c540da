"""Quality filtering of training documents, using only built-in Spark functions.

Two heuristic rules reject short and repetitive texts. The rest are scored by the log-likelihood
ratio of their hashed unigrams and bigrams under a trusted target versus the raw corpus (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

Fitting is one scan in which each task emits one row per bucket, and scoring is one map-only scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    xxhash64,
)

from modelyard.llm import documents
from modelyard.llm.documents import let
from modelyard.llm.staging import broadcast_if_small

N_BUCKETS = 10_000
MAX_BUCKETS = 1 << 20
"""Limits the size of the model, which has one weight per bucket and is embedded in the plan."""

SYMBOLS = "#*$%&|<>"

TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
"""Punctuation is tokenized separately, so markup counts the same regardless of adjacent words."""


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _ngram_buckets(
    tokens: Column, token: Column, i: Column, n_buckets: int
) -> list[Column]:
    """Return the unigram and bigram buckets of the i-th ``token``, padding the text's start."""
    ngrams = [token], [coalesce(get(tokens, i - 1), lit("")), token]
    return [pmod(xxhash64(*ngram), lit(n_buckets)).cast("int") for ngram in ngrams]


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 4.0,
) -> list[float]:
    """Compute log P(bucket | trusted documents) - log P(bucket | all documents) for each bucket.

    ``trusted`` lists the ``doc_id`` of the target documents; null, duplicate and unknown ids are
    ignored. The target is smoothed towards the corpus by ``smoothing`` n-grams per bucket, so low
    counts give small ratios, and all ratios are zero if there is no trusted text.
    """
    if not 1 <= n_buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(f"need 1 to {MAX_BUCKETS} buckets and a positive smoothing")
    trusted_ids = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    buckets = _ngram_buckets(col("tokens"), col("token"), col("i"), n_buckets)
    # With a non-outer explode, Spark would tokenize a second time to filter out empty arrays.
    counts = (
        docs.select("doc_id", documents.text().alias("text"))
        .join(broadcast_if_small(trusted_ids), "doc_id", "left")
        .select("is_trusted", _tokens(col("text")).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("i", "token"))
        .filter("token IS NOT NULL")
        .select("is_trusted", stack(lit(2), *buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
        .collect()
    )
    n_raw = sum(row.raw for row in counts)
    n_target = sum(row.target for row in counts)
    prior = smoothing * n_buckets
    log_ratios = [0.0] * n_buckets
    for bucket, raw_count, target_count in counts:
        log_ratios[bucket] = math.log(
            (target_count * n_raw / raw_count + prior) / (n_target + prior)
        )
    return log_ratios


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # A single string literal, constant-folded into an array, keeps the query plan small.
    weights = split(lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")

    def mean_weight(tokens: Column) -> Column:
        def token_weight(token: Column, i: Column) -> Column:
            unigram, bigram = _ngram_buckets(tokens, token, i, len(log_ratios))
            return get(weights, unigram) + get(weights, bigram)

        total = aggregate(
            transform(tokens, token_weight), lit(0.0), lambda acc, x: acc + x
        )
        return total / greatest(2 * size(tokens), lit(1))

    return let(_tokens(text), mean_weight)


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep entries whose ``key`` occurs more than once. Sorting entries must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Most trigrams are ruled out by sorting longs that pack a hash in the high bits and the start
    index in the low bits. Only the remaining candidates are sorted by their text.
    """

    def hash_trigram(word: Column, i: Column) -> Column:
        return shiftleft(xxhash64(word, get(words, i + 1), get(words, i + 2)), 32) + i

    def resolve_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << 32) - 1).cast("int")
        trigram = array_join(F.slice(words, start + 1, 3), " ")
        return struct(trigram.alias("window"), start.alias("start"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicates(
        transform(first_words, hash_trigram), lambda entry: shiftright(entry, 32)
    )
    starts = _filter_duplicates(
        transform(candidates, resolve_trigram), lambda entry: entry["window"]
    )["start"]
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered_positions))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(documents.WORD))
    return let(lines, lambda nonblank: size(nonblank) - size(array_distinct(nonblank)))


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add each document's counts, its mean ``log_ratio`` per n-gram, and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``.
    ``base_failed`` is set if a text has too few words or too high a percentage of repeated ones.
    Other texts are kept if their ratio is at least ``min_log_ratio``. The default leaves a margin
    below 0, because all texts in a clean corpus score around 0.

    Scores depend only on the row's text, so duplicate rows get the same result. A null or empty
    text gets all-zero counts and fails. See ``documents`` for how other columns and empty tables
    are handled.
    """
    text = documents.text()

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        )

    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        documents.with_result_columns(docs, let(documents.words(text), compute_metrics))
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )
