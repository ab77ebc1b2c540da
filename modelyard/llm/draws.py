"""Seeded random sampling as deterministic column expressions, so reruns are reproducible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from modelyard.llm.documents import let

_SHUFFLE_ROUNDS = 32
_TAIL_STDDEVS = 12


def uniform(*seed: Column) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seed), 12) + 0.5) / (1 << 52)


def hypergeometric(
    n_good: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_good`` items in ``total`` appear in ``n_draws`` without replacement.

    Uses the Gumbel-max trick: the outcome with the highest log-probability plus Gumbel noise is an
    exact sample. Each log-probability is computed from the previous one. Tail outcomes whose
    probability is below double precision are skipped.
    """
    good_fraction = n_good / greatest(total, lit(1))
    mean = n_draws * good_fraction
    half_width = _TAIL_STDDEVS * (
        sqrt(n_draws * good_fraction * (1 - good_fraction)) + 2
    )
    low = greatest(lit(0), n_draws + n_good - total, floor(mean - half_width))
    high = least(n_good, n_draws, ceil(mean + half_width))

    def make_state(log_odds: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_odds.alias("log_odds"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (n_good - k) / (k + 1) * (n_draws - k) / (total - n_good - n_draws + k + 1)
        )
        gumbel_noise = -log(-log(uniform(seed, k)))
        current = make_state(
            acc["log_odds"] + log(pmf_ratio), acc["log_odds"] + gumbel_noise, k
        )
        return current.withField("best", greatest(acc["best"], current["best"]))

    initial_state = make_state(lit(0.0), lit(float("-inf")), low)
    return aggregate(sequence(low, high), initial_state, update_state)["best"][
        "outcome"
    ]


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` without replacement from population ``counts``."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return struct(
            remaining_items.alias("in_urn"),
            remaining_draws.alias("to_draw"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_items = acc["in_urn"]
        remaining_draws = acc["to_draw"]
        drawn = acc["drawn"]
        n_sampled = hypergeometric(
            count, remaining_items, remaining_draws, xxhash64(seed, F.size(drawn))
        )
        return let(
            n_sampled,
            lambda n: make_state(
                remaining_items - count, remaining_draws - n, concat(drawn, array(n))
            ),
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
    initial_state = make_state(total, n_draws.cast("long"), array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category)["drawn"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a random permutation of [0, ``size``) without a lookup table or sort.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_number), size) - position, size)
        should_swap = xxhash64(seed, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)
