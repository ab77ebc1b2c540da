"""Deterministic, hash-based shuffling and sampling that depend only on a seed and a key.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations


def hash_order(seed: int, *keys: str) -> str:
    """Return a pseudorandom sort key: the MD5 hex of ``seed:key:...``, portable across engines."""
    return f"md5(concat_ws(':', '{seed}', {', '.join(keys)}))"


def hash_bucket(n_buckets: int | str, *keys: str) -> str:
    """Hash the keys uniformly to a bucket in ``[0, n_buckets)``."""
    return f"pmod(xxhash64({', '.join(keys)}), {n_buckets})"


def hash_sample(fraction: float, *keys: str) -> str:
    """Select about ``fraction`` of the keys. A larger sample is a superset of a smaller one."""
    scale = 1 << 52
    return f"{hash_bucket(scale, *keys)} < {int(min(fraction, 1.0) * scale)}L"
