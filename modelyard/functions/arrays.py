"""SQL expressions for numeric and vector columns.

Spark orders NaN above infinity, so a single comparison with infinity excludes both.
"""

from __future__ import annotations

INFINITY = "double('Infinity')"
MIN_NORM = 1e-300
"""Lower bound on the divisor when normalizing, so that a zero vector stays zero."""


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, evaluating ``value`` once per row.

    The optimizer may inline a regular alias into a lambda, where it is re-evaluated per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def is_finite(number: str) -> str:
    """Check that a number is not null, NaN or infinite."""
    return f"coalesce(abs({number}) < {INFINITY}, false)"


def has_null(array: str) -> str:
    return f"(size(array_compact({array})) < size({array}))"


def all_finite(array: str) -> str:
    """Check that a float array has no null, NaN or infinite elements.

    Avoids lambdas so the expression stays eligible for codegen. Null elements are detected because
    ``array_contains`` returns null when it finds no match in an array that contains a null.
    """
    return f"""coalesce(size({array}) = 0 OR (
        array_max({array}) < {INFINITY} AND NOT array_contains({array}, float('-Infinity'))
    ), false)"""


def is_finite_vector(array: str, dim: int) -> str:
    return f"(size({array}) <=> {dim} AND {all_finite(array)})"


def vector_validation_error(array: str, dim: int, *, allow_zero: bool = True) -> str:
    """Return an error code if the value is not a vector of ``dim`` finite numbers, else null."""
    zero_check = f"WHEN array_min({array}) = 0 AND array_max({array}) = 0 THEN 'zero'"
    return f"""CASE
        WHEN {array} IS NULL THEN 'missing'
        WHEN size({array}) != {dim} THEN 'wrong_length'
        WHEN NOT {all_finite(array)} THEN 'not_finite'
        {"" if allow_zero else zero_check}
    END"""


def l2_norm(array: str) -> str:
    return f"sqrt(aggregate({array}, 0D, (total, x) -> total + double(x) * x))"


def argmax(array: str) -> str:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return f"int(array_position({array}, array_max({array})) - 1)"


def is_close(a: str, b: str, atol: float, rtol: float) -> str:
    """Check that ``a`` is within tolerance of ``b``. Equal infinities match; null and NaN don't."""
    return f"""coalesce(IF(
        abs({b}) < {INFINITY},
        abs(double({a}) - {b}) <= {atol!r}D + {rtol!r}D * abs({b}),
        {a} = {b} AND NOT isnan({b})
    ), false)"""
