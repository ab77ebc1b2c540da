"""Strict parsing of external JSON.

Spark's JSON readers are lenient: they coerce numbers to strings, accept single quotes and ignore
trailing content after the first value. Parsing values as variants preserves their original types.
"""

from __future__ import annotations

from modelyard.functions.arrays import bind

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The parser rejects numbers over 1,000 characters. No numeric type can resolve more digits than this.
_MAX_DIGITS = 320
_STRING_OR_LONG_DIGITS = rf'("(?:[^"\\]++|\\.)*+")|(\d{{{_MAX_DIGITS}}})\d++'


def _truncate_long_numbers(text: str) -> str:
    truncated = f"regexp_replace({text}, r'{_STRING_OR_LONG_DIGITS}', '$1$2')"
    return rf"IF({text} RLIKE r'\d{{{_MAX_DIGITS + 1}}}', {truncated}, {text})"


def parse_json_object(text: str, value_type: str = "variant") -> str:
    """Parse a JSON object into a map of ``value_type``, preserving key order; null for other input.

    The text is wrapped in an array that ends with a sentinel derived from its hash. The sentinel is
    parsed as the second element only if the object has no trailing content.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""concat('[', {_truncate_long_numbers(text)}, ',{{"', {sentinel}, '":null}}]')"""
    return bind(
        "parsed",
        f"from_json({wrapped}, 'array<map<string, {value_type}>>', {_STRICT_JSON_OPTIONS})",
        f"IF(size(parsed) = 2 AND map_keys(get(parsed, 1)) = array({sentinel}), parsed[0], NULL)",
    )


def as_list(variant: str) -> str:
    """Extract the elements of a JSON array; null for any other type."""
    return f"try_variant_get({variant}, '$', 'array<variant>')"


def as_string(variant: str) -> str:
    """Extract a JSON string; null for any other type."""
    return _cast_if_type(variant, "STRING")


def as_integer(variant: str) -> str:
    """Extract a 64-bit integer written without quotes, fraction or exponent; null otherwise."""
    return _cast_if_type(variant, "BIGINT")


def as_boolean(variant: str) -> str:
    return _cast_if_type(variant, "BOOLEAN")


def as_number(variant: str) -> str:
    """Extract an unquoted JSON number as a double; null for any other type."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, try_variant_get({variant}, '$', 'double'), NULL)"


def _cast_if_type(variant: str, type_name: str) -> str:
    value = f"try_variant_get({variant}, '$', '{type_name}')"
    return f"IF(schema_of_variant({variant}) = '{type_name}', {value}, NULL)"
