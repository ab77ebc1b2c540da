"""Parse and score serving requests. All operators are row-wise and support batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from modelyard.functions import json
from modelyard.operators.inference import predict
from modelyard.sources.registry import UserModel

_JSON_PARSERS = {
    "bigint": json.as_integer,
    "double": json.as_number,
    "string": json.as_string,
    "boolean": json.as_boolean,
}


def decode_texts(requests: DataFrame) -> DataFrame:
    """Decode ``texts`` from bytes to strings, or reject the entire request with an ``error``."""
    validated = requests.selectExpr(
        "*",
        """CASE
            WHEN texts IS NULL THEN 'no_texts'
            WHEN exists(texts, text -> text IS NULL) THEN 'null_text'
            WHEN exists(texts, text -> NOT is_valid_utf8(string(text))) THEN 'invalid_utf8'
        END AS error""",
    )
    return validated.selectExpr(
        "* EXCEPT (texts)",
        "IF(error IS NULL, CAST(texts AS array<string>), NULL) AS texts",
    )


def with_records(requests: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``records``: the ``dataframe_records`` list in ``body``, or null if there is none.

    ``fields`` maps each case-sensitive field name to bigint, double, string or boolean. A field is
    null unless it is present with exactly that JSON type.
    """
    raw_records = json.as_list(
        f"try_element_at({json.parse_json_object('body')}, 'dataframe_records')"
    )
    field_exprs = [
        _JSON_PARSERS[dtype](f"""try_variant_get(record, '$["{name}"]')""")
        + f" AS {name}"
        for name, dtype in fields.items()
    ]
    records = f"transform({raw_records}, record -> struct({', '.join(field_exprs)}))"
    return requests.selectExpr("*", f"{records} AS records")


def parse_records(requests: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one typed row per record, with ``status`` ``ok`` or ``bad_record``.

    A body with no list of records produces one ``bad_body`` row with ``record_no`` -1.
    """
    indexed_records = (
        "transform(records, (record, i) -> struct(i AS record_no, record AS record))"
    )
    bad_body = "array(struct(-1 AS record_no, NULL AS record))"
    exploded = with_records(requests, fields).selectExpr(
        "request_id", f"inline(coalesce({indexed_records}, {bad_body}))"
    )
    is_complete = " AND ".join(f"record.{name} IS NOT NULL" for name in fields)
    status = f"""CASE WHEN record_no = -1 THEN 'bad_body'
        WHEN {is_complete} THEN 'ok' ELSE 'bad_record' END AS status"""
    return exploded.selectExpr("request_id", "record_no", "record.*", status)


def predict_records(
    requests: DataFrame, model: UserModel, fields: Mapping[str, str], return_type: str
) -> DataFrame:
    """Return one response per request, with ``status`` and per-record ``predictions``.

    Only complete records are passed to the model; the others get a null prediction. Integers are
    passed as exact decimals, so a result that overflows 64 bits becomes null instead of wrapping.
    """
    is_complete = " AND ".join(f"record.{name} IS NOT NULL" for name in fields)
    casts = ", ".join(
        f"CAST(record.{name} AS {'decimal(19)' if dtype == 'bigint' else dtype}) AS {name}"
        for name, dtype in fields.items()
    )
    inputs = with_records(requests, fields).selectExpr(
        "request_id",
        f"transform(records, record -> IF({is_complete}, struct({casts}), NULL)) AS x",
    )
    scored = predict(
        inputs,
        model,
        "x",
        "decimal(38)" if return_type == "bigint" else return_type,
        "y",
    )
    return scored.selectExpr(
        "request_id",
        "IF(y IS NULL, 'error', 'ok') AS status",
        f"try_cast(y AS array<{return_type}>) AS predictions",
    )
