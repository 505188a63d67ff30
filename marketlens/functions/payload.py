"""Column expressions over landed JSON response bodies.

A body is parsed once into a VARIANT with ``try_parse_json`` and then read
field by field.  The variant keeps JSON types, so the rules below can tell
``true`` from ``"true"``, an integer from ``1.0`` and a number from a
numeric string, which typed ``from_json`` schemas and ``get_json_object``
cannot.  Fields are read one at a time so that one bad value never nulls a
whole map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions import timefn

QUOTE_CURRENCY = "USD"

# Reasons a landed response is rejected, in the order the rules are checked.
REASON_OK = "ok"
REASON_STATUS = "http_status"
REASON_NO_BODY = "no_body"
REASON_NOT_JSON = "not_json"
REASON_NOT_SUCCESS = "not_success"
REJECTION_REASONS = (REASON_STATUS, REASON_NO_BODY, REASON_NOT_JSON, REASON_NOT_SUCCESS)


def parse(raw: Column) -> Column:
    """VARIANT of a JSON text; null when it is not valid JSON."""
    return F.try_parse_json(raw)


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT (null when missing)."""
    return F.try_variant_get(v, path, "variant")


def json_type(x: Column) -> Column:
    """JSON type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<...>, VOID ..."""
    return F.schema_of_variant(x)


def is_integer(x: Column) -> Column:
    return F.coalesce(json_type(x) == "BIGINT", F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(json_type(x).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def as_object_map(x: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; null for anything that is not an object."""
    return F.try_variant_get(x, "$", "map<string,variant>")


def as_double(x: Column) -> Column:
    """A JSON number as DOUBLE; null for every other value."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def is_json_object(raw: Column, v: Column) -> Column:
    """The text is exactly one JSON object: alone in an array, it makes one element."""
    boxed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    alone = F.size(F.try_variant_get(boxed, "$", "array<variant>")) == 1
    return v.isNotNull() & raw.rlike(r"^\s*\{") & F.coalesce(alone, F.lit(False))


def response_reason(http_status: Column, raw: Column, v: Column) -> Column:
    """The first failed acceptance rule of a landed response, or ``'ok'``.

    Accepted means HTTP 200 and a body that is one JSON object whose
    lower-case ``success`` field is JSON ``true``.
    """
    blank = raw.isNull() | raw.rlike(r"^\s*$")
    success = F.coalesce(F.to_json(field(v, "$.success")) == "true", F.lit(False))
    return (
        F.when(F.coalesce(http_status != 200, F.lit(True)), F.lit(REASON_STATUS))
        .when(blank, F.lit(REASON_NO_BODY))
        .when(~is_json_object(raw, v), F.lit(REASON_NOT_JSON))
        .when(~success, F.lit(REASON_NOT_SUCCESS))
        .otherwise(F.lit(REASON_OK))
    )


def payload_timestamp(v: Column) -> Column:
    """Integer ``timestamp`` field (UTC epoch seconds); null when missing, not an integer or beyond any Spark time."""
    ts = field(v, "$.timestamp")
    seconds = F.when(is_integer(ts), F.try_variant_get(ts, "$", "bigint"))
    return F.when(seconds.between(-timefn.MAX_EPOCH_SECONDS, timefn.MAX_EPOCH_SECONDS), seconds)


def payload_source(v: Column) -> Column:
    """String ``source`` field; null when missing or not a string."""
    src = field(v, "$.source")
    return F.when(is_string(src), F.try_variant_get(src, "$", "string"))


def quotes_map(v: Column) -> Column:
    """The ``quotes`` object as MAP<STRING, VARIANT>; null when missing or not an object."""
    return F.try_variant_get(v, "$.quotes", "map<string,variant>")


def pair_rate(quotes: Column, pair: Column) -> Column:
    """Rate of ``pair`` in a quotes map as DOUBLE; null when absent, null or not a number."""
    return as_double(F.try_element_at(quotes, pair))


def normalized_quote(v: Column, with_defaults: bool = True) -> dict[str, Column]:
    """Hour, pair and rate of a live payload.

    With defaults (the hourly series' rule) a missing or non-integer
    timestamp counts as 0, so the hour is 1970-01-01 03:00:00; a missing
    source is empty, so the pair is ``'USD'``; a missing rate is 0.0.
    Without defaults those cases stay null.
    """
    ts = payload_timestamp(v)
    src = payload_source(v)
    if with_defaults:
        ts = F.coalesce(ts, F.lit(0).cast("bigint"))
        src = F.coalesce(src, F.lit(""))
    pair = F.concat(src, F.lit(QUOTE_CURRENCY))
    rate = pair_rate(quotes_map(v), pair)
    if with_defaults:
        rate = F.coalesce(rate, F.lit(0.0))
    return {"date_time": timefn.moscow_hour(ts), "currency_pair": pair, "rate": rate}
