"""Declared schemas of every stored table.

Tables are never read with schema inference: the trade exports are
positional CSV files or Parquet, and the quote tables are written by this
package, so their shapes are fixed here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MT4_TRADES = T.StructType(
    [
        T.StructField("ticket", T.LongType()),
        T.StructField("login", T.IntegerType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("close_time", T.TimestampNTZType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("cmd", T.IntegerType()),
    ]
)

MT4_MARKS = T.StructType(
    [
        T.StructField("ticket", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

MT5_DEALS = T.StructType(
    [
        T.StructField("deal", T.LongType()),
        T.StructField("positionid", T.LongType()),
        T.StructField("login", T.IntegerType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("entry", T.IntegerType()),
    ]
)

MT5_MARKS = T.StructType(
    [
        T.StructField("positionid", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("raw_response", T.StringType()),
    ]
)

RAW_LOG = T.StructType(
    [
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("raw_response", T.StringType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("currency_pair", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("currency_pair", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)


def extended(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with extra nullable fields appended (the original is left as is)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in fields])


# Input tables by name, with the column that is their primary key.
TRADE_TABLES = {
    "mt4_trades": (MT4_TRADES, "ticket"),
    "mt4_marks": (MT4_MARKS, "ticket"),
    "mt5_deals": (MT5_DEALS, "deal"),
    "mt5_marks": (MT5_MARKS, "positionid"),
}

RESPONSE_TABLES = {
    "live_responses": RESPONSES,
    "range_responses": RESPONSES,
}

ALL_TABLES = {**{k: v[0] for k, v in TRADE_TABLES.items()}, **RESPONSE_TABLES}
