"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb

SHOP_TABLES = ("posts", "order_items", "order_itemmeta", "postmeta", "users", "usermeta")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, list):
        return tuple(_norm(v, places) for v in value)
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 0.0, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, places: int = 6) -> None:
    """Equal as multisets of rows, numbers compared after rounding to ``places``."""
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing from spark {missing}; unexpected in spark {extra}"
        )


def shuffled_rows(frame) -> int:
    """Run a DataFrame and count the rows that its shuffles carried."""
    frame.collect()
    plan = frame.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
    final = plan.split("== Initial Plan ==")[0]
    return sum(int(float(n)) for n in re.findall(r"ShuffleQueryStage[^\n]*rowCount=([0-9.E+]+)", final))
