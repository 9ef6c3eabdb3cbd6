"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["topic_records", "txn_markers", "left_records", "right_records", "committed_offsets",
          "prior_sightings", "events"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def rows_of(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    return missing, extra
