"""Comparison of Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("accel_samples", "recording_files", "upload_chunks", "recording_pairs",
          "comparisons", "axis_cutoffs")


def duckdb_rows(tables_dir, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [_normalise(dict(zip(cols, r))) for r in rel.fetchall()]


def spark_rows(df: DataFrame) -> list[dict]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [_normalise(r.asDict(recursive=True)) for r in df.select(*cols).collect()]


def _normalise(row: dict) -> dict:
    out = {}
    for k, v in row.items():
        if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
            v = int(round(v.timestamp() * 1_000_000))
        out[k] = v
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[dict], want: list[dict], key: list[str],
                     rel: float = 1e-9, abs_: float = 1e-12) -> None:
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if got:
        assert set(got[0]) == set(want[0]), f"columns differ: {sorted(got[0])} != {sorted(want[0])}"

    def k(r):
        return tuple((x is None, x) for x in (r[c] for c in key))

    by_key = {k(r): r for r in want}
    assert len(by_key) == len(want), "key is not unique in the expected rows"
    for r in got:
        w = by_key.get(k(r))
        assert w is not None, f"unexpected row {r}"
        for c in r:
            assert _same(r[c], w[c], rel, abs_), f"column {c} differs at key {k(r)}: {r[c]!r} != {w[c]!r}"
