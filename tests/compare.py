"""Compare a Spark result with DuckDB's answer to the reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("claims", "remits", "fault_labels", "payers", "departments", "procedure_codes", "reason_codes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def mismatch(spark_rows, spark_cols, oracle_cols, oracle_rows) -> str | None:
    """A description of the first difference, or None when the results agree."""
    if list(spark_cols) != list(oracle_cols):
        return f"columns differ: {list(spark_cols)} vs {list(oracle_cols)}"
    a, b = normalized(spark_rows), normalized(oracle_rows)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: spark {x} vs oracle {y}"
    return None
