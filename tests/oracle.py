"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["respondents", "survey_lines", "category_codes", "household_members"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.10g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    data = [tuple(_value(x) for x in r) for r in df.collect()]
    return df.columns, sorted(data, key=repr)


DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duck_type(t: str) -> str:
    t = str(t)
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TYPES.get(t, t)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(folder).sql(sql)
    data = [tuple(_value(x) for x in r) for r in rel.fetchall()]
    return list(rel.columns), sorted(data, key=repr)


def assert_same_types(df, folder: str, sql: str) -> None:
    rel = duck(folder).sql(sql)
    want = [(c, duck_type(t)) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, (got, want)


def assert_same(df, folder: str, sql: str) -> None:
    assert_same_types(df, folder, sql)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        d_set, s_set = set(d_rows), set(s_rows)
        only_s = [r for r in s_rows if r not in d_set][:5]
        only_d = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} DuckDB rows; "
            f"only Spark: {only_s}; only DuckDB: {only_d}"
        )
