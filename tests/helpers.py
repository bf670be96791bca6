"""Test helpers: build small tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from billforge.sources.schemas import RAW_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from ISO text (the session time zone is UTC)."""
    return dt.datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=None)


def table(spark, name: str, rows: list[dict]):
    """A billing table of ``rows`` with its export schema; missing columns are null."""
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def norm(v):
    if hasattr(v, "asDict") and isinstance(v, tuple):
        v = v.asDict()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, tables_dir: str, names) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
