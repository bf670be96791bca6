"""Exact integer money and billing-period arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from billforge.functions import jsonx
from billforge.functions.amounts import floordiv, is_amount, to_amount
from billforge.functions.timefmt import parse_iso_instant, add_interval, iso_ms, parse_iso_ms
from billforge.operators.pricing import convert_cents, with_rate_in_force
from tests.helpers import ts


def test_floordiv_matches_python(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(0, 10**30), rnd.randrange(1, 10**12)) for _ in range(300)]
    pairs += [(29999999, 10000000), (10**32 - 1, 1), (0, 7)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    got = [int(r.q) for r in df.select(floordiv(to_amount(F.col("n")), to_amount(F.col("d"))).alias("q")).collect()]
    assert got == [n // d for n, d in pairs]


def test_floordiv_is_exact_up_to_38_digits(spark):
    pairs = [(10**37, 3), (10**38 - 1, 1), (10**38 - 1, 999_999_999_999), (10**38 - 1, 10**12), (10**38 - 1, 7 * 10**30)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    assert [int(r.q) for r in df.select(floordiv(to_amount(F.col("n")), to_amount(F.col("d"))).alias("q")).collect()] == [n // d for n, d in pairs]


def test_conversion_is_exact_where_the_product_is_longer_than_38_digits(spark):
    pairs = [(10**37, 10**22), (10**20 + 7, 123_456_789), (10**16, 999_999), (29_999, 1_500_000), (10**30, 3 * 10**26),
             (0, 5), (10**37, 1)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    got = df.select(convert_cents(to_amount(F.col("n")), to_amount(F.col("d"))).alias("q")).collect()
    exact = [n * 10**22 // d for n, d in pairs]
    assert [None if r.q is None else int(r.q) for r in got] == [q if q < 10**38 else None for q in exact]


def test_equal_json_values_have_equal_text(spark):
    texts = ['{"a":"2.0 \\"3e0","q":2}', '{"q":2e0,"a":"2.0 \\"3e0"}', '{"q":2.0,"a":"2.0 \\"3e0"}',
             '{"q":2.50}', '{"q":25e-1}', '{"q":1e7}', '{"q":10000000}', '{"q":-0.5,"b":[1.0,true]}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    a = [r.c for r in df.orderBy("i").select(jsonx.canonical(jsonx.parse(F.col("t"))).alias("c")).collect()]
    assert a[0] == a[1] == a[2] == texts[0]
    assert a[3] == a[4] == '{"q":2.5}' and a[5] == a[6] == '{"q":10000000}'
    assert a[7] == '{"b":[1,true],"q":-0.5}'


def test_rate_in_force(spark):
    """Requests at, between and after replies, on later days, and before the first; ties go to the greater id."""
    rates = spark.createDataFrame(
        [(r, "EMBER", ts(t), "ok", r_usd) for r, t, r_usd in [
            ("r1", "2026-01-01T10:00", 1), ("r2", "2026-01-03T00:00", 2), ("r3", "2026-01-03T00:00", 3),
            ("r4", "2026-01-03T12:00", 4)]],
        "reply_id string, asset_code string, observed_at timestamp, outcome string, usd_scaled int")
    wanted = {"2026-01-01T09:59": None, "2026-01-01T10:00": "r1", "2026-01-02T15:00": "r1", "2026-01-02T23:59": "r1",
              "2026-01-03T00:00": "r3", "2026-01-03T12:00": "r4", "2026-03-01T00:00": "r4"}
    rows = spark.createDataFrame([(t, ts(t)) for t in wanted], "name string, t timestamp")
    found = with_rate_in_force(rows, rates, "t")
    assert {r.name: r._rate and r._rate.reply_id for r in found.collect()} == wanted


def test_impossible_date_is_null(spark):
    df = spark.createDataFrame([("2026-02-30T00:00:00Z",), ("2026-02-28T00:00:00Z",)], "t string")
    assert [r.t is None for r in df.select(parse_iso_instant(F.col("t")).alias("t")).collect()] == [True, False]


def test_amount_shapes(spark):
    values = ["0", "250", "9" * 38, "9" * 39, "", " 250", "1e3", "-5", "12.0", "0x10", "NaN", "1,000", "12\n", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_amount(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, True] + [False] * 11


def test_month_overflow_and_units(spark):
    rows = [("2026-01-03T09:00:00", "month", 1, "2026-02-03T09:00:00"),
            ("2026-01-31T00:00:00", "month", 1, "2026-03-03T00:00:00"),
            ("2026-02-01T00:00:00", "year", 1, "2027-02-01T00:00:00"),
            ("2026-07-30T12:00:00", "day", 90, "2026-10-28T12:00:00"),
            ("2026-01-01T00:00:00", "week", 2, "2026-01-15T00:00:00")]
    df = spark.createDataFrame([(ts(a), u, c) for a, u, c, _ in rows], "t timestamp, u string, c int")
    got = [r.e for r in df.select(add_interval(F.col("t"), F.col("u"), F.col("c")).alias("e")).collect()]
    assert got == [ts(e) for *_, e in rows]


def test_iso_text_round_trip(spark):
    df = spark.createDataFrame([("2026-06-22T16:07:40.527Z",), ("2026-13-01T00:00:00.000Z",),
                                ("2026-06-22T16:07:40Z",), (None,)], "s string")
    out = df.select(parse_iso_ms(F.col("s")).alias("t")).select("t", iso_ms(F.col("t")).alias("s")).collect()
    assert out[0].s == "2026-06-22T16:07:40.527Z"
    assert [r.t for r in out[1:]] == [None, None, None]
