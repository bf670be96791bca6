"""Streams equal their batch twins across several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from billforge.sources import read_table
from billforge.sources.schemas import RAW_SCHEMAS
from tests.helpers import rows_of, table


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` so a file stream sees several batches."""
    ordered = df.orderBy(*order).withColumn("_part", F.floor(F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)) * parts * 0.999))
    for p in range(parts):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part={p:03d}"))
    # Move the files into one folder, named in arrival order.
    import glob
    import shutil
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for p in range(parts):
        for f in glob.glob(os.path.join(folder, f"part={p:03d}", "*.parquet")):
            target = os.path.join(flat, f"{p:03d}.parquet")
            shutil.copy(f, target)
            # The file source takes files in modification-time order.
            os.utime(target, (1_700_000_000 + p * 60, 1_700_000_000 + p * 60))
    return flat


def _arrive(flat, source, files):
    """Copy files of ``flat`` into the streamed folder under new names, with their times of arrival."""
    os.makedirs(source, exist_ok=True)
    for name, arrival in files:
        target = os.path.join(source, f"{arrival:03d}.parquet")
        shutil.copy(os.path.join(flat, f"{name:03d}.parquet"), target)
        os.utime(target, (1_700_000_000 + arrival * 60, 1_700_000_000 + arrival * 60))


def _write(spark, table, folder, number, rows):
    schema = spark.createDataFrame([], RAW_SCHEMAS[table]).schema
    part = os.path.join(folder, "..", f"{table}-{number}")
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.parquet(part)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{number:03d}.parquet")
    shutil.copy(os.path.join(part, file), target)
    os.utime(target, (1_700_000_000 + number * 60, 1_700_000_000 + number * 60))


def test_daily_close_stream_equals_the_basis_of_finished_days(spark, tiny_dir):
    from billforge.operators.recycle import period_basis
    from billforge.plans import jobs
    tables = [read_table(spark, tiny_dir, n) for n in ("purchases", "invoices")]
    reached = min(t.agg(F.max("created_at")).first()[0] for t in tables) - timedelta(hours=1)
    finished = period_basis(*tables).where(F.col("period_start") < F.date_trunc("DAY", F.lit(reached)))
    found = rows_of(jobs.stream_daily_close(spark, tiny_dir))
    assert found and found == rows_of(finished)


@pytest.fixture(scope="module")
def many_files(spark, tiny_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in RAW_SCHEMAS:
        read_table(spark, tiny_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder
