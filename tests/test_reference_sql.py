"""Each job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from billforge.plans import jobs
from billforge.plans.sql import available, reference_sql
from billforge.sources import TABLE_NAMES
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    cols, expected = duck_rows(reference_sql(name), small_dir, TABLE_NAMES)
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same comparison on the small tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    _, expected = duck_rows(reference_sql(name), odd, TABLE_NAMES)
    assert rows_of(df) == expected
