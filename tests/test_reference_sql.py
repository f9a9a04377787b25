"""Every query with a DuckDB reference statement returns the same rows as it."""

from __future__ import annotations

import pytest

from rebatewise.plans import queries
from rebatewise.plans import reference_sql

from compare import assert_same

NAMES = reference_sql.available()


TIMED = reference_sql.available_with_run_time()
RUN_TS = "2026-02-01 06:30:00"


@pytest.fixture()
def pinned_run_time(spark):
    spark.conf.set("rebatewise.run.timestamp", RUN_TS.replace(" ", "T"))
    yield
    spark.conf.unset("rebatewise.run.timestamp")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TIMED)
def test_run_time_queries_match_reference(spark, pinned_run_time, dataset, name):
    from conftest import data_root
    import os
    d = os.path.join(data_root(), dataset)
    assert_same(getattr(queries, name)(spark, d), d,
                reference_sql.load_with_run_time(name, RUN_TS))
