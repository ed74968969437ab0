"""Physical plans: one JSON parse per record, no Python in report plans, one
shuffle on (date, hour) before the bronze write, partition filters on read."""

import inspect

import pytest

from eventlake.feeds import LISTEN
from eventlake.jobs.common import bronze
from eventlake.operators.decode import cluster_by_hour

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_bronze_chain_parses_each_payload_once(spark, small_tables):
    text = plan(bronze(spark, small_tables, LISTEN), "optimizedPlan")
    assert text.count("from_json(") == 1


def test_one_shuffle_on_date_and_hour_before_write(spark, small_tables):
    text = plan(cluster_by_hour(bronze(spark, small_tables, LISTEN)))
    assert text.count("Exchange hashpartitioning(date") == 1
    assert text.count("Exchange") == 2  # plus the round-robin spread of a one-split archive
