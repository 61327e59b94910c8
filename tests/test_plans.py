"""Plan checks: pruning and pushdown reach the scan, shuffles stay few, no
Python runs in the bar jobs, and results do not depend on partition counts."""

import os

from orrery.plans import market as M
from tests.support import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_and_shuffles(spark):
    d = os.path.join(data_root(), "sf0.01")
    plan = _plan(M.tick_direction_features_job(spark, d))
    assert "ReadSchema: struct<symbol:string,ts:timestamp,seq:bigint,price:double,size:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") <= 3
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_period_filter_reaches_scan(spark):
    plan = _plan(M.select_period_job(spark, os.path.join(data_root(), "sf0.01")))
    assert "GreaterThanOrEqual(bar_date,2022-07-01)" in plan
    assert "LessThan(bar_date,2023-07-01)" in plan


def test_results_do_not_depend_on_partition_count(spark):
    d = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(M.tick_direction_features_job(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(M.tick_direction_features_job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
