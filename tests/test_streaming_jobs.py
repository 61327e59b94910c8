"""Streaming jobs: fed in several files, with a restart part-way, the final
tables equal the batch jobs over the whole input."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from orrery.plans import market as M
from orrery.sources.tables import read_table
from tests.support import data_root


def _land_in_pieces(spark, table, order_col, pieces, prefix, first=None):
    """Split a landed table into files by arrival order, as a feed would land
    them; only the first ``first`` pieces land now, the rest when ``land_rest``
    is called."""
    d = os.path.join(data_root(), "sf0.01")
    whole = pq.read_table(os.path.join(d, f"{table}.parquet")).sort_by(order_col)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = (whole.num_rows + pieces - 1) // pieces
    first = pieces if first is None else first

    def land(i):
        pq.write_table(whole.slice(i * size, size), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))

    for i in range(first):
        land(i)

    def land_rest():
        for i in range(first, pieces):
            land(i)
    return folder, land_rest, None


def test_merge_bar_reloads_is_idempotent(spark):
    d = os.path.join(data_root(), "sf0.01")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bars = read_table(spark, d, "daily_bars")
    first = M.merge_bar_reloads(bars, table).collect()
    again = M.merge_bar_reloads(bars, table).collect()
    want = M.clean_daily_bars(spark, d).collect()
    assert sorted(first) == sorted(want)
    assert sorted(again) == sorted(want)


def test_a_small_reload_does_not_rewrite_the_bar_table(spark, tmp_path):
    bars = read_table(spark, os.path.join(data_root(), "sf0.01"), "daily_bars").where("loaded_at < '2024-01-04'").cache()
    late = bars.limit(3).withColumn("loaded_at", F.lit("2030-01-01 05:00:00").cast("timestamp")).withColumn("open", F.lit(1.5))
    late = late.dropDuplicates(["symbol", "bar_date"]).cache()
    merged = M.merge_bar_reloads(bars.unionByName(late), str(tmp_path)).where("open = 1.5").count()
    newest = max((tmp_path / "bars").glob("version=*"), key=lambda path: int(path.name.partition("=")[2]))
    assert merged == late.count() == spark.read.parquet(str(newest)).count()
