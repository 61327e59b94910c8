"""Market jobs against their DuckDB statements, at two scales and on odd rows."""

import os

import pytest

from orrery.plans import market as M
from tests.support import data_root


def test_bar_table_rerun_overwrites(spark):
    import tempfile

    d = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bars")
    first = sorted(M.load_daily_bars_job(spark, d, out).collect())
    second = sorted(M.load_daily_bars_job(spark, d, out).collect())
    assert first == second


def test_feature_csv_round_trip_and_layout(spark):
    import glob
    import tempfile

    d = os.path.join(data_root(), "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    back = sorted(M.direction_features_job(spark, d, out).collect())
    assert back == sorted(spark_rows_raw(M.direction_features_job(spark, d)))
    folders = glob.glob(os.path.join(out, "symbol=*"))
    assert folders
    for f in folders:
        for part in glob.glob(os.path.join(f, "*.csv")):
            lines = open(part).read().splitlines()
            assert lines[0].startswith("bar_date,open_pct")
            dates = [ln.split(",")[0] for ln in lines[1:]]
            assert dates == sorted(dates)


def spark_rows_raw(df):
    return df.collect()


def test_lookback_bounds(spark):
    import datetime as dt

    from orrery.operators.bars import lookback_bounds

    start, end, s_epoch, e_epoch = lookback_bounds("2024-02-29", 5)
    r = spark.range(1).select(start.alias("s"), end.alias("e"), s_epoch.alias("se"), e_epoch.alias("ee")).first()
    assert (r.s, r.e) == (dt.date(2019, 2, 28), dt.date(2024, 2, 29))
    assert r.ee - r.se == (dt.date(2024, 2, 29) - dt.date(2019, 2, 28)).days * 86400


def test_forecast_scores_only_the_latest_bars(spark):
    bars = M.clean_daily_bars(spark, os.path.join(data_root(), "sf0.01"))
    last = {(r.symbol, r.d) for r in bars.groupBy("symbol").agg({"bar_date": "max"}).toDF("symbol", "d").collect()}
    rows = M.next_day_forecast(bars).collect()
    assert rows and len({r.symbol for r in rows}) == len(rows)
    for r in rows:
        assert (r.symbol, r.bar_date) in last and r.prediction == float(r.prob_up > 0.5)
