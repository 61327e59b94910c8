"""Gaps in daily bars against a walk over each exchange's calendar."""

import os

import pytest

from orrery.plans.market import clean_daily_bars, download_plan_job
from orrery.sources.tables import read_table
from tests.support import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_download_plan(spark, folder):
    folder = os.path.join(data_root(), folder)
    listed = {r.symbol: (r.exchange, r.first_trade) for r in read_table(spark, folder, "instruments").collect()}
    have, calendars = {}, {}
    for r in clean_daily_bars(spark, folder).dropna(subset=["open", "high", "low", "close", "adj_close"]).collect():
        if r.symbol in listed:
            have.setdefault(r.symbol, set()).add(r.bar_date)
            calendars.setdefault(listed[r.symbol][0], set()).add(r.bar_date)
    want = []
    for symbol, (exchange, first_trade) in listed.items():
        run = []
        for day in [*sorted(d for d in calendars.get(exchange, ()) if first_trade is None or d >= first_trade), None]:
            if day is not None and day not in have.get(symbol, ()):
                run.append(day)
            elif run:
                want.append((symbol, run[0], run[-1], len(run)))
                run = []
    got = download_plan_job(spark, folder).collect()
    assert sorted((r.symbol, r.start_date, r.end_date, r.n_days) for r in got) == sorted(want) and want
    assert all(r.period2 - r.period1 == ((r.end_date - r.start_date).days + 1) * 86400 for r in got)
