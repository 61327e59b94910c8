"""Intraday bars against plain Python with its own time zones."""

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pytest

from orrery.operators.ticks import INTRADAY_MINUTES, REGULAR_HOURS, intraday_history
from orrery.plans.market import intraday_history_job
from orrery.sources.schemas import INSTRUMENTS, TRADE_TICKS
from orrery.sources.tables import read_table
from tests.support import data_root


def plain_bars(ticks, zones, interval, first, last, prepost):
    latest = {}
    for t in ticks:
        if (t.symbol, t.ts) not in latest or latest[t.symbol, t.ts].seq < t.seq:
            latest[t.symbol, t.ts] = t
    bars, width = {}, INTRADAY_MINUTES[interval] * 60
    for (symbol, ts), t in sorted(latest.items()):
        if symbol in zones:
            local = ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zones[symbol])).replace(tzinfo=None)
            midnight = dt.datetime.combine(local.date(), dt.time())
            opens, closes = (60 * m for m in REGULAR_HOURS.get(zones[symbol], (0, 1440)))
            second = int((local - midnight).total_seconds())
            if first <= local.date() < last and (prepost or opens <= second < closes):
                start = midnight + dt.timedelta(seconds=opens + (second - opens) // width * width)
                bars.setdefault((symbol, start), []).append(t)
    return sorted((*key, b[0].price, max(t.price for t in b), min(t.price for t in b), b[-1].price, sum(t.size for t in b)) for key, b in bars.items())


@pytest.mark.parametrize("interval,prepost", [("30m", False), ("90m", True)])
def test_intraday_history(spark, interval, prepost):
    folder = os.path.join(data_root(), "sf0.001")
    zones = {r.symbol: r.exchange_tz for r in read_table(spark, folder, "instruments").collect()}
    want = plain_bars(read_table(spark, folder, "trade_ticks").collect(), zones, interval, dt.date(2024, 6, 1), dt.date(2024, 7, 1), prepost)
    got = intraday_history_job(spark, folder, interval, prepost=prepost).collect()
    assert sorted(map(tuple, got)) == want and want


def test_regular_hours_follow_the_clock_change(spark):
    # prints made up for the test: New York changes its clock on 10 March 2024
    times = [dt.datetime(2024, 3, 8, 14, 30), dt.datetime(2024, 3, 8, 13, 30), dt.datetime(2024, 3, 11, 13, 30), dt.datetime(2024, 3, 11, 20, 0)]
    ticks = spark.createDataFrame([(i, "S", ts, i, 5.0, 1, "X", None, ts) for i, ts in enumerate(times)], TRADE_TICKS)
    listed = spark.createDataFrame([("S", None, "EQUITY", "NYQ", "America/New_York", "USD", 2, None)], INSTRUMENTS)
    bars = intraday_history(ticks, listed, "1h", as_of="2024-04-01").orderBy("bucket_start").collect()
    assert [r.bucket_start for r in bars] == [dt.datetime(2024, 3, 8, 9, 30), dt.datetime(2024, 3, 11, 9, 30)]
