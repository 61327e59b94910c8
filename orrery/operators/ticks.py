"""Trade-print operators: replay and correction handling, and OHLCV bars.

The feed replays prints (exact copies with the same ``tick_id``) and corrects
them (a new ``tick_id`` for the same ``(symbol, ts)`` with a later ``seq``).
Keeping the greatest ``seq`` per ``(symbol, ts)`` resolves both at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.columns import epoch_bucket, epoch_to_local, utc_date
from orrery.operators.bars import period_bounds
from orrery.operators.joins import salted_lookup

TICK_COLS = ["symbol", "ts", "tick_id", "seq", "price", "size", "venue", "conditions", "received_at"]

INTERVAL_SECONDS = {
    "1m": 60, "2m": 120, "5m": 300, "15m": 900, "30m": 1800,
    "60m": 3600, "90m": 5400, "1h": 3600, "1d": 86400,
}


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """One print per ``(symbol, ts)``: the one with the greatest ``seq``.

    A single hash aggregation on the key with partial aggregation before the
    shuffle; copies share a ``seq`` so they collapse to one row."""
    payload = F.struct(*[c for c in TICK_COLS if c not in ("symbol", "ts")])
    return (ticks.groupBy("symbol", "ts")
            .agg(F.max_by(payload, F.col("seq")).alias("t"))
            .select("symbol", "ts", *[F.col("t")[c].alias(c) for c in TICK_COLS[2:]]))


def ohlcv(ticks: DataFrame, keys: list[str]) -> DataFrame:
    """Open, high, low, close, volume and trade count per ``keys``, over prints
    that are already one per ``(symbol, ts)``."""
    return ticks.groupBy(*keys).agg(
        F.min_by("price", "ts").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"),
        F.sum("size").cast("bigint").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
    )


def bars_from_ticks(ticks: DataFrame, bucket, bucket_name: str) -> DataFrame:
    """Deduplicate prints, then aggregate them per ``(symbol, bucket)``.

    The de-duplication shuffles on ``(symbol, bucket, ts)``, which spreads
    even the busiest symbol's busiest day over many tasks; the OHLCV aggregate
    then combines each task's rows to one row per ``(symbol, bucket)`` before
    its own shuffle, so that second shuffle is tiny.  (Partitioning once on
    ``(symbol, bucket)`` would save that small shuffle but put a whole day of
    the most active symbol into one task.)
    """
    keyed = ticks.select("symbol", "ts", "seq", "price", "size").withColumn(bucket_name, bucket)
    # Copies share their seq, so taking price and size separately by seq
    # picks one row; fixed-width values keep this a hash aggregate.
    one_per_ts = (keyed.groupBy("symbol", bucket_name, "ts")
                  .agg(F.max_by("price", "seq").alias("price"), F.max_by("size", "seq").alias("size")))
    return ohlcv(one_per_ts, ["symbol", bucket_name])


def resample_ticks(ticks: DataFrame, interval: str = "5m") -> DataFrame:
    """OHLCV bars over tumbling buckets aligned to the UTC epoch (``1d`` is the
    UTC date); one row per bucket that holds a trade."""
    if interval not in INTERVAL_SECONDS:
        raise ValueError(f"unknown interval {interval!r}")
    bars = bars_from_ticks(ticks, epoch_bucket("ts", INTERVAL_SECONDS[interval]), "bucket_start")
    return bars.select("symbol", "bucket_start", "open", "high", "low", "close", "volume", "trades")


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC day."""
    bars = bars_from_ticks(ticks, utc_date("ts"), "day")
    return bars.select("symbol", "day", "open", "high", "low", "close", "volume", "trades")


def session_bars(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily bars of regular trading hours, dated in the local time of the symbol's exchange.

    A trade is left out if any version of it was marked as outside regular hours
    (condition ``T``).  Symbols without an instrument or a known time zone give no rows.
    """
    one_per_ts = (ticks.groupBy("symbol", "ts")
                  .agg(F.max_by("price", "seq").alias("price"), F.max_by("size", "seq").alias("size"),
                       F.max(F.coalesce(F.col("conditions") == "T", F.lit(False))).alias("off_hours"))
                  .where(~F.col("off_hours")))
    zones = instruments.groupBy("symbol").agg(F.max("exchange_tz").alias("zone"))
    dated = salted_lookup(one_per_ts, zones, "symbol", ["ts"]).withColumn(
        "session_day", F.to_date(epoch_to_local(F.unix_seconds("ts"), F.col("zone"))))
    return ohlcv(dated.where(F.col("session_day").isNotNull()), ["symbol", "session_day"])


#: Regular trading hours by time zone of the exchange, in minutes of the local day; other zones trade all day.
REGULAR_HOURS = {"America/New_York": (570, 960), "Europe/London": (480, 990), "Europe/Berlin": (540, 1050),
                 "Asia/Tokyo": (540, 900), "Australia/Sydney": (600, 960)}
INTRADAY_MINUTES = {"1m": 1, "2m": 2, "5m": 5, "15m": 15, "30m": 30, "60m": 60, "90m": 90, "1h": 60}


def intraday_history(ticks: DataFrame, instruments: DataFrame, interval: str = "30m", period: str | None = "1mo",
                     as_of="2024-07-01", prepost: bool = False) -> DataFrame:
    """Intraday bars in the local time of each symbol's exchange, for a trailing period of local dates.

    Buckets count from the opening time of the day, in both directions.  Trades outside regular hours
    (the closing time is outside) only count with ``prepost``.  Of several versions of a trade
    the last to arrive counts.  Symbols without an instrument or a known time zone give no rows.
    """
    lo, hi = period_bounds(as_of, period)
    near = (F.col("ts") >= F.date_sub(lo, 2)) & (F.col("ts") < F.date_add(hi, 2))  # reaches the scan; local dates decide below
    one_per_ts = (ticks.where(near).groupBy("symbol", "ts")
                  .agg(F.max_by("price", "seq").alias("price"), F.max_by("size", "seq").alias("size")))
    minutes = lambda i, other: F.coalesce(*[F.when(F.col("zone") == zone, hours[i]) for zone, hours in REGULAR_HOURS.items()], F.lit(other))
    zones = (instruments.groupBy("symbol").agg(F.max("exchange_tz").alias("zone"))
             .select("symbol", "zone", (minutes(0, 0) * 60).alias("opens"), (minutes(1, 1440) * 60).alias("closes")))
    local = (salted_lookup(one_per_ts, zones, "symbol", ["ts"])
             .withColumn("local", epoch_to_local(F.unix_seconds("ts"), F.col("zone")))
             .withColumn("day", F.to_date("local"))
             .withColumn("second", F.hour("local") * 3600 + F.minute("local") * 60 + F.second("local")))
    kept = (F.col("day") >= lo) & (F.col("day") < hi)
    if not prepost:
        kept &= (F.col("second") >= F.col("opens")) & (F.col("second") < F.col("closes"))
    width = INTRADAY_MINUTES[interval] * 60
    since_midnight = F.col("opens") + F.floor((F.col("second") - F.col("opens")) / width) * width
    bars = local.where(kept).withColumn("bucket_start", F.timestamp_add("SECOND", since_midnight, F.col("day").cast("timestamp_ntz")))
    return ohlcv(bars, ["symbol", "bucket_start"]).select("symbol", "bucket_start", "open", "high", "low", "close", "volume")
