"""End-to-end jobs over the market tables: landed daily bars and trade prints.

Each ``*_job(spark, data_dir, ...)`` reads the tables it needs from
``data_dir`` and returns one DataFrame; parameters default to the values the
jobs are documented with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import bars as B
from orrery.operators import ticks as K
from orrery.operators.correlations import return_correlations
from orrery.session import run_folder
from orrery.sources import csv_io
from orrery.sources.tables import read_table


def clean_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily bars reduced to one row per ``(symbol, bar_date)``."""
    return B.latest_bars(read_table(spark, data_dir, "daily_bars"))


def tick_direction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade prints -> daily bars per UTC day -> relative changes and a
    next-day up/down label.  Ticks are aggregated before any window, so the
    window only ever sees one row per symbol and day."""
    daily = K.daily_bars_from_ticks(read_table(spark, data_dir, "trade_ticks"))
    feats = B.direction_features(daily, date_col="day", fill_forward=False)
    return feats.select("symbol", "day", *B.FEATURE_COLS, "target")


def direction_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily bars -> direction features, written as headed CSV with one folder
    per symbol, and read back from what was written."""
    feats = B.direction_features(clean_daily_bars(spark, data_dir))
    feats = feats.select("symbol", "bar_date", *B.FEATURE_COLS, "target")
    out_dir = out_dir or os.path.join(run_folder(spark, "direction_features"), "features")
    csv_io.write_symbol_csv(feats, out_dir)
    return csv_io.read_symbol_csv(spark, out_dir, csv_io.FEATURE_CSV_SCHEMA) \
        .select("symbol", "bar_date", *B.FEATURE_COLS, "target")


def load_daily_bars_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed bars -> one clean row per symbol and date, written as a table
    partitioned by symbol (overwriting any earlier run) and read back."""
    clean = clean_daily_bars(spark, data_dir)
    out_dir = out_dir or os.path.join(run_folder(spark, "load_daily_bars"), "daily_bars")
    csv_io.write_bar_table(clean, out_dir)
    return csv_io.read_bar_table(spark, out_dir)


def select_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised symbols of every watchlist, flagged when they are listed instruments."""
    return B.select_symbols(read_table(spark, data_dir, "watchlists"),
                            read_table(spark, data_dir, "instruments"))


def select_period_job(spark: SparkSession, data_dir: str, as_of="2023-07-01", period="1y",
                      start=None, end=None) -> DataFrame:
    """Clean bars of a named trailing period (or explicit bounds) as of a date."""
    bars = B.select_period(read_table(spark, data_dir, "daily_bars"), as_of, period, start, end)
    return B.latest_bars(bars).select("symbol", "bar_date", *B.BAR_COLS)


def adjust_daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with all prices following the adjusted close."""
    return B.auto_adjust(clean_daily_bars(spark, data_dir))


def realign_calendars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's bars on the calendar of the longest history, gaps as nulls."""
    return B.realign(clean_daily_bars(spark, data_dir).cache())


def first_bars_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The earliest n clean bars of every symbol, ranked from 1."""
    return B.first_bars(clean_daily_bars(spark, data_dir), n)


def resample_ticks_job(spark: SparkSession, data_dir: str, interval: str = "5m") -> DataFrame:
    """OHLCV bars of de-duplicated prints over tumbling UTC buckets of an interval."""
    return K.resample_ticks(read_table(spark, data_dir, "trade_ticks"), interval)


def latest_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One print per symbol and trade time: the last version to arrive."""
    return K.latest_ticks(read_table(spark, data_dir, "trade_ticks"))


def replicate_features_job(spark: SparkSession, data_dir: str, doublings: int = 15) -> DataFrame:
    """Direction features copied 2^d times with a copy number, for load tests."""
    feats = B.direction_features(clean_daily_bars(spark, data_dir))
    return B.replicate(feats.select("symbol", "bar_date", *B.FEATURE_COLS, "target"), doublings)


def export_symbol_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean bars as headed CSV (Date, Open, High, Low, Close, Adj Close,
    Volume), one folder per symbol, rows in date order; returns what each
    symbol's files hold, counted from the files themselves."""
    clean = clean_daily_bars(spark, data_dir)
    out_dir = out_dir or os.path.join(run_folder(spark, "export_symbol_csv"), "bars")
    csv_io.write_price_csv(clean, out_dir)
    back = csv_io.read_price_csv(spark, out_dir)
    return back.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"))


DIRECTION_SPLIT_SEED = 42


def direction_split(feats: DataFrame, seed: int = DIRECTION_SPLIT_SEED, test_share: float = 0.2) -> DataFrame:
    """Adds ``part``: a seeded hash draw per ``(symbol, bar_date)`` puts about
    ``test_share`` of the rows in 'test'.  The draw depends only on the key, so
    it is fixed before any copying of rows and whatever the partitioning."""
    from orrery.functions.columns import uniform

    key = F.concat_ws("|", F.col("symbol"), F.col("bar_date").cast("string"))
    return feats.withColumn("part", F.when(uniform(F.lit(f"{seed}:direction"), key) < test_share, "test")
                            .otherwise("train"))


def direction_tree(feats: DataFrame, max_depth: int = 5, min_leaf: int = 2) -> DataFrame:
    """Fits a binary tree on the training rows and scores the test rows:
    ``(symbol, bar_date, target, prediction, prob_up)``."""
    from orrery.models import supervised as SV

    data = SV.assemble(direction_split(feats), B.FEATURE_COLS).cache()
    model = SV.fit_tree_classifier(data.where(F.col("part") == "train"), "target", max_depth, min_leaf)
    scored = model.transform(data.where(F.col("part") == "test"))
    return scored.select("symbol", "bar_date", "target", F.col("prediction").cast("double").alias("prediction"),
                         SV.probability_of("prob", 1).alias("prob_up"))


def direction_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 tree on direction features, scored on a seeded fifth of the rows."""
    feats = B.direction_features(clean_daily_bars(spark, data_dir))
    return direction_tree(feats.select("symbol", "bar_date", *B.FEATURE_COLS, "target"))


def direction_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the direction tree with its Beta(k+1, n-k+1) posterior
    and 95% equal-tailed interval."""
    from orrery.functions.stats import beta_quantile
    from orrery.operators.evaluation import beta_posterior

    scored = direction_tree_job(spark, data_dir)
    counts = scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                        F.count_if(F.col("prediction") == F.col("target")).cast("bigint").alias("k"))
    post = beta_posterior(counts)
    return post.select(
        "n", "k", (F.col("k") / F.col("n")).alias("accuracy"), "alpha", "beta",
        F.col("mean").alias("post_mean"), F.col("sd").alias("post_sd"),
        beta_quantile(F.lit(0.025), F.col("alpha"), F.col("beta")).alias("ci_low"),
        beta_quantile(F.lit(0.975), F.col("alpha"), F.col("beta")).alias("ci_high"))


def next_day_forecast(bars: DataFrame) -> DataFrame:
    """Whether the bar after each symbol's latest one will close above its open.

    The tree learns from all bars that have a next one; the latest bars, whose outcome
    is unknown, are only scored.  A symbol whose latest bar has no features gives no row.
    """
    from orrery.models import supervised as SV

    last = bars.groupBy("symbol").agg(F.max("bar_date").alias("last_date"))
    feats = B.direction_features(bars).join(last, "symbol")
    data = SV.assemble(feats, B.FEATURE_COLS).withColumn("is_last", F.col("bar_date") == F.col("last_date")).cache()
    model = SV.fit_tree_classifier(data.where(~F.col("is_last")), "target", max_depth=5, min_leaf=2)
    return model.transform(data.where("is_last")).select(
        "symbol", "bar_date", F.col("prediction").cast("double").alias("prediction"),
        SV.probability_of("prob", 1).alias("prob_up"))


def next_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the next bar's direction for every symbol."""
    return next_day_forecast(clean_daily_bars(spark, data_dir))


def symbol_returns_panel_job(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Daily returns of all (or the listed) symbols, one row per date."""
    return B.returns_panel(clean_daily_bars(spark, data_dir), symbols)


def return_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    return return_correlations(B.returns_panel(clean_daily_bars(spark, data_dir)))


def tick_session_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of regular trading hours per symbol and session day of its exchange."""
    return K.session_bars(read_table(spark, data_dir, "trade_ticks"), read_table(spark, data_dir, "instruments"))


def download_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the daily bars of all instruments, with the time bounds to request next."""
    return B.download_plan(read_table(spark, data_dir, "instruments"), clean_daily_bars(spark, data_dir))


def intraday_history_job(spark: SparkSession, data_dir: str, interval: str = "30m", period: str | None = "1mo",
                         as_of: str = "2024-07-01", prepost: bool = False) -> DataFrame:
    """Intraday bars of a trailing period in exchange time, regular hours only unless ``prepost``."""
    return K.intraday_history(read_table(spark, data_dir, "trade_ticks"), read_table(spark, data_dir, "instruments"),
                              interval, period, as_of, prepost)


BAR_ORDER = ["loaded_at", "source_file", "open", "high", "low", "close", "adj_close", "volume"]
#: Batches of up to so many bars are sent to all executors.
FEW_BARS = 500_000


def merge_bar_reloads(bars: DataFrame, table_dir: str) -> DataFrame:
    """Upsert landed bars into the bar table at ``table_dir`` one landing batch
    (all rows loaded on one UTC date) at a time, in date order.

    The newer load wins per ``(symbol, bar_date)`` (then the greater source
    file, then the greater values, nulls lowest).  Merged batches are recorded
    in a commit log next to the table, so a restart resumes after the last
    one; a batch that has grown since is merged again, and merging again changes nothing.  The table is partitioned
    by the bar's year, and a batch adds only the rows that it changes.
    """
    from orrery.functions.columns import nan_to_null, utc_date
    from orrery.streaming import upsert as U

    spark = bars.sparkSession
    cleaned = bars.select("symbol", "bar_date", *[nan_to_null(c).alias(c) for c in B.PRICE_COLS],
                          "volume", "source_file", "loaded_at") \
        .withColumn("bar_year", F.year("bar_date")).withColumn("_batch", utc_date("loaded_at"))
    log_dir = os.path.join(table_dir, "_merged_batches")
    data_dir = os.path.join(table_dir, "bars")
    target = ["symbol", "bar_date"], BAR_ORDER, ["bar_year"]
    schema = cleaned.drop("_batch").schema
    # in the order of batches, so that each reads little more than its own rows
    cleaned = cleaned.sortWithinPartitions("_batch").cache()
    done = [(e["batch"], e.get("rows"), e.get("latest")) for e in U.read_log(spark, log_dir)]
    batches = (cleaned.groupBy("_batch").agg(F.count("*").alias("n"), F.max(F.unix_micros("loaded_at")).alias("latest"))
               .orderBy("_batch").collect())
    for day, rows, latest in batches:
        if (str(day), rows, latest) in done:
            continue
        batch = cleaned.where(F.col("_batch") == F.lit(day)).drop("_batch")
        U.merge_changes(spark, data_dir, batch, *target, few=rows <= FEW_BARS)
        U.append_log(spark, log_dir, [{"batch": str(day), "rows": rows, "latest": latest}])
    cleaned.unpersist()
    return (U.read_merged(spark, data_dir, *target, schema)
            .select("symbol", "bar_date", *B.BAR_COLS, "loaded_at"))


def merge_bar_reloads_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Landed bars merged batch by batch into a bar table in a fresh run folder."""
    table_dir = table_dir or run_folder(spark, "merge_bar_reloads")
    return merge_bar_reloads(read_table(spark, data_dir, "daily_bars"), table_dir)
