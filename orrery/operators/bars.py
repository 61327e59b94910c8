"""Daily-bar operators: de-duplication of reloads, adjustment, period and
symbol selection, calendar realignment, and the direction features.

Bars are one long table keyed by ``(symbol, bar_date)``.  Every order-dependent
step partitions by symbol and orders by date; a symbol holds at most one bar
per trading day, so a single symbol's window is bounded by its calendar no
matter how large the table grows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.columns import nan_to_null

PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
BAR_COLS = PRICE_COLS + ["volume"]
FEATURE_INPUTS = ["open", "close", "high", "low", "volume"]
FEATURE_COLS = [f"{c}_pct" for c in FEATURE_INPUTS]
#: Enough tasks for the cores to finish making copies at about the same time.
COPY_TASKS_PER_CORE = 4


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per ``(symbol, bar_date)``: the latest ``loaded_at`` wins, then the
    greatest ``source_file``, then the greatest prices and volume in column
    order with nulls lowest.  NaN prices become null first.

    One hash shuffle on the key; the winner is the maximum of a struct whose
    field order is the tie-break order, so no sort of the whole table and no
    window are needed.
    """
    cleaned = bars.select(
        "symbol", "bar_date", "loaded_at", "source_file",
        *[nan_to_null(c).alias(c) for c in PRICE_COLS], "volume")
    best = F.max(F.struct("loaded_at", "source_file", *BAR_COLS)).alias("w")
    return (cleaned.groupBy("symbol", "bar_date").agg(best)
            .select("symbol", "bar_date", *[F.col("w")[c].alias(c) for c in BAR_COLS],
                    F.col("w.loaded_at").alias("loaded_at")))


def auto_adjust(bars: DataFrame) -> DataFrame:
    """All prices follow the adjusted close: with ``r = close / adj_close``, open,
    high and low are divided by ``r`` and close becomes ``adj_close``.  A null or
    zero ratio leaves the three prices null; volume is unchanged."""
    r = F.try_divide(F.col("close"), F.col("adj_close"))
    return bars.select(
        "symbol", "bar_date",
        *[F.try_divide(F.col(c), r).alias(c) for c in ("open", "high", "low")],
        F.col("adj_close").alias("close"), "volume")


def back_adjust_cols(open_, high, low, close, adj) -> list[Column]:
    """Back adjustment: open, high and low times ``adj / close``; close stays raw."""
    ratio = F.try_divide(adj, close)
    return [open_ * ratio, high * ratio, low * ratio, close]


def round_half_even(x, digits) -> Column:
    """Round half to even at ``digits`` decimals by scaling and ``rint`` (the
    NumPy method), with a per-row number of digits."""
    scale = F.pow(F.lit(10.0), digits)
    return F.rint(x * scale) / scale


def select_symbols(watchlists: DataFrame, instruments: DataFrame) -> DataFrame:
    """Normalise user-typed symbol lists: commas become spaces, the text splits
    on runs of white space, pieces are upper-cased and repeats collapse.  ``known``
    says whether the symbol is a listed instrument."""
    pieces = (watchlists
              .select("list_id", F.explode(F.split(F.regexp_replace(F.col("symbols"), ",", " "),
                                                   r"\s+")).alias("piece"))
              .where(F.col("piece") != "")
              .select("list_id", F.upper("piece").alias("symbol"))
              .distinct())
    listed = instruments.select("symbol").distinct().withColumn("known", F.lit(True))
    return (pieces.join(listed, "symbol", "left")
            .select("list_id", "symbol", F.coalesce("known", F.lit(False)).alias("known")))


PERIOD_DAYS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}


def period_bounds(as_of: _dt.date | str = "2023-07-01", period: str | None = "1y",
                  start=None, end=None) -> tuple[Column, Column]:
    """Half-open ``[lo, hi)`` date bounds of a named trailing period as of a date,
    or of explicit bounds.  Months are calendar months with the day clipped to
    the month end; ``ytd`` starts on 1 January; ``max`` or a missing start is
    1900-01-01."""
    as_of_c = F.lit(str(as_of)).cast("date")
    floor = F.lit("1900-01-01").cast("date")
    if start is not None or end is not None:
        lo = F.lit(str(start)).cast("date") if start is not None else floor
        hi = F.lit(str(end)).cast("date") if end is not None else as_of_c
        return lo, hi
    if period in PERIOD_DAYS:
        lo = F.date_sub(as_of_c, PERIOD_DAYS[period])
    elif period in PERIOD_MONTHS:
        lo = F.add_months(as_of_c, -PERIOD_MONTHS[period])
    elif period == "ytd":
        lo = F.trunc(as_of_c, "year")
    elif period in (None, "max"):
        lo = floor
    else:
        raise ValueError(f"unknown period {period!r}")
    return lo, as_of_c


def select_period(bars: DataFrame, as_of="2023-07-01", period="1y", start=None, end=None) -> DataFrame:
    """Bars with ``lo <= bar_date < hi``; the filter sits on the raw date column
    so it reaches the Parquet scan."""
    lo, hi = period_bounds(as_of, period, start, end)
    return bars.where((F.col("bar_date") >= lo) & (F.col("bar_date") < hi))


def realign(bars: DataFrame) -> DataFrame:
    """Reindex every symbol to the calendar of the symbol with the most bars
    (ties to the smallest symbol); gaps are null and off-calendar bars drop.

    The calendar holds at most one date per day of the covered span, so it is
    gathered into one array row and broadcast: its size is bounded by the
    calendar, not by the number of rows or symbols.
    """
    counts = bars.groupBy("symbol").count()
    longest = counts.orderBy(F.desc("count"), F.asc("symbol")).limit(1).select("symbol")
    calendar = (bars.join(longest, "symbol", "left_semi")
                .agg(F.collect_set("bar_date").alias("calendar"))
                .withColumn("_all", F.lit(0)))
    symbols = bars.select("symbol").distinct().withColumn("_all", F.lit(0))
    grid = (symbols.join(F.broadcast(calendar), "_all")
            .select("symbol", F.explode("calendar").alias("bar_date")))
    return grid.join(bars.select("symbol", "bar_date", *BAR_COLS), ["symbol", "bar_date"], "left") \
        .select("symbol", "bar_date", *BAR_COLS)


def first_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest bars of every symbol, ranked from 1.  The rank filter
    lets Catalyst apply a group limit before the shuffle."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return (bars.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("symbol", F.col("rank").cast("int"), "bar_date", *BAR_COLS))


def direction_features(bars: DataFrame, date_col: str = "bar_date", fill_forward: bool = True,
                       drop_unlabeled: bool = False) -> DataFrame:
    """Relative changes of open, close, high, low and volume, and a 0/1 label
    saying whether the next bar closes above its open.

    * ``ret = (close - open) / open``, null for a null or zero open;
    * ``x_pct = f / previous f - 1`` where ``f`` is ``x`` carried forward over
      gaps (or ``x`` itself when ``fill_forward`` is off), null on the first row
      or a null or zero previous value;
    * ``target = 1.0`` when the next row's ``ret > 0``, else ``0.0`` (so the last
      row is labelled 0.0 unless ``drop_unlabeled``);
    * rows with any null ``x_pct`` are dropped after the label is set.

    One window specification, hence one shuffle by symbol and one sort.
    """
    w = Window.partitionBy("symbol").orderBy(date_col)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [
        (F.last(F.col(c), ignorenulls=True).over(run) if fill_forward else F.col(c)).alias(f"f_{c}")
        for c in FEATURE_INPUTS
    ]
    ret = F.try_divide(F.col("close") - F.col("open"), F.col("open"))
    staged = bars.select("symbol", date_col, *filled, ret.alias("ret"))
    pct = [
        (F.try_divide(F.col(f"f_{c}").cast("double"), F.lag(f"f_{c}").over(w).cast("double")) - 1)
        .alias(f"{c}_pct")
        for c in FEATURE_INPUTS
    ]
    nxt = F.lead("ret").over(w)
    labelled = staged.select(
        "symbol", date_col, *pct,
        F.when(nxt > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("target"),
        nxt.isNull().alias("_unlabeled"))
    out = labelled.dropna(subset=FEATURE_COLS)
    if drop_unlabeled:
        out = out.where(~F.col("_unlabeled"))
    return out.drop("_unlabeled")


def returns_panel(bars: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """``(bar_date, returns)``: each date's returns ``(close - open) / open`` as a map by symbol.

    ``bars`` hold one row per symbol and date.  A symbol without a return that day is absent.
    """
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    return (bars.select("symbol", "bar_date", F.try_divide(F.col("close") - F.col("open"), F.col("open")).alias("ret"))
            .where(F.col("ret").isNotNull())
            .groupBy("bar_date").agg(F.map_from_entries(F.collect_list(F.struct("symbol", "ret"))).alias("returns")))


def replicate(df: DataFrame, doublings: int = 15) -> DataFrame:
    """Every row ``2**d`` times with a ``copy`` number from 0.

    An explode of a literal sequence, so the plan doesn't grow with ``d`` (a chain
    of unions would double it each time).  The rows are dealt over all cores first:
    a small table lies in a few partitions, where few tasks would make all copies.
    """
    copies = F.sequence(F.lit(0).cast("bigint"), F.lit((1 << doublings) - 1).cast("bigint"))
    tasks = COPY_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks).withColumn("copy", F.explode(copies))


def lookback_bounds(as_of: str, years: int = 5):
    """``(start, end)`` of the trailing ``years`` before ``as_of`` as Columns, both as
    dates and as UTC epoch seconds: ``(start_date, end_date, start_epoch, end_epoch)``.
    Calendar years, the day clipped to month end."""
    end = F.lit(str(as_of)).cast("date")
    start = F.add_months(end, -12 * years)

    def epoch(d):
        return (F.unix_date(d).cast("bigint") * 86400)

    return start, end, epoch(start), epoch(end)


def download_plan(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Every gap in the daily bars of each instrument, with the epoch bounds to request for it.

    The trading days of an exchange are the dates on which any of its symbols has a bar with all
    prices; an instrument needs one on each of them from its first trade on.  A gap is a longest run
    of successive trading days without.  Days are numbered per exchange, so a gap is a jump between
    one bar's number and the next, and no grid of all symbols and days is built.
    """
    listed = instruments.select("symbol", "exchange", "first_trade")
    usable = (bars.dropna(subset=["open", "high", "low", "close", "adj_close"]).select("symbol", "bar_date")
              .join(listed.select("symbol", "exchange"), "symbol"))
    # at most one date per day and exchange, so each calendar fits one row
    calendars = usable.groupBy("exchange").agg(F.array_sort(F.collect_set("bar_date")).alias("days"))
    numbered = calendars.select("exchange", F.posexplode("days").alias("day", "bar_date"))
    first = F.coalesce(F.size(F.filter("days", lambda d: d < F.col("first_trade"))), F.lit(0))
    needs = listed.join(calendars, "exchange").select(
        "symbol", "exchange", F.when(F.col("first_trade").isNull(), 0).otherwise(first).alias("first"), F.size("days").alias("n"))
    ends = needs.select("symbol", F.explode(F.array(F.lit(-1), "n")).alias("day"))
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = (usable.join(numbered, ["exchange", "bar_date"]).select("symbol", "day").union(ends).withColumn("next", following)
            .where(F.col("next") - F.col("day") > 1).join(needs, "symbol")
            .select("symbol", "exchange", F.greatest(F.col("day") + 1, "first").alias("start"), (F.col("next") - 1).alias("end"))
            .where(F.col("start") <= F.col("end")))
    day = lambda at: F.element_at("days", F.col(at) + 1)
    return (gaps.join(calendars, "exchange")
            .select("symbol", day("start").alias("start_date"), day("end").alias("end_date"),
                    (F.col("end") - F.col("start") + 1).cast("bigint").alias("n_days"))
            .withColumns({"period1": F.unix_date("start_date").cast("bigint") * 86400,
                          "period2": (F.unix_date("end_date").cast("bigint") + 1) * 86400}))


def returns_after(bars: DataFrame, events: DataFrame, day_col: str = "day", spans: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """``events`` with ``h`` and ``ret``: the return over ``h`` bars from the symbol's last bar before the event's day.

    A bar is the base of the days up to and with the next bar's, so bars and events meet by symbol and
    day in a plain join.  Events without a base, and spans that reach past the last bar, give no row."""
    order = Window.partitionBy("symbol").orderBy("bar_date")
    ahead = F.array(*(F.struct(F.lit(h).alias("h"), (F.lead("close", h).over(order) / F.col("close") - 1).alias("ret"))
                      for h in spans))
    based = (bars.select("symbol", "bar_date", F.lead("bar_date").over(order).alias("_next"), ahead.alias("_ahead"))
             .where(F.col("_next").isNotNull())
             .select("symbol", F.explode(F.sequence(F.date_add("bar_date", 1), F.col("_next"))).alias(day_col), "_ahead"))
    return (events.join(based, ["symbol", day_col]).select(*events.columns, F.inline("_ahead"))
            .where(F.col("ret").isNotNull()))
