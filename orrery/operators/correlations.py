"""Correlation of every two return series, block by block.

Each symbol's returns form one row.  Symbols are dealt into blocks, and every
two blocks meet in one ``cogroup`` task of bounded size, where matrix products
over slices of the calendar give the sums of all their pairs at once: the
returns of a pair on a date never become a row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir

PAIR_SCHEMA = "symbol_a string, symbol_b string, n_days bigint, correlation double"
DATES_AT_ONCE = 1024
#: A variance below this share of the mean square has lost digits, so its pair is computed from the returns themselves.
LEAST_SHARE = 1e-3


class _Block:
    """The return series of one block, in the order of its symbols."""

    def __init__(self, rows: pa.Table):
        self.names = np.array(rows["symbol"].to_pylist(), dtype=object)
        days, returns = rows["days"].combine_chunks(), rows["returns"].combine_chunks()
        lengths = days.value_lengths().to_numpy()
        self.ends = np.cumsum(lengths)[:-1]
        self.days, self.returns = days.flatten().to_numpy(), returns.flatten().to_numpy()
        # sums keep more digits around the middle than around zero
        middle = np.array([np.median(own) for own in np.split(self.returns, self.ends)])
        series = np.repeat(np.arange(len(lengths)), lengths)
        with np.errstate(invalid="ignore"):
            shifted = self.returns - middle[series]
        finite = np.isfinite(shifted)
        self.odd = np.bincount(series[~finite], minlength=len(lengths)) > 0
        order = np.argsort(self.days, kind="stable")
        self.by_day = self.days[order], series[order], np.where(finite, shifted, 0.0)[order]

    def on(self, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Returns on successive ``dates``, 0 where there is none, and where there is one."""
        days, series, returns = self.by_day
        at = slice(*np.searchsorted(days, [dates[0], dates[-1] + 1]))
        values, present = np.zeros((2, len(self.names), len(dates)))
        cells = series[at], np.searchsorted(dates, days[at])
        values[cells], present[cells] = returns[at], 1.0
        return values, present


def _correlation(days_a, a, days_b, b) -> float | None:
    """Pearson's coefficient over the common days; None if one side never changes."""
    _, at_a, at_b = np.intersect1d(days_a, days_b, assume_unique=True, return_indices=True)
    a, b = a[at_a], b[at_b]
    if (a == a[0]).all() or (b == b[0]).all():
        return None
    with np.errstate(invalid="ignore"):
        a, b = a - a.mean(), b - b.mean()
        spread = math.sqrt((a * a).sum()) * math.sqrt((b * b).sum())
        return float((a * b).sum() / spread) if spread else None


def _correlate_blocks(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
    """Cogroup function: a row for every two symbols of two blocks, or of one block with itself."""
    if not left.num_rows or not right.num_rows:
        return pa.table({"symbol_a": pa.array([], pa.string()), "symbol_b": pa.array([], pa.string()),
                         "n_days": pa.array([], pa.int64()), "correlation": pa.array([], pa.float64())})
    a, b = _Block(left), _Block(right)
    n, sum_a, sum_b, squares_a, squares_b, products = np.zeros((6, len(a.names), len(b.names)))
    dates = np.union1d(a.days, b.days)
    for start in range(0, len(dates), DATES_AT_ONCE):
        (x, has_x), (y, has_y) = (block.on(dates[start:start + DATES_AT_ONCE]) for block in (a, b))
        n += has_x @ has_y.T
        sum_a += x @ has_y.T
        sum_b += has_x @ y.T
        squares_a += (x * x) @ has_y.T
        squares_b += has_x @ (y * y).T
        products += x @ y.T

    names, rank = np.unique(np.concatenate([a.names, b.names]), return_inverse=True)
    rank_a, rank_b = rank[:len(a.names)], rank[len(a.names):]
    i, j = np.nonzero((n > 0) & ((key[0].as_py() != key[1].as_py()) | (rank_a[:, None] < rank_b)))
    n, sum_a, sum_b, squares_a, squares_b, products = (
        sums[i, j] for sums in (n, sum_a, sum_b, squares_a, squares_b, products))
    spread_a, spread_b = squares_a - sum_a * sum_a / n, squares_b - sum_b * sum_b / n
    odd = a.odd[i] | b.odd[j]
    undefined = (n == 1) | (~odd & ((squares_a == 0) | (squares_b == 0)))
    unsure = ~undefined & (odd | (spread_a < LEAST_SHARE * squares_a) | (spread_b < LEAST_SHARE * squares_b))
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (products - sum_a * sum_b / n) / (np.sqrt(spread_a) * np.sqrt(spread_b))
    if unsure.any():
        days_a, returns_a = np.split(a.days, a.ends), np.split(a.returns, a.ends)
        days_b, returns_b = np.split(b.days, b.ends), np.split(b.returns, b.ends)
        for pair in np.flatnonzero(unsure):
            one, other = i[pair], j[pair]
            exact = _correlation(days_a[one], returns_a[one], days_b[other], returns_b[other])
            undefined[pair] = exact is None
            found[pair] = exact or 0.0
    listed = pa.array(names, pa.string())
    return pa.table({"symbol_a": listed.take(pa.array(np.minimum(rank_a[i], rank_b[j]))),
                     "symbol_b": listed.take(pa.array(np.maximum(rank_a[i], rank_b[j]))),
                     "n_days": pa.array(n.astype(np.int64)), "correlation": pa.array(found, mask=undefined)})


def return_correlations(panel: DataFrame, block_symbols: int = 500) -> DataFrame:
    """Pearson's coefficient of the returns of each two symbols over the dates that both have.

    ``panel`` has one row per date, so a symbol's series is no longer than the calendar.  A block holds
    about ``block_symbols`` symbols.  Null for a single date and where one side never changes.
    """
    checkpoint_dir(panel.sparkSession)
    # a missing date counts as a date of its own
    day = F.coalesce(F.unix_date("bar_date").cast("long"), F.lit(-(1 << 40)))
    series = (panel.select(day.alias("day"), F.explode("returns").alias("symbol", "ret"))
              .groupBy("symbol").agg(F.collect_list(F.struct("day", "ret")).alias("history"))
              .select("symbol", F.col("history.day").alias("days"), F.col("history.ret").alias("returns")).checkpoint())
    blocks = max(1, math.ceil(series.count() / block_symbols))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    first = dealt.select("*", F.col("block").alias("a"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("b"))
    second = dealt.select("*", F.explode(F.sequence(F.lit(0), "block")).alias("a"), F.col("block").alias("b"))
    return (first.drop("block").groupBy("a", "b").cogroup(second.drop("block").groupBy("a", "b"))
            .applyInArrow(_correlate_blocks, PAIR_SCHEMA))
