"""Correlations of return series; all returns are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from orrery.operators.correlations import return_correlations


def test_every_pair_of_several_blocks(spark):
    draw = np.random.default_rng(1)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(60)]
    series = {f"S{s}": {d: float(draw.normal(scale=0.01)) for d in range(60) if draw.random() < 0.7} for s in range(12)}
    series["far"] = {d: 1e6 if d == 50 else 0.3 + 1e-9 * (d % 7) for d in range(60)}  # one wild day hides small moves
    series["still"] = dict.fromkeys(range(0, 60, 2), 0.1)
    series["stops"] = {d: 0.1 if d % 2 == 0 else 0.7 for d in range(60)}  # constant on the days of "still"
    series["once"] = {3: 0.5}
    panel = spark.createDataFrame([(day, {s: own[d] for s, own in series.items() if d in own})
                                   for d, day in enumerate(days)], "bar_date date, returns map<string, double>")
    got = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation)
           for r in return_correlations(panel, block_symbols=4).collect()}

    names, want = sorted(series), {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = sorted(series[a].keys() & series[b].keys())
            if common:
                x, y = ([series[s][d] for d in common] for s in (a, b))
                moves = len(set(x)) > 1 and len(set(y)) > 1
                want[a, b] = len(common), float(np.corrcoef(x, y)[0, 1]) if moves else None
    assert got.keys() == want.keys()
    for pair, (n_days, correlation) in want.items():
        assert got[pair] == (n_days, correlation if correlation is None else pytest.approx(correlation, abs=1e-9))
