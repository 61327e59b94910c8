"""Late, replayed and odd rows, exact positions and the word search; all input is made up for the test."""

import datetime as dt
import glob
import json
import os
import random

import pytest
from orrery.operators.ranking import sorted_index
from orrery.operators.text import nearest_words
from orrery.sources.schemas import PRICE_PAYLOADS

NOON = dt.datetime(2024, 1, 1, 12)
DAY = dt.timedelta(days=1)


def chart(zone, stamps, closes, dividends=()):
    """A chart payload's body with equal prices in each bar."""
    quote = {name: closes for name in ("open", "high", "low", "close")} | {"volume": [10 for _ in closes]}
    return json.dumps({"chart": {"error": None, "result": [{
        "meta": {"symbol": "S", "exchangeTimezoneName": zone, "priceHint": 2}, "timestamp": stamps,
        "indicators": {"quote": [quote], "adjclose": [{"adjclose": closes}]},
        "events": {"dividends": {str(t): {"amount": amount, "date": t} for t, amount in dividends}}}]}})


def payloads(spark, *rows):
    """Payloads (symbol, interval, body), numbered from 1 and requested in that order."""
    return spark.createDataFrame([(i, symbol, "chart", interval, None, None, None, NOON + i * DAY, 200, body)
                                  for i, (symbol, interval, body) in enumerate(rows, 1)], PRICE_PAYLOADS)


def replay_last_batch(out):
    """Forget that the last batch was finished, as if the job had been stopped just before."""
    for kind in ("", "."):
        done = glob.glob(os.path.join(out, "_checkpoint", "commits", f"{kind}[0-9]*"))
        last = max(done, key=lambda path: int(os.path.basename(path).strip(".crc"))) if done else None
        if last:
            os.remove(last)


def test_positions_within_groups(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, 1, 2, 3]), i) for i in range(500)]
    placed = sorted_index(spark.createDataFrame(rows, "g string, v int, id int").repartition(7), ["v", "id"], "at", ["g"])
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    got = {r.id: r["at"] for r in placed.collect()}
    for group in ("a", "b", None):
        ids = [i for _, i in sorted((v or 0, i) for g, v, i in rows if g == group)]
        assert [got[i] for i in ids] == list(range(len(ids)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_words_against_brute_force(spark):
    draw = random.Random(2)
    tokens = sorted({"".join(draw.choices("abcé", k=draw.randint(1, 9))) for _ in range(150)})
    words = sorted({"".join(draw.choices("abcdé", k=draw.randint(1, 14))) for _ in range(60)} | {"", "zzzzzzzzzzzz"})
    long = "".join(draw.choices("abcdefgh", k=5000))
    near_long = "zz" + long[:2000] + "z" + long[2001:4000] + long[4002:]
    found = nearest_words(spark.createDataFrame([(w,) for w in [*words, near_long]], "word string"),
                          spark.createDataFrame([(t,) for t in [*tokens, long]], "token string"))
    got = {r.word: (r.distance, r.nearest) for r in found.collect()}
    assert got.pop(near_long) == (5, long)
    assert got == {w: min((edits(w, t), t) for t in tokens) for w in words}
