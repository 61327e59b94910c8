"""Inputs that must neither end a job nor change its other rows; all of them are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orrery.functions.stats import beta_cdf
from orrery.operators.text import ids_of_arrays
from orrery.plans.market import merge_bar_reloads


def one_column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").select("i", expression(F.col("v")).alias("r"))
    return [row.r for row in rows.orderBy("i").collect()]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_unknown_tokens_keep_their_place(spark, max_broadcast):
    docs = spark.createDataFrame([(1, ["a", "?", "b"])], "doc_id int, tokens array<string>")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "token string, token_id int")
    assert ids_of_arrays(docs, vocab, max_broadcast=max_broadcast).first().ids == [0, None, 1]


def test_landing_date_that_grows_is_merged_again(spark, tmp_path):
    def landed(*hours):
        return spark.createDataFrame(
            [("S", dt.date(2023, 1, 2), float(h), 1.0, 1.0, 1.0, 1.0, 5, "f", dt.datetime(2023, 1, 3, h)) for h in hours],
            "symbol string, bar_date date, open double, high double, low double, close double, adj_close double, "
            "volume long, source_file string, loaded_at timestamp")
    assert merge_bar_reloads(landed(1), str(tmp_path)).first().open == 1.0
    assert merge_bar_reloads(landed(1, 7), str(tmp_path)).first().open == 7.0


def test_beta_distribution_function():
    assert beta_cdf(0.3, 1, 1) == pytest.approx(0.3, rel=1e-13)
    assert beta_cdf(0.5, 700, 700) == pytest.approx(0.5, rel=1e-10)
    assert beta_cdf(0.9, 2, 3) == pytest.approx(0.9963, rel=1e-12)


CHART = {"meta": {"exchangeTimezoneName": "UTC", "priceHint": 2}, "timestamp": [1700000000, 1700000000000000, 1700000060], "indicators": {
    "quote": [{"open": [1, 1, "x"], "high": [1, 1, 1], "low": [1, 1, 1], "close": [1, 1, 1], "volume": [1e30, 5, 7]}]},
    "events": {"dividends": {"a": {"amount": 2, "date": 1700000000}, "b": {"amount": 3, "date": 17000000000000000}}}}


def price_payloads(spark, *bodies):
    return spark.createDataFrame(
        [(i, "S", "chart", "1m", dt.datetime(2024, 1, 1), b if b is None or isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)],
        "payload_id long, symbol string, kind string, bar_interval string, requested_at timestamp, body string")
