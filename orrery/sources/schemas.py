"""Declared schemas of the landed tables, so no job depends on inference."""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("quote_type", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("exchange_tz", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price_hint", T.IntegerType()),
    T.StructField("first_trade", T.DateType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("symbols", T.StringType()),
])

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TRADE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("period1", T.LongType()),
    T.StructField("period2", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

OPTION_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("expiration", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

QUOTE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CORPUS_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

PROMPTS = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("unit", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("steps", T.IntegerType()),
])

DIGIT_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

MODEL_OUTCOMES = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("test_set", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

SAMPLER_DRAWS = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("warmup", T.BooleanType()),
    T.StructField("param", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "instruments": INSTRUMENTS,
    "watchlists": WATCHLISTS,
    "daily_bars": DAILY_BARS,
    "trade_ticks": TRADE_TICKS,
    "price_payloads": PRICE_PAYLOADS,
    "option_payloads": OPTION_PAYLOADS,
    "quote_pages": QUOTE_PAGES,
    "corpus_docs": CORPUS_DOCS,
    "prompts": PROMPTS,
    "digit_vectors": DIGIT_VECTORS,
    "model_outcomes": MODEL_OUTCOMES,
    "sampler_draws": SAMPLER_DRAWS,
}
