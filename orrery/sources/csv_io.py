"""Per-symbol file layouts: headed CSV folders and the partitioned bar table.

Writers hash-partition by symbol and sort within partitions by date, so each
symbol's folder is written by one task in date order without a global sort.
Readers take a declared schema; the symbol comes back from the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the daily-bar CSV layout, in file order.
PRICE_CSV_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

PRICE_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adj Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("symbol", T.StringType()),
])

FEATURE_CSV_SCHEMA = T.StructType([
    T.StructField("bar_date", T.DateType()),
    *[T.StructField(f"{c}_pct", T.DoubleType()) for c in ("open", "close", "high", "low", "volume")],
    T.StructField("target", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
])

BAR_TABLE_SCHEMA = T.StructType([
    T.StructField("bar_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "adj_close")],
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
])


def write_symbol_csv(df: DataFrame, path: str, date_col: str = "bar_date") -> None:
    """Headed CSV, one ``symbol=<value>`` folder per symbol, rows in date order,
    no index column; null is an empty field.  A rerun overwrites."""
    (df.repartition("symbol").sortWithinPartitions("symbol", date_col)
     .write.mode("overwrite").partitionBy("symbol")
     .option("header", True).csv(path))


def read_symbol_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a per-symbol CSV folder back with a declared schema (the schema's
    ``symbol`` field types the folder-name column)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_price_csv(bars: DataFrame, path: str) -> None:
    """Daily bars in the download layout: Date, Open, High, Low, Close,
    Adj Close, Volume."""
    renamed = bars.select(
        "symbol",
        F.col("bar_date").alias("Date"), F.col("open").alias("Open"), F.col("high").alias("High"),
        F.col("low").alias("Low"), F.col("close").alias("Close"),
        F.col("adj_close").alias("Adj Close"), F.col("volume").alias("Volume"))
    write_symbol_csv(renamed, path, date_col="Date")


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_symbol_csv(spark, path, PRICE_CSV_SCHEMA)


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Clean bars as Parquet partitioned by symbol.  Overwrite mode makes a
    rerun on the same input write the same table instead of appending."""
    (bars.repartition("symbol").sortWithinPartitions("symbol", "bar_date")
     .write.mode("overwrite").partitionBy("symbol").parquet(path))


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(BAR_TABLE_SCHEMA).parquet(path)
            .select("symbol", "bar_date", "open", "high", "low", "close", "adj_close",
                    "volume", "loaded_at"))
