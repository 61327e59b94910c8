"""Readers for corpus files landed as plain UTF-8 text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row per file with its whole text, newlines intact: ``(path, text)``.
    Each file is read by one task, so a corpus should be landed as many files
    rather than one very large one."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("text")))
