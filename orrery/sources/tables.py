"""Readers for the landed Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orrery.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    The schema is declared, never inferred, so a file with an unexpected type
    fails loudly and the scan reads only the columns a plan asks for.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
