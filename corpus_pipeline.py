"""From raw documents to packed training rows, stage by stage.

Each stage takes the documents that the one before has kept.  What it returns is
written as Parquet and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import decontamination, language_id, mixing, packing, simhash
from orrery.session import run_folder
from orrery.sources.tables import read_table

#: Documents whose likeliest language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5
MIX_SEED = 20240229


def _where(docs: DataFrame, kept: Column) -> DataFrame:
    """``docs`` where ``kept`` holds; the whole row travels as one column, so no name can clash."""
    return docs.select(F.struct("*").alias("_row"), kept.alias("_kept")).where("_kept").select("_row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; null, empty and letterless texts are among them."""
    predicted = language_id.predict_language(F.col("text"), language_id.fit_languages(docs))
    return _where(docs, predicted["score"] >= LEAST_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    found = decontamination.benchmark_hits(rows, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found.spans") == 0).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights."""
    _, plan = mixing.mix_sources(docs, seed=MIX_SEED)
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", F.array("source").alias("sources"),
                       mixing.word_count(F.col("text")).alias("size"))
    return (mixing.add_copies(rows, plan, MIX_SEED).where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in rows of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed rows."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
