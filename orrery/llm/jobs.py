"""The operators of this package applied to whole tables; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import (collocations, decontamination, html_text, language_id, mixing, packing, perplexity, quality_rules,
                        simhash, url_filter, vector_graph, warc)
from orrery.llm.url_filter import Rule
from orrery.session import run_folder
from orrery.sources.tables import read_table

MIX_SEED = 20240229
SITE_RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def packed_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids, ready for training."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix that gives sources weights 5, 2 and 1 in turn."""
    sized, plan = mixing.mix_sources(read_table(spark, data_dir, "documents"), seed=MIX_SEED)
    return mixing.add_copies(sized, plan, MIX_SEED).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words lie in them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = decontamination.hit_words("found")
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the frame of its site."""
    return (html_text.extract_main_text(read_table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def perplexity_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good and not toxic, and whether it stays."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 and not toxic <=> 1")
    return perplexity.judge_perplexity(read_table(spark, data_dir, "documents"), trusted)


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", url_filter.judge_url(F.col("url"), SITE_RULES).alias("judged")).select("page_id", "judged.*")


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, and list what the archives hold."""
    folder = run_folder(spark, "web-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    history = warc.capture_history(spark, folder)
    return history.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled texts outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_id.predict_language(F.col("text"), model).alias("predicted"))
            .select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score"))


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it stays."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.train_labeller(docs, read_table(spark, data_dir, "labels"))
    failed = quality_rules.base_failed("judged")
    return (docs.select("doc_id", quality_rules.judge_text(F.col("text"), model).alias("judged"))
            .select("doc_id", "judged.*", failed.alias("base_failed"),
                    (~failed & (F.col("judged.content_share") >= quality_rules.LEAST_CONTENT)).alias("kept")))


def vector_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_graph.nearest_by_graph(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def phrase_collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
