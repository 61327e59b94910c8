"""Jobs over the play-script corpus and the user prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import text as TX
from orrery.models import ngram as NG
from orrery.operators import text as T
from orrery.sources.tables import read_table


def _docs(spark, data_dir):
    return read_table(spark, data_dir, "corpus_docs").select("doc_id", "source", "text")


def corpus_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters and word tokens per corpus source, with distinct counts."""
    return T.corpus_stats(_docs(spark, data_dir))


def char_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the corpus (plus newline) with dense ids in code-point order."""
    return T.char_vocabulary(_docs(spark, data_dir))


def word_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of the corpus with dense ids in code-point order."""
    return T.word_vocabulary(_docs(spark, data_dir))


def non_letter_chars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the corpus that are not letters, with code points and counts."""
    return T.non_letter_chars(_docs(spark, data_dir))


def tokenize_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word tokens with their positions."""
    return T.tokenize_corpus(_docs(spark, data_dir))


def char_sequence_examples_job(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Windows of character ids and the id of the next character."""
    return T.char_sequence_examples(_docs(spark, data_dir), length)


def word_sequence_examples_job(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Windows of word-token ids and the id of the next token."""
    return T.word_sequence_examples(_docs(spark, data_dir), length)


def shuffle_batches_job(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 2,
                        batch_size: int = 480) -> DataFrame:
    """Word examples placed in shuffled mini-batches for each epoch, from a seed."""
    examples = T.word_sequence_examples(_docs(spark, data_dir))
    return T.shuffle_batches(examples, seed, epochs, batch_size)


def decode_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word examples mapped back from ids to readable text."""
    docs = _docs(spark, data_dir)
    vocab = T.word_vocabulary(docs).cache()
    return T.decode_examples(T.ids_of_arrays(T.doc_token_arrays(docs), vocab), vocab, 10)


def tokenize_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prompt's word tokens, the way generation reads them."""
    return T.tokenize_prompts(read_table(spark, data_dir, "prompts"))


def pad_prompt_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prompt cut or newline-padded to a fixed-length context."""
    return T.prompt_contexts(read_table(spark, data_dir, "prompts"))


def _word_prompts(spark, data_dir):
    return read_table(spark, data_dir, "prompts").where(F.col("unit") == "word")


def nearest_vocab_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prompt tokens missing from the corpus vocabulary, each with its
    nearest vocabulary token.  Known words are removed by an anti join first,
    so the fuzzy search only sees the unknown ones."""
    vocab = T.word_vocabulary(_docs(spark, data_dir)).select("token").cache()
    words = T.tokenize_prompts(_word_prompts(spark, data_dir)).select(F.col("token").alias("word")).distinct()
    unknown = words.join(vocab.withColumnRenamed("token", "word"), "word", "left_anti")
    return T.nearest_words(unknown, vocab).select("word", "nearest", "distance")


def repair_prompts_job(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Word prompts as fixed-length contexts with every unknown element replaced
    by its nearest vocabulary token."""
    vocab = T.word_vocabulary(_docs(spark, data_dir)).select("token").cache()
    ctx = _word_prompts(spark, data_dir).where(F.col("prompt").isNotNull()).select(
        "prompt_id", TX.pad_context(TX.prompt_tokens("prompt"), length).alias("context"))
    return repair_contexts(ctx, vocab)


def nearest_tokens(words: DataFrame, vocab: DataFrame) -> DataFrame:
    """``word`` and ``nearest``, the closest token, for each different ``word`` that is not a vocabulary token."""
    unknown = words.select("word").distinct().join(vocab.withColumnRenamed("token", "word"), "word", "left_anti")
    return T.nearest_words(unknown, vocab).select("word", "nearest")


def repair_contexts(ctx: DataFrame, vocab: DataFrame) -> DataFrame:
    """Replace every context element that is not a vocabulary token by its
    nearest token; ``n_replaced`` counts the replacements."""
    elems = ctx.select("prompt_id", F.posexplode("context").alias("i", "word"))
    fixed = elems.join(nearest_tokens(elems, vocab), "word", "left")
    return fixed.groupBy("prompt_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", F.coalesce("nearest", "word").alias("w")))),
                    lambda s: s["w"]).alias("context"),
        F.count_if(F.col("nearest").isNotNull()).cast("int").alias("n_replaced"))


def ngram_model_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Next-token counts and probabilities for every context of order 0 .. n-1."""
    return NG.ngram_model(T.doc_token_arrays(_docs(spark, data_dir)), n)


def ngram_cross_entropy_job(spark: SparkSession, data_dir: str, length: int = 10, n: int = 3) -> DataFrame:
    """Add-one smoothed back-off loss of the n-gram model on the corpus's own
    word examples (every position with at least ``length`` tokens before it)."""
    arrays = T.doc_token_arrays(_docs(spark, data_dir)).cache()
    counts = NG.ngram_counts(arrays, n).cache()
    vocab_size = counts.where(F.col("k") == 0).count()
    size = F.size("tokens")
    starts = F.when(size > length, F.sequence(F.lit(length), size - 1)).otherwise(F.array().cast("array<int>"))
    examples = arrays.select(F.explode(F.transform(starts, lambda i: F.struct(
        F.slice("tokens", i - n + 2, F.lit(n - 1)).alias("ctx"),
        F.element_at("tokens", i + 1).alias("target")))).alias("e")).select("e.ctx", "e.target")
    return NG.backoff_cross_entropy(examples, counts, F.lit(float(vocab_size)), n)


def generate_text_job(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 3) -> DataFrame:
    """Continue every prompt by sampling from the n-gram model: word prompts from
    the word model, character prompts from a character model.  Each step takes its
    context from the whole text so far: the last 10 words with unknown ones
    replaced (as in repair_prompts), or the last 100 characters.  Steps
    default to 20 words or 150 characters.  ``text`` is the prompt as typed,
    followed by the continuation, with the spacing around marks undone for words."""
    docs = _docs(spark, data_dir)
    prompts = read_table(spark, data_dir, "prompts").where(F.col("prompt").isNotNull()).cache()
    vocab = T.word_vocabulary(docs).select("token").cache()
    word_model = NG.ngram_model(T.doc_token_arrays(docs), n)
    char_arrays = docs.where(F.col("text").isNotNull()).select(TX.chars("text").alias("tokens"))
    char_model = NG.ngram_model(char_arrays, n)

    is_word = F.col("unit") == "word"
    words = prompts.where(is_word).select("prompt_id", F.explode(TX.prompt_tokens("prompt")).alias("word"))
    fixes = words.join(nearest_tokens(words, vocab), "word").groupBy("prompt_id").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "nearest"))).alias("fixes"))
    none = F.array().cast("array<string>")
    state = prompts.join(fixes, "prompt_id", "left").select(
        "prompt_id", "prompt", "fixes", F.when(is_word, "word").otherwise("char").alias("unit"),
        F.coalesce("steps", F.when(is_word, 20).otherwise(150)).alias("steps"), none.alias("ctx"), none.alias("gen"))
    said = TX.pad_context(TX.prompt_tokens(F.array_join(F.concat(F.array("prompt"), "gen"), " ")), 10)
    context = F.when(is_word, F.transform(said, lambda word: F.coalesce(F.try_element_at("fixes", word), word))).otherwise(
        TX.pad_context(F.concat(TX.chars("prompt"), "gen"), 100))
    model = word_model.withColumn("unit", F.lit("word")).unionByName(char_model.withColumn("unit", F.lit("char")))
    out = NG.sample_steps(state, model, "steps", seed, n, by=["unit"], context=context)
    word_text = TX.detokenize(F.concat(F.array("prompt"), F.col("gen")))
    char_text = F.concat(F.col("prompt"), F.array_join("gen", ""))
    return out.select("prompt_id", F.col("gen").alias("tokens"),
                      F.when(F.col("unit") == "word", word_text).otherwise(char_text).alias("text"))


def compare_tokenizers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four ways to split text, compared by vocabulary and by how much of the prompts it lacks."""
    return T.compare_tokenizers(read_table(spark, data_dir, "corpus_docs"), read_table(spark, data_dir, "prompts"))
