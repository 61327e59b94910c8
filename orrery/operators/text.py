"""Corpus operators: tokens, vocabularies, sequence examples and batches.

Documents are rows ``(doc_id, text)``.  Everything per document is an array
expression on that row (tokenise, window, slice), so it is narrow; only
vocabularies, counts and lookups shuffle.  Token-to-id lookups go through
:func:`orrery.operators.joins.salted_lookup` because a handful of tokens
(newline, comma, "the") carry a large share of all positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import text as TX
from orrery.functions.columns import hash_key
from orrery.operators.joins import salted_lookup
from orrery.operators.ranking import sorted_index


# ------------------------------------------------------------------- tokens
def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """One row per word token: ``(doc_id, pos, token)``; null texts give none."""
    return (docs.where(F.col("text").isNotNull())
            .select("doc_id", F.posexplode(TX.corpus_tokens("text")).alias("pos", "token"))
            .select("doc_id", F.col("pos").cast("int"), "token"))


def doc_token_arrays(docs: DataFrame) -> DataFrame:
    """``(doc_id, tokens)`` with the word tokens of each non-null document."""
    return docs.where(F.col("text").isNotNull()) \
        .select("doc_id", TX.corpus_tokens("text").alias("tokens"))


def tokenize_prompts(prompts: DataFrame) -> DataFrame:
    """Prompt tokens ``(prompt_id, pos, token)``; null prompts give none."""
    return (prompts.where(F.col("prompt").isNotNull())
            .select("prompt_id", F.posexplode(TX.prompt_tokens("prompt")).alias("pos", "token"))
            .select("prompt_id", F.col("pos").cast("int"), "token"))


# -------------------------------------------------------------- vocabularies
def vocabulary(tokens: DataFrame, token_col: str = "token", extra: list[str] | None = None) -> DataFrame:
    """Distinct tokens with their frequency and a dense id in code-point order.

    Counting is a partial + final aggregate.  Ids come from a range-partitioned
    sort (:func:`sorted_index`): UTF-8 byte order is code-point order, so the
    string sort is the wanted order.  ``extra`` tokens are added with
    frequency 0 when absent.
    """
    counts = tokens.groupBy(F.col(token_col).alias("token")).agg(
        F.count(F.lit(1)).cast("bigint").alias("freq"))
    if extra:
        spark = tokens.sparkSession
        extras = spark.createDataFrame([(t, 0) for t in extra], "token string, freq bigint")
        counts = counts.unionByName(extras).groupBy("token").agg(F.sum("freq").cast("bigint").alias("freq"))
    return sorted_index(counts, ["token"], "token_id").select(
        "token", F.col("token_id").cast("int"), "freq")


def word_vocabulary(docs: DataFrame) -> DataFrame:
    return vocabulary(tokenize_corpus(docs))


def char_vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct characters plus the newline (it pads windows).  Each document is
    reduced to ``(char, count)`` pairs before the shuffle."""
    per_char = (docs.where(F.col("text").isNotNull())
                .select(F.explode(TX.chars("text")).alias("token")))
    return vocabulary(per_char, extra=["\n"])


def corpus_stats(docs: DataFrame) -> DataFrame:
    """Per source: documents, characters, distinct characters, word tokens and
    distinct word tokens.  Distinct counts go through ``(source, value)``
    de-duplication first, so no source is ever held in one task."""
    base = docs.select("source", "text", TX.corpus_tokens("text").alias("tokens"))
    totals = base.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_docs"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.size("tokens"))), F.lit(0))
        .cast("bigint").alias("n_tokens"))
    texts = base.where(F.col("text").isNotNull())
    d_chars = (texts.select("source", F.explode(F.array_distinct(TX.chars("text"))).alias("c"))
               .distinct().groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct_chars")))
    d_tokens = (texts.select("source", F.explode(F.array_distinct("tokens")).alias("t"))
                .distinct().groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct_tokens")))
    return (totals.join(d_chars, "source", "left").join(d_tokens, "source", "left")
            .select("source", "n_docs", "n_chars",
                    F.coalesce("n_distinct_chars", F.lit(0)).cast("bigint").alias("n_distinct_chars"),
                    "n_tokens",
                    F.coalesce("n_distinct_tokens", F.lit(0)).cast("bigint").alias("n_distinct_tokens")))


def non_letter_chars(docs: DataFrame) -> DataFrame:
    """Distinct characters outside the Unicode letter categories, with their
    code points and counts."""
    return (docs.where(F.col("text").isNotNull())
            .select(F.explode(TX.chars("text")).alias("ch"))
            .where(~F.col("ch").rlike(r"^\p{L}$"))
            .groupBy("ch").agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
            .select("ch", F.ascii("ch").cast("int").alias("code_point"), "freq"))


#: Ways to split a text before training, by name.
TOKENIZERS = {"characters": TX.chars, "spaces": TX.space_tokens, "lines": TX.line_tokens, "words": TX.corpus_tokens}


def compare_tokenizers(docs: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per tokeniser: tokens, different ones and one-off ones of the corpus, and the share of the prompts'
    tokens that the corpus lacks (null without prompt tokens).

    Each text is read once for all tokenisers, and tokens are counted before they are shuffled."""
    def tokens(texts: DataFrame, col: str, known: int) -> DataFrame:
        split = F.array(*(F.struct(F.lit(name).alias("method"), tokenize(col).alias("tokens"))
                          for name, tokenize in TOKENIZERS.items()))
        return (texts.where(F.col(col).isNotNull()).select(F.inline(split))
                .select("method", F.explode("tokens").alias("token"), F.lit(known).alias("known")))

    counts = (tokens(docs, "text", 1).unionByName(tokens(prompts, "prompt", 0)).groupBy("method", "token")
              .agg(F.sum("known").alias("n"), F.sum(1 - F.col("known")).alias("asked")))
    found = counts.groupBy("method").agg(
        F.sum("n").alias("n_tokens"), F.count_if(F.col("n") > 0).alias("n_distinct"),
        F.count_if(F.col("n") == 1).alias("n_once"),
        F.try_divide(F.sum(F.when(F.col("n") == 0, F.col("asked")).otherwise(0)), F.sum("asked")).alias("unknown_share"))
    methods = docs.sparkSession.createDataFrame([(name,) for name in TOKENIZERS], "method string")
    return (methods.join(found, "method", "left")
            .select("method", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_tokens", "n_distinct", "n_once")),
                    "unknown_share"))


# --------------------------------------------------------------- id lookups
def encode_positions(units: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    """Attach ``token_id`` to rows ``(*keys, pos, token)`` by a salted join; unknown tokens get null."""
    return salted_lookup(units, vocab.select("token", "token_id"), "token", keys + ["pos"], how="left")


def _ids_per_doc(token_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each document in position order, by a
    salted join of one row per token position (for vocabularies too large to
    broadcast)."""
    coded = encode_positions(token_rows, vocab, ["doc_id"])
    return coded.groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token_id"))),
                    lambda s: s["token_id"]).alias("ids"))


# Vocabularies up to this many entries are broadcast as one map; larger ones
# are joined position by position.  A map lookup scans its keys, so the map
# only pays off for small vocabularies such as the characters of a corpus.
MAX_BROADCAST_VOCAB = 1024


def ids_of_arrays(arrays: DataFrame, vocab: DataFrame, tokens_col: str = "tokens",
                  max_broadcast: int = MAX_BROADCAST_VOCAB) -> DataFrame:
    """``(doc_id, ids)`` for rows ``(doc_id, <tokens_col> array<string>)``.

    When the vocabulary's counted size is at most ``max_broadcast``, it is
    gathered into one map row, broadcast, and looked up inside each document's
    array: no token ever becomes a row and nothing is shuffled.  Beyond that
    size, tokens are exploded and joined with a salted join."""
    size = vocab.count()
    if size <= max_broadcast:
        lookup = vocab.agg(F.map_from_entries(F.collect_list(F.struct("token", "token_id"))).alias("_ids")) \
            .withColumn("_all", F.lit(0))
        return (arrays.withColumn("_all", F.lit(0)).join(F.broadcast(lookup), "_all")
                .select("doc_id", F.transform(tokens_col, lambda t: F.col("_ids")[t]).alias("ids")))
    rows = arrays.select("doc_id", F.posexplode(tokens_col).alias("pos", "token"))
    return _ids_per_doc(rows, vocab)


def sequence_examples(doc_ids: DataFrame, length: int) -> DataFrame:
    """Windows ``(doc_id, pos, context, target)`` over id arrays: context is
    ``length`` ids starting at ``pos`` and target the id after them.  Windows
    start at ``pos`` = 0 .. N - length - 1 and never cross documents."""
    n = F.size("ids")
    starts = F.when(n > length, F.sequence(F.lit(0), n - length - 1)).otherwise(F.array().cast("array<int>"))
    return (doc_ids.select("doc_id", "ids", F.explode(starts).alias("pos"))
            .select("doc_id", F.col("pos").cast("int"),
                    F.slice("ids", F.col("pos") + 1, F.lit(length)).alias("context"),
                    F.element_at("ids", F.col("pos") + length + 1).alias("target")))


def word_sequence_examples(docs: DataFrame, length: int = 10, vocab: DataFrame | None = None) -> DataFrame:
    vocab = vocab if vocab is not None else word_vocabulary(docs)
    return sequence_examples(ids_of_arrays(doc_token_arrays(docs), vocab), length)


def char_sequence_examples(docs: DataFrame, length: int = 100, vocab: DataFrame | None = None) -> DataFrame:
    """Character windows: each document gets one leading newline, so ``N``
    characters give ``N - length + 1`` examples."""
    vocab = vocab if vocab is not None else char_vocabulary(docs)
    arrays = (docs.where(F.col("text").isNotNull())
              .select("doc_id", TX.chars(F.concat(F.lit("\n"), F.col("text"))).alias("tokens")))
    return sequence_examples(ids_of_arrays(arrays, vocab), length)


def shuffle_batches(examples: DataFrame, seed: int = 0, epochs: int = 2, batch_size: int = 480) -> DataFrame:
    """Each epoch puts every example at a distinct position in an order drawn
    from ``(seed, epoch)``; ``batch = position div batch_size``.  Positions come
    from one range-partitioned sort, so no epoch is sorted in one task."""
    keyed = (examples.select("doc_id", "pos")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
             .withColumn("_h", hash_key(F.concat_ws(":", F.lit(str(seed)), F.col("epoch").cast("string")),
                                        F.concat_ws(":", F.col("doc_id").cast("string"),
                                                    F.col("pos").cast("string")))))
    placed = sorted_index(keyed, ["_h", "doc_id", "pos"], "position", ["epoch"])
    return placed.select("doc_id", "pos", F.col("epoch").cast("int"),
                         F.floor(F.col("position") / batch_size).cast("bigint").alias("batch"),
                         F.pmod(F.col("position"), F.lit(batch_size)).cast("int").alias("slot"))


def decode_examples(doc_ids: DataFrame, vocab: DataFrame, length: int) -> DataFrame:
    """Readable text of every window of ``length`` ids and the id after it.

    Each document's ids are turned back into tokens once, and the windows are
    cut from those tokens."""
    ids = doc_ids.select("doc_id", F.posexplode("ids").alias("pos", "token_id"))
    back = salted_lookup(ids, vocab.select("token", "token_id"), "token_id", ["doc_id", "pos"], how="left")
    tokens = back.groupBy("doc_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                                                    lambda s: s["token"]).alias("ids"))
    return sequence_examples(tokens, length).select(
        "doc_id", "pos", TX.detokenize(F.concat("context", F.array("target"))).alias("text"))


# ------------------------------------------------------------------ prompts
def prompt_contexts(prompts: DataFrame, word_length: int = 10, char_length: int = 100) -> DataFrame:
    """Fixed-length contexts: word prompts by prompt tokens (L = 10), char
    prompts by characters (L = 100), cut to the last L or newline-padded."""
    p = prompts.where(F.col("prompt").isNotNull())
    is_word = F.col("unit") == "word"
    units = F.when(is_word, TX.prompt_tokens("prompt")).otherwise(TX.chars("prompt"))
    context = F.when(is_word, TX.pad_context(units, word_length)).otherwise(TX.pad_context(units, char_length))
    return p.select("prompt_id", "unit", context.alias("context"))


def _piece(length: Column, i: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a text cut into ``pieces`` nearly equal parts."""
    start, end = F.floor(length * i / pieces), F.floor(length * (i + 1) / pieces)
    return start.cast("int"), (end - start).cast("int")


def _close_pairs(words: DataFrame, tokens: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(word, token)``, among them all within ``distance`` edits.

    A token is cut into ``distance + 1`` pieces.  Each edit spoils one piece at most, so one
    stands unchanged in the word, moved by no more than ``distance`` characters.
    """
    pieces, i, shift = distance + 1, F.col("piece"), F.col("shift")
    start, size = _piece(F.col("tlen"), i, pieces)
    cut = tokens.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(distance))))
    token_keys = cut.select("token", "tlen", "piece", F.substring("token", start + 1, size).alias("part"))
    looked_up = (words.withColumn("tlen", F.explode(F.sequence(F.greatest(F.col("wlen") - distance, F.lit(0)),
                                                               F.col("wlen") + distance)))
                 .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(distance))))
                 .withColumn("shift", F.explode(F.sequence(F.lit(-distance), F.lit(distance))))
                 .where((start + shift >= 0) & (start + shift + size <= F.col("wlen"))))
    word_keys = looked_up.select("word", "tlen", "piece", F.substring("word", start + shift + 1, size).alias("part"))
    return word_keys.distinct().join(token_keys, ["tlen", "piece", "part"]).select("word", "token").distinct()


def nearest_words(words: DataFrame, vocab: DataFrame, word_col: str = "word",
                  distances: tuple[int, ...] = (1, 2, 4), blocks: int = 64) -> DataFrame:
    """For each distinct word, the vocabulary token at least edit distance,
    ties to the smallest token; a newline with null distance for an empty
    vocabulary.  The answer is exact.

    For each of ``distances`` in turn, a word is compared with the tokens that share a
    piece with it (:func:`_close_pairs`); a best distance within that limit is final.
    The few words still open, which no token resembles, are compared with every token,
    the vocabulary being dealt into ``blocks``.
    """
    toks = vocab.select("token", F.length("token").alias("tlen")).checkpoint()
    pending = words.select(F.col(word_col).alias("word")).distinct().withColumn("wlen", F.length("word")).checkpoint()
    nearest = F.min(F.when(F.col("token").isNotNull(), F.struct(F.levenshtein("word", "token").alias("d"), "token")))
    found = []
    for distance in distances:
        if pending.isEmpty():
            break
        best = _close_pairs(pending, toks, distance).groupBy("word").agg(nearest.alias("b"))
        found.append(best.where(F.col("b.d") <= distance).checkpoint())
        pending = pending.join(found[-1], "word", "left_anti").checkpoint()
    dealt = toks.select("token", F.pmod(F.xxhash64("token"), F.lit(blocks)).cast("int").alias("block"))
    rest = (pending.select("word", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .join(dealt, "block", "left").groupBy("word").agg(nearest.alias("b")))
    for part in found:
        rest = rest.unionByName(part)
    return rest.select("word", F.coalesce(F.col("b.token"), F.lit("\n")).alias("nearest"),
                       F.col("b.d").cast("int").alias("distance"))
