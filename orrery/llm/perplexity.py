"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character of a text from the characters before it, across
the ends of words, so that order and repetition of words count.  Spark counts the n-grams of all trusted texts and joins
each order with the next lower one to get the interpolated probabilities.
Documents are then scored where they are, against the shards of that table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "\x02", "\x03"
#: Entries of the model that a task holds at once; a larger model is cut into shards.
SHARD_ROWS = 2_000_000
#: Grams whose counts a task holds at once, and characters that it scores together.
MEMO_GRAMS = 1_000_000
CHARACTERS = 300_000
#: Powers of an odd number modulo 2**64: a gram's key is its characters' sum weighted by them.  Two of a billion grams share a
#: key with a chance of a few percent, and then one character of a text gets the other's probability.
KEY_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, 33)], np.uint64)


def text_grams(text: str, order: int) -> list[str]:
    """For each character and the end of a text, it and up to ``order - 1`` characters before; white space counts as one space."""
    words = text.split()
    if not words:
        return []
    marked = START + " ".join(words) + END
    return ([marked[:end] for end in range(2, min(order, len(marked) + 1))]
            + [marked[i:i + order] for i in range(len(marked) - order + 1)])


def _counter(order: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())],
                                              names=["gram", "n"])

        for batch in batches:
            for text in batch.column(0):
                grams.update(text_grams(text.as_py(), order))
                if len(grams) > MEMO_GRAMS:
                    yield counted()
                    grams.clear()
        yield counted()

    return count


def _discounts(level: DataFrame) -> list[float]:
    """Discounts for grams counted once, twice and more often, from how many grams there are of each count."""
    of = Counter({row.n: row["count"] for row in level.where("n <= 4").groupBy("n").count().collect()})
    if not all(of[n] for n in (1, 2, 3, 4)):
        return [0.5, 0.75, 0.9]  # too little text to estimate them
    base = of[1] / (of[1] + 2 * of[2])
    return [min(max(n - (n + 1) * base * of[n + 1] / of[n], 0.05), n - 0.05) for n in (1, 2, 3)]


class CharacterModel(NamedTuple):
    """``grams``: probability of each seen gram's last character; ``contexts``: weight of the next lower order."""

    grams: DataFrame
    contexts: DataFrame
    #: Probability of a character never seen.
    floor: float


def fit_model(trusted: DataFrame, text_col: str = "text", order: int = 5) -> CharacterModel:
    """Kneser-Ney model of all texts of ``trusted``; null texts are left out.

    The highest order keeps its counts, lower ones count the different characters
    seen before a gram, except at the start of a text, where nothing comes before.
    """
    counted = (trusted.select(F.col(text_col).alias("text")).dropna().mapInArrow(_counter(order), "gram string, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    size, levels = F.length("gram"), []
    for k in range(order, 0, -1):
        level = counted.where(size == k)
        if levels:
            level = level.union(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
            level = level.checkpoint()
        levels.append(level)
    symbols = levels[-1].count()
    floor = 1.0 / (symbols + 1)
    lower, grams, contexts = None, [], []
    for level in reversed(levels):
        once, twice, more = _discounts(level)
        n = F.col("n")
        discount = F.when(n == 1, once).when(n == 2, twice).otherwise(more)
        level = level.withColumn("context", F.expr("left(gram, length(gram) - 1)")).withColumn("discount", discount)
        context = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("weight"))
        seen = level.join(context, "context").withColumn("rest", F.expr("substring(gram, 2)"))
        below = F.lit(floor) if lower is None else F.col("below")
        if lower is not None:
            seen = seen.join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("below")), "rest")
        lower = seen.select("gram", ((n - F.col("discount")) / F.col("total") + F.col("weight") * below).alias("p")).checkpoint()
        grams.append(lower)
        contexts.append(context.select("context", "weight"))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    return CharacterModel(union(grams), union(contexts).checkpoint(), floor)


def _codes(text: str) -> np.ndarray:
    """Characters of a text with its start and end as numbers, white space as one space; none if it has no word."""
    words = " ".join(text.split())
    return np.frombuffer((START + words + END if words else "").encode("utf-32-le", "surrogatepass"), np.uint32)


def _keys(codes: np.ndarray, length: int) -> np.ndarray:
    """64-bit keys of the ``length`` characters that end at each place; places before the first count as 0."""
    keys = np.zeros(codes.shape, np.uint64)
    for back in range(length):
        keys[..., back:] += (codes[..., :codes.shape[-1] - back] + np.uint64(1)) * KEY_POWERS[back]
    return keys


class GramTable:
    """Log-values of grams in an open hash table, for lookups of whole arrays."""

    def __init__(self, grams: pa.Array, values: np.ndarray):
        keys = np.empty(len(grams), np.uint64)
        lengths = pc.utf8_length(grams).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            of_length = np.flatnonzero(lengths == length)
            text = "".join(grams.take(pa.array(of_length)).to_pylist()).encode("utf-32-le", "surrogatepass")
            keys[of_length] = _keys(np.frombuffer(text, np.uint32).reshape(-1, length), int(length))[:, -1]
        self.empty = float(np.log(values[lengths == 0]).sum())  # the gram without characters, 0 if there is none
        keys, values = keys[lengths > 0], np.log(values[lengths > 0])
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits)
        at = self._slots(keys)
        while len(keys):
            taken, first = np.unique(at, return_index=True)
            first = first[self.keys[taken] == 0]
            self.keys[at[first]], self.values[at[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values, at = keys[left], values[left], (at[left] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * KEY_POWERS[0] >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN for those that are not in the table."""
        at = self._slots(keys)
        held = self.keys[at]
        found = np.where(held == keys, self.values[at], np.nan)
        open_ = np.flatnonzero((held != keys) & (held != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.keys)
            held = self.keys[at[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (held != 0)]
        return found


class GramScores:
    """Log-probabilities of texts; all characters of many texts are looked up at once, the longest grams first.

    With several shards, only the characters whose context lies in this one count.
    """

    def __init__(self, grams: pa.Table, contexts: pa.Table, floor: float, order: int, shard: int = 0, shards: int = 1):
        self.grams, self.contexts = (GramTable(part[0].combine_chunks(), part[1].to_numpy()) for part in (grams, contexts))
        self.floor, self.order, self.shard, self.shards = math.log(floor), order, shard, shards

    def texts(self, texts: list[str]) -> np.ndarray:
        """The log-probability of each text, 0 if it has no word."""
        codes = [_codes(text) for text in texts]
        sizes = np.array([len(c) for c in codes])
        totals, some = np.zeros(len(texts)), sizes > 0
        if some.any():
            starts = np.cumsum(sizes)[some] - sizes[some]
            totals[some] = np.add.reduceat(self._characters(np.concatenate(codes), starts, sizes[some]), starts)
        return totals

    def _characters(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        keys = [_keys(codes, length) for length in range(1, self.order + 1)]
        known = np.arange(len(codes)) - np.repeat(starts, sizes)  # characters before this one
        scores, left = np.zeros(len(codes)), np.flatnonzero(known)
        if self.shards > 1:
            before = codes[left - 1] + 31 * np.where(known[left] > 1, codes[left - 2], 0).astype(np.int64)
            left = left[before % self.shards == self.shard]
        for length in range(self.order, 0, -1):
            long = known[left] >= length - 1
            at = left[long]
            seen = self.grams.find(keys[length - 1][at])
            missed = np.isnan(seen)
            scores[at] += np.where(missed, 0, seen)
            at = at[missed]
            scores[at] += np.nan_to_num(self.contexts.find(keys[length - 2][at - 1])) if length > 1 else self.contexts.empty
            left = np.concatenate([at, left[~long]])
        scores[left] += self.floor
        return scores


def log_probability(text: Column, model: CharacterModel, order: int = 5, shard_rows: int = SHARD_ROWS) -> Column:
    """Log-probability of a text; 0 if it has no word.

    A model of more than ``shard_rows`` entries is cut into shards that are sent
    out and summed one by one, so that no table grows with the corpus.
    """
    shards = max(1, math.ceil((model.grams.count() + model.contexts.count()) / shard_rows))
    return sum((_shard_score(text, model, order, shard, shards) for shard in range(1, shards)),
               _shard_score(text, model, order, 0, shards))


def _in_shard(column: str, skip: int, shard: int, shards: int) -> Column:
    """Entries whose context ends with two characters of the shard; shorter ones may be asked for in any."""
    context = F.expr(f"left({column}, length({column}) - {skip})")
    last = F.ascii(F.right(context, F.lit(1))) + 31 * F.ascii(F.right(context, F.lit(2))).cast("long")
    return (F.length(context) < 2) | (last % shards == shard)


def _shard_score(text: Column, model: CharacterModel, order: int, shard: int, shards: int) -> Column:
    grams = model.grams.where(_in_shard("gram", 1, shard, shards)).toArrow()
    contexts = model.contexts.where(_in_shard("context", 0, shard, shards)).toArrow()
    table, floor = model.grams.sparkSession.sparkContext.broadcast((grams, contexts)), model.floor
    scores: list[GramScores] = []

    def score(texts: pa.Array) -> pa.Array:
        if not scores:
            scores.append(GramScores(*table.value, floor, order, shard, shards))
        totals, part, size = [], [], 0
        for text in [*texts, None]:
            if text is None or size > CHARACTERS:
                totals.append(scores[0].texts(part))
                part, size = [], 0
            if text is not None:
                part.append(text.as_py() or "")
                size += len(part[-1])
        return pa.array(np.concatenate(totals))

    return F.arrow_udf(score, "double")(text)


def judge_perplexity(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", quantile: float = 0.995, slack: float = 0.0,
                     order: int = 5) -> DataFrame:
    """One row per document: id, language, ``n_symbols``, ``perplexity``, ``threshold`` and ``kept``.

    ``trusted`` names the ids of trusted documents.  Nine tenths of them train the
    model; the perplexities of the others set the threshold of each language:
    their ``quantile``, raised by the share ``slack``, which lets in more bad texts than
    good ones where both are labelled.  Documents above it are rejected, and so are texts without a
    word, whose perplexity is null.  A language (null is one, too) without
    trusted text has no threshold, and its documents are kept.  Repeated rows are
    judged alike.
    """
    held_out = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    ids = trusted.select(F.col(id_col).alias("id")).dropna().distinct()
    # the ids grow with the corpus: the join must not start out as a broadcast and change its kind later
    model = fit_model(texts.join(ids.where(~held_out).hint("merge"), "id", "left_semi"), "text", order)
    symbols = F.length(F.regexp_replace("text", r"(?U)\s+", "")) + F.regexp_count("text", F.lit(r"(?U)\S+"))
    scored = (texts.select("id", "lang", F.coalesce(symbols, F.lit(0)).alias("n_symbols"),
                           log_probability(F.col("text"), model, order).alias("log_p"))
              .withColumn("perplexity", F.when(F.col("n_symbols") > 0, F.exp(-F.col("log_p") / F.col("n_symbols"))))
              .drop("log_p").checkpoint())
    thresholds = (scored.join(ids.where(held_out), "id", "left_semi").groupBy(F.col("lang").alias("of"))
                  .agg((F.percentile_approx("perplexity", quantile, 10000) * (1 + slack)).alias("threshold")))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (scored.join(F.broadcast(thresholds), F.col("lang").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "n_symbols", "perplexity", "threshold",
                    kept.alias("kept")))
