"""Phrases that occur more often than their parts would by chance, per language.

Texts are read twice: once to count words, once to replace them by numbers.  A
phrase can only be frequent if the phrases inside it are, so each further pass
over the numbers tries only places where two frequent phrases overlap.  Frequent
phrases lie in a double-array trie, which is broadcast; all positions of a text
advance through it at once, one word at a time.  In the last pass each position
counts for the states that it reaches, and these sums are the phrases' counts.

The trie holds the phrases that start with the words of one group.  There are as
many groups as it takes to keep each broadcast within ``TRIE_PHRASES``, and one in
most cases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.operators.ranking import sorted_index
from orrery.session import run_folder

#: Words whose numbers are broadcast at once, and phrases in one broadcast trie, about 60 bytes each.
WORDS_AT_ONCE = 2_000_000
TRIE_PHRASES = 4_000_000
#: Different words or phrases that a task counts before it passes its counts on.
HELD = 300_000
#: Positions whose phrases are counted together.
POSITIONS = 500_000
#: Texts that are split into words together.
TEXTS = 500
#: What ends a piece of text; phrases don't run across it.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_SPACES = bytes.maketrans(BREAKS + b"\t", b" " * (len(BREAKS) + 1))
_TO_LINES = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``word`` and ``n``, added up over many texts; a null word stands for all words of the language."""
    counts: dict[str, Counter] = {}
    for batch in _slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts.setdefault(lang, Counter()).update(text.as_py().lower().translate(_TO_SPACES).split(b" "))
        if sum(map(len, counts.values())) > HELD:
            yield from _word_rows(counts)
            counts = {}
    yield from _word_rows(counts)


def _word_rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, words in counts.items():
        words.pop(b"", None)
        words[None] = words.total()
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
            names=["lang", "word", "n"])


def _numberer(words, last: bool) -> Callable:
    """Turns texts into numbers; 0 stands for the end of a piece and for words without a number.

    ``coded`` holds what earlier groups of words have given, or null.  After the ``last`` group, texts are left out.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = {}
        for lang, word, code in zip(*(words.value[name].to_pylist() for name in ("lang", "word", "code"))):
            known.setdefault(lang, {b"": -1})[word] = code
        for batch in _slices(batches):
            out = []
            for lang, text, before in zip(batch["lang"].to_pylist(), batch["text"], batch["coded"]):
                tokens = text.as_py().lower().translate(_TO_LINES).replace(b"\n", b" \n ").split(b" ")
                find = known.get(lang, {b"": -1}).get
                codes = np.fromiter((find(t, 0) for t in tokens), np.int32, len(tokens))
                codes = codes[codes >= 0]
                if before.is_valid:
                    codes = np.maximum(codes, np.frombuffer(before.as_py(), np.int32))
                out.append(codes.tobytes())
            text = pa.nulls(len(out), pa.binary()) if last else batch["text"]
            yield pa.RecordBatch.from_arrays([batch["lang"], text, pa.array(out, pa.binary())], names=["lang", "text", "coded"])

    return number


class Trie:
    """Double-array trie over phrases of word numbers, which grows by one length at a time.

    From state ``s``, word ``w`` leads to cell ``base[s] + w``, if ``origin`` of that
    cell is ``s``.  ``state`` numbers the cells in use; 0 is the root, and as the state
    of a position it says that no phrase starts there.
    """

    def __init__(self, n_words: int):
        self.n_words = n_words
        self.parent, self.word, self.base = (np.full(1, -1, np.int32) for _ in range(3))
        self.origin, self.state = np.full(n_words + 2, -1, np.int32), np.zeros(n_words + 2, np.int32)
        self.free = n_words + 1  # cells below are never used, so no base is negative

    def extend(self, parents: np.ndarray, words: np.ndarray) -> None:
        """Add phrases: ``words`` after the phrases with the numbers ``parents``, ordered by both."""
        parents, words = parents.astype(np.int32), words.astype(np.int32)
        own = np.arange(len(parents)) + len(self.base)
        self.parent, self.word = np.concatenate([self.parent, parents]), np.concatenate([self.word, words])
        self.base = np.concatenate([self.base, np.full(len(parents), -1, np.int32)])
        self._reserve(len(self.origin) + 2 * len(parents) + self.n_words)
        _, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            group = slice(starts[i], starts[i] + sizes[i])
            cells = self._room(words[group])
            self.base[parents[starts[i]]] = cells[0] - words[starts[i]]
            self.origin[cells], self.state[cells] = parents[starts[i]], own[group]
        only = starts[sizes == 1]  # a single word fits any free cell
        cells = np.flatnonzero(self.origin[self.free:] < 0)[:len(only)] + self.free
        self.base[parents[only]] = cells - words[only]
        self.origin[cells], self.state[cells] = parents[only], own[only]
        self._reserve(int(self.base.max()) + self.n_words + 1)

    def _reserve(self, size: int) -> None:
        if size > len(self.origin):
            more = max(size - len(self.origin), len(self.origin) // 2)
            self.origin = np.concatenate([self.origin, np.full(more, -1, np.int32)])
            self.state = np.concatenate([self.state, np.zeros(more, np.int32)])

    def _room(self, words: np.ndarray) -> np.ndarray:
        """Free cells as far apart as ``words``."""
        while self.origin[self.free] >= 0:
            self.free += 1
        cells, step = self.free + words - words[0], 1
        while True:
            self._reserve(int(cells[-1]) + len(self.parent) + 1)
            if (self.origin[cells] < 0).all():
                return cells
            cells, step = cells + step, min(step + 1, 4096)  # crowded stretches are long

    def levels(self, words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """For each length from 1 on, the phrase that starts at each position of ``words``, or 0."""
        states = np.zeros(len(words), np.int32)
        for length in range(longest):
            following = np.concatenate([words[length:], np.zeros(min(length, len(words)), words.dtype)])
            base = self.base[states]
            cells = np.where((base >= 0) & (following > 0), base + following, 0)
            cells[(states == 0) & (length > 0)] = 0
            states = np.where(self.origin[cells] == states, self.state[cells], 0)
            yield states

    def phrases(self, states: np.ndarray) -> list[list[int]]:
        """The words of each state's phrase."""
        found: list[list[int]] = [[] for _ in states]
        while (states > 0).any():
            for phrase, word in zip(found, np.where(states > 0, self.word[states], 0).tolist()):
                if word:
                    phrase.insert(0, word)
            states = np.where(states > 0, self.parent[states], 0)
        return found


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Word numbers of many texts in a row, each text followed by a 0."""
    held, size = [], 0
    for batch in batches:
        for text in batch["coded"]:
            held += [np.frombuffer(text.as_py(), np.int32), np.zeros(1, np.int32)]
            size += len(held[-2]) + 1
            if size > POSITIONS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _longer(trie, length: int) -> Callable:
    """Counts phrases of ``length`` words at places where both phrases that are a word shorter are frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _joined(batches):
            levels = list(trie.value.levels(words, length - 1))
            # a phrase that starts with a word of another group isn't in this trie, but may be frequent
            safe = (levels[-1][:-1] > 0) & ((levels[-1][1:] > 0) | (levels[0][1:] == 0))
            last = words[length - 1:]
            safe = np.flatnonzero(safe[:len(last)] & (last[:len(safe)] > 0))
            keys, n = np.unique(levels[-1][safe].astype(np.int64) << 32 | last[safe], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["phrase", "n"])

    return count


def _accepted(trie, longest: int) -> Callable:
    """How often each phrase of the trie occurs in the texts of a task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(trie.value.base), np.int64)
        for words in _joined(batches):
            for states in trie.value.levels(words, longest):
                sums += np.bincount(states, minlength=len(sums))
        found = np.flatnonzero(sums[1:]) + 1
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], names=["phrase", "n"])

    return count


def _spelled(trie) -> Callable:
    """Word numbers of each phrase."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array(trie.value.phrases(batch["phrase"].to_numpy()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["phrase"], codes, batch["n"]], names=["phrase", "codes", "n"])

    return spell


def _coded(texts: DataFrame, words: DataFrame, n_words: int) -> DataFrame:
    """Texts as word numbers, written once.  More words than fit one broadcast take further passes over the texts."""
    spark = texts.sparkSession
    coded, folder = texts.withColumn("coded", F.lit(None).cast("binary")), run_folder(spark, "phrase-words")
    groups = max(1, -(-n_words // WORDS_AT_ONCE))
    for group in range(groups):
        part = spark.sparkContext.broadcast(words.where(F.col("code") % groups == group).toArrow())
        (coded.mapInArrow(_numberer(part, group + 1 == groups), "lang string, text binary, coded binary")
         .write.option("compression", "zstd").parquet(f"{folder}/{group}"))
        coded = spark.read.parquet(f"{folder}/{group}")
    return coded.select("coded")


def _frequent(coded: DataFrame, n_words: int, group: np.ndarray, longest: int, least: int) -> Iterator[DataFrame]:
    """Frequent phrases that start with a word of ``group``, as ``codes`` and ``n``; in parts, if there are many."""
    broadcast = coded.sparkSession.sparkContext.broadcast
    trie, last = Trie(n_words), 0
    trie.extend(np.zeros(len(group), np.int64), group)
    for length in range(2, longest + 1):
        found = (coded.mapInArrow(_longer(broadcast(trie), length), "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least).select("phrase").checkpoint())
        count = found.count()
        if len(trie.base) + count > TRIE_PHRASES and len(group) > 1:
            for half in np.array_split(group, 2):
                yield from _frequent(coded, n_words, half, longest, least)
            return
        if not count:
            break
        keys = np.sort(found.toArrow()["phrase"].to_numpy())
        trie.extend(keys >> 32, keys & 0xFFFFFFFF)
    shared = broadcast(trie)
    yield (coded.mapInArrow(_accepted(shared, longest), "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
           .mapInArrow(_spelled(shared), "phrase long, codes array<long>, n long"))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5,
                  least: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``words`` (array) and ``n`` of all phrases with ``least`` occurrences or more; and ``lang``, ``n``, all words.

    A-Z are lower-cased.  Pieces end at ``.,;:!?`` and line ends, words at spaces and
    tabs; phrases of up to ``longest`` words lie within a piece, and overlapping
    occurrences all count.  Null texts are empty, a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).dropna()
    counts = (texts.mapInArrow(_count_words, "lang string, word binary, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull()).checkpoint())
    words = sorted_index(counts.where("word is not null"), ["lang", "word"], "code").withColumn("code", F.col("code") + 1)
    n_words = words.count()
    coded = _coded(texts, words.select("lang", "word", "code"), n_words)
    known = words.select("lang", F.col("word").cast("string").alias("word"), F.col("code").alias("at"))
    spelled = [
        part.select("phrase", "n", F.posexplode("codes").alias("place", "at")).join(known, "at").groupBy("lang", "phrase", "n")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words")).select("lang", "words", "n")
        for part in _frequent(coded, n_words, np.arange(1, n_words + 1), longest, least)]
    return reduce(DataFrame.union, spelled), counts.where("word is null").select("lang", "n")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two halves would together.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the halves, ``n`` words of the language, and ``score``: 1000 * a * n / (l * r)
    rounded down, for the cut with the lowest score and of those the first.  A
    phrase within a longer one that occurs as often is left out.  Ties go to the
    more frequent phrase, then to the first in byte order.  An empty table, or one
    without frequent phrases, gives no rows.
    """
    found, totals = phrase_counts(docs, text_col, lang_col, longest, least)
    joined = lambda words: F.array_join(words, " ")
    counts = found.select("lang", "words", joined("words").alias("phrase"), F.col("n").alias("a")).checkpoint()
    phrases = counts.where(F.size("words") > 1)
    part = lambda side: counts.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("a").alias(side))
    big = lambda x: F.col(x).cast("decimal(19,0)")
    scored = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
              .withColumn("l_part", joined(F.slice("words", F.lit(1), F.col("cut"))))
              .withColumn("r_part", joined(F.slice("words", F.col("cut") + 1, F.size("words"))))
              .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
              .withColumns({"over": big("a") * 1000 * big("n"), "under": big("l") * big("r")})
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("best")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: joined(F.slice("words", start, size)))))
    within = (phrases.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("a_longer")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    return (scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(F.col("a_longer") < F.col("a"), F.lit(True)))
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
