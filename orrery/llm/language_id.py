"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word is as probable as all ways to cut it into pieces together, which a
forward pass over its bytes adds up; a text is as probable as its words.
Piece probabilities are fitted by expectation-maximisation on labelled texts.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Longer words are cut where no piece of the vocabulary crosses, which changes no sum.
LONG_WORD = 40
#: Bytes of words that are scored together.
LATTICE_BYTES = 500_000
#: Words whose scores one task remembers.
MEMO_WORDS = 500_000
#: Bytes of remembered words.
MEMO_BYTES = 50_000_000
#: Characters of text whose new words are scored together.
GROUP_CHARS = 4_000_000


def default_vocabulary() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


#: Factor of the pieces' 64-bit keys: the bytes are the digits of a number to this odd base.
_KEY_BASE = 0x9E3779B97F4A7C15


def piece_key(piece: bytes) -> int:
    """64-bit key of a piece."""
    return functools.reduce(lambda key, byte: (key * _KEY_BASE + byte + 1) % (1 << 64), piece, 0)


@functools.lru_cache(maxsize=2)
def read_pieces(path: str) -> tuple[np.ndarray, int]:
    """Sorted keys of the vocabulary's pieces, which include every single byte, and the length of the longest."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    keys = np.unique(np.array([piece_key(piece) for piece in pieces], np.uint64))
    if len(keys) < len(pieces):
        raise ValueError(f"two pieces of {path} share a key")
    return keys, max(map(len, pieces))


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text."""
    return (text or b"").lower().split()


class PieceModel:
    """Piece probabilities of all languages, one column each.  Sums run over logarithms, so none vanishes."""

    def __init__(self, path: str, probabilities: np.ndarray):
        self.keys, self.longest = read_pieces(path)
        # one more row stands for what is not in the vocabulary
        with np.errstate(divide="ignore"):
            self.logs = np.log(np.vstack([probabilities, np.zeros(probabilities.shape[1])]))

    def _pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        """For texts of equal length, per length of piece from 1: the number of the piece at each start."""
        letters = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1).astype(np.uint64) + np.uint64(1)
        key, found = np.zeros_like(letters), []
        for size in range(1, min(self.longest, letters.shape[1]) + 1):
            key = key[:, :letters.shape[1] - size + 1] * np.uint64(_KEY_BASE) + letters[:, size - 1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found.append(np.where(self.keys[place] == key, place, len(self.keys)).astype(np.int32))
        return found

    def _cut(self, text: bytes) -> list[bytes]:
        """Parts of a long text between which no piece reaches: its probability is the product of theirs."""
        crossed = np.zeros(len(text) + 1, np.int64)
        for size, numbers in enumerate(self._pieces([text]), 1):
            starts = np.flatnonzero(numbers[0] < len(self.keys))
            crossed[starts + 1] += 1
            crossed[starts + size] -= 1
        cuts = np.flatnonzero(np.cumsum(crossed) == 0).tolist()
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _lattices(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, int, list]]:
        """Words led by a space as in the vocabulary, or their parts, in groups of equal length.

        Each group has the places of its words, its length, and per end of a piece the starts and numbers.
        """
        parts = [(i, part) for i, word in enumerate(words)
                 for part in (self._cut(b" " + word) if len(word) >= LONG_WORD else [b" " + word])]
        parts.sort(key=lambda part: len(part[1]))
        for length, group in itertools.groupby(parts, lambda part: len(part[1])):
            while some := list(itertools.islice(group, max(1, LATTICE_BYTES // length))):
                found = self._pieces([part for _, part in some])
                used = [(numbers < len(self.keys)).any(axis=0) for numbers in found]
                ends = [[(end - size, found[size - 1][:, end - size]) for size in range(1, min(end, len(found)) + 1)
                         if used[size - 1][end - size]] for end in range(1, length + 1)]
                yield np.array([i for i, _ in some]), length, ends

    @staticmethod
    def _forward(ends: list, logs: np.ndarray) -> list[np.ndarray]:
        """Log-probability of each text up to each position, over all its segmentations."""
        reach = [np.zeros((len(ends[0][0][1]), *logs.shape[1:]))]
        for arriving in ends:
            reach.append(_log_sum([reach[start] + logs[piece] for start, piece in arriving]))
        return reach

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        scores = np.zeros((len(words), self.logs.shape[1]))
        for places, _, ends in self._lattices(words):
            np.add.at(scores, places, self._forward(ends, self.logs)[-1])
        return scores

    def expected_pieces(self, words: list[bytes], counts: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used in ``counts`` of ``words``, on average over their segmentations."""
        expected = np.zeros(len(self.keys) + 1)
        logs = self.logs[:, language]
        for places, length, ends in self._lattices(words):
            reach = self._forward(ends, logs)
            leaving: list[list[np.ndarray]] = [[] for _ in range(length)]
            rest = np.zeros(len(places))
            for end in range(length, 0, -1):
                if end < length:
                    rest = _log_sum(leaving[end])
                for start, piece in ends[end - 1]:
                    through = logs[piece] + rest
                    leaving[start].append(through)
                    expected += np.bincount(piece, counts[places] * np.exp(reach[start] + through - reach[length]),
                                            len(expected))
        return expected[:-1]


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    """Logarithm of the sum of numbers given by their logarithms, one of which at least is finite."""
    if len(terms) == 1:
        return terms[0]
    top = functools.reduce(np.maximum, terms)
    return top + np.log(sum(np.exp(term - top) for term in terms))


class Languages(NamedTuple):
    """Fitted model: language names, and a column of piece probabilities for each."""

    vocabulary: str
    names: list[str]
    probabilities: np.ndarray


def _sample(texts: DataFrame, per_language: int) -> DataFrame:
    """Different texts, about ``per_language`` of each language, drawn by a hash of the text."""
    shares = {row.lang: min(1.0, per_language / row["count"]) for row in texts.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(share)) for lang, share in shares.items()), F.lit(0.0))
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update((lang, word) for word in split_words(text.encode()))
        if counts:
            langs, words = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(counts.values(), pa.int64())],
                names=["lang", "word", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000,
                  rounds: int = 4, vocabulary: str | None = None) -> Languages:
    """Piece probabilities per language, from about ``texts_per_language`` different texts of each.

    Rows without a language or a text are left out; with none left, the model
    knows no language.  Spark adds up the expected use of the pieces in each
    round; the driver holds one number per piece and language.
    """
    path = vocabulary or default_vocabulary()
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    words = (_sample(texts, texts_per_language).mapInArrow(_count_words, "lang string, word binary, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    names = sorted(row.lang for row in words.select("lang").distinct().collect())
    n_pieces = len(read_pieces(path)[0])
    model = Languages(path, names, np.full((n_pieces, len(names)), 1 / n_pieces))
    for _ in range(rounds if names else 0):
        used = np.full(model.probabilities.shape, 1e-2)
        rows = (words.mapInArrow(_expected_use(model), "language int, piece int, used double")
                .groupBy("language", "piece").agg(F.sum("used").alias("used")).toArrow())
        language, piece, amount = (column.to_numpy() for column in rows.columns)
        used[piece, language] += amount
        model = model._replace(probabilities=used / used.sum(axis=0))
    return model


def _expected_use(model: Languages) -> Callable:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model.vocabulary, model.probabilities)
        total = np.zeros(model.probabilities.shape)
        for batch in batches:
            langs, words, counts = (np.array(column.to_pylist(), object) for column in batch.columns)
            for language, name in enumerate(model.names):
                own = langs == name
                if own.any():
                    total[:, language] += pieces.expected_pieces(list(words[own]), counts[own].astype(float), language)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(total[piece, language])],
            names=["language", "piece", "used"])

    return expect


def predict_language(text: Column, model: Languages) -> Column:
    """Struct of ``lang`` and ``score``: the likeliest language of a text and its posterior, from 0 to 1.

    All languages are equally likely beforehand.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if the model knows no
    language.  Of equally likely languages, the first by name wins.
    """
    scorers: list[_TextScorer] = []

    def predict(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(_TextScorer(model))
        return pa.array(scorers[0].predict(texts), pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(predict, "lang string, score double")(text)


class _TextScorer:
    """Scores texts, remembering the scores of words already seen."""

    def __init__(self, model: Languages):
        self.names = model.names
        self.pieces = PieceModel(model.vocabulary, model.probabilities)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.size = 0
        self.scores = np.empty((0, len(self.names)))

    def predict(self, texts: Iterable) -> Iterator[dict]:
        group, size = [], 0
        for text in texts:
            text = text.as_py()
            group.append(split_words(text.encode()) if self.names and text and any(map(str.isalpha, text)) else None)
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._predict(group)
                group, size = [], 0
        yield from self._predict(group)

    def _predict(self, group: list[list[bytes] | None]) -> Iterator[dict]:
        if len(self.place) > MEMO_WORDS or self.size > MEMO_BYTES:
            self._forget()
        new = list({word for words in group if words for word in words}.difference(self.place))
        if new:
            self.size += sum(map(len, new))
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.vstack([self.scores, self.pieces.score(new)])
        for words in group:
            if words is None:
                yield {"lang": UNKNOWN, "score": 0.0}
                continue
            total = self.scores[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            yield {"lang": self.names[best], "score": float(1 / np.exp(total - total[best]).sum())}
