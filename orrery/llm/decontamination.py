"""Benchmark decontamination: multi-pattern search for test-set passages in documents.

The patterns are all windows of ``window`` consecutive words of the benchmark.
A text is read with a table of shifts: the last two words under the window say
how far it can move on without missing a pattern, which is the whole window
for most pairs of words.  Where the shift is zero, the patterns that end in these
two words are compared with the text directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark words that one search table holds; a larger benchmark is searched in several passes.
TABLE_WORDS = 2_000_000
#: A-Z to a-z; ASCII characters other than letters and digits end a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FOUND = "struct<n_words: bigint, spans: array<int>, items: array<string>>"


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternTable:
    """Search table for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.tail = min(2, length)
        self.longest_shift = length - self.tail + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.by_tail: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.tail, length + 1):
                block = pattern[end - self.tail:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            self.by_tail[pattern[-self.tail:]].append((list(pattern), items))

    def occurrences(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Start of each occurrence, with the items whose window it is."""
        shifts, longest, length, tail = self.shifts, self.longest_shift, self.length, self.tail
        end, n = length, len(words)
        while end <= n:
            shift = shifts.get(tuple(words[end - tail:end]), longest)
            if shift:
                end += shift
                continue
            window = words[end - length:end]
            for pattern, items in self.by_tail[tuple(window[-tail:])]:
                if pattern == window:
                    yield end - length, items
            end += 1


def pattern_tables(benchmark: Iterable[tuple[object, bytes | None]], window: int) -> list[PatternTable]:
    """Search tables for all windows of the items, one table for each length in words."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in benchmark:
        words = split_words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1) if length else ():
            by_length[length][tuple(words[at:at + length])].add(str(item_id))
    return [PatternTable(length, patterns) for length, patterns in sorted(by_length.items())]


def search(words: list[bytes], tables: list[PatternTable], spans: Iterable[int],
           items: Iterable[str]) -> tuple[list[int], list[str]]:
    """Add a text's hits to ``spans`` (start, end, start, end, ... without overlap) and ``items``."""
    flat, found = list(spans), set(items)
    hits = list(zip(flat[::2], flat[1::2]))
    for table in tables:
        for start, owners in table.occurrences(words):
            hits.append((start, start + table.length))
            found |= owners
    merged: list[int] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged, sorted(found)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", window: int = 10, table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with ``found``: ``n_words``, the hit ``spans`` and the ids of the ``items`` found.

    A word is hit if it lies inside any occurrence of a window of ``window``
    consecutive words of an item; a shorter item is one window of its own length.
    ``spans`` lists start and end of each run of hit words.  ``items`` are sorted
    as strings; items without words are never found, items that share an id count
    as one, a null id reads ``None``.  Null and empty texts have no words; an
    empty benchmark hits nothing.  A column of ``docs`` named ``found`` is replaced.

    The benchmark is sent to every task in tables of at most ``table_words`` words
    (or one item).  If it needs several, the documents are searched once for each, and
    written between the passes, so that a task never holds two tables.
    """
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    docs = docs.withColumn("found", F.lit(None).cast(_FOUND))
    part: list[tuple] = []
    words = 0
    for row in items.toLocalIterator():
        size = len(split_words(row.text))
        if part and words + size > table_words:
            docs = _search_pass(docs, part, text_col, window).checkpoint()
            part, words = [], 0
        part.append((row.id, bytes(row.text) if row.text is not None else None))
        words += size
    return _search_pass(docs, part, text_col, window)


def _search_pass(docs: DataFrame, part: list[tuple], text_col: str, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(part)
    tables: list = []

    def find(texts: pa.Array, so_far: pa.Array) -> pa.Array:
        if not tables:
            tables.append(pattern_tables(shared.value, window))
        rows = []
        for text, before in zip(texts, so_far):
            before = before.as_py() or {"spans": [], "items": []}
            words = split_words(text.as_py())
            spans, items = search(words, tables[0], before["spans"], before["items"])
            rows.append({"n_words": len(words), "spans": spans, "items": items})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())),
                                         ("items", pa.list_(pa.string()))]))

    return docs.withColumn("found", F.arrow_udf(find, _FOUND)(F.col(text_col).cast("binary"), "found"))


def hit_words(found: str = "found"):
    """Number of hit words of a ``found`` column, as a column."""
    return F.aggregate(F.transform(f"{found}.spans", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at)),
                       F.lit(0).cast("long"), lambda total, n: total + n)
