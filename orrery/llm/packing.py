"""Token-id output: whole documents tokenised and packed into rows of fixed length.

Every task tokenises the documents it has read, cuts documents longer than a
row into pieces without losing a token, and packs the pieces of one block by
best-fit decreasing: the longest piece first, each into the fullest row that
still takes it, found through a segment tree over the rows' free space.  No
text and no token is shuffled, so the cost is that of one scan.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space after a space, or a space at the end: there the text cannot be cut before the space.
_NO_CUT = re.compile(r" (?:\s|\Z)")
#: Words whose ids one Python worker remembers.
MEMO_WORDS = 1_000_000
#: The largest batch of finished rows handed back to Spark at once.
ROWS_PER_BATCH = 512


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Token ids of a text as little-endian bytes, with end-of-text as the first free id.

    Words recur, so the ids of " word" are remembered.  A text is cut before
    each space that precedes a visible character: the split pattern never joins
    across that point, so the pieces' ids are those of the whole text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if _NO_CUT.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        memo = self._memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in set(words).difference(memo):
            memo[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(memo.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids[ids != self.end_of_text].tolist())


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer, with its memory of words, per Python worker and vocabulary."""
    return Tokenizer(path)


class FreeSpace:
    """Open rows by free space: a segment tree that counts the rows under each node."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, row: int, free: int) -> None:
        self._rows[free].append(row)
        self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least free space of at least ``need``, and that space."""
        count, node = self._count, need + self._leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._rows[free].pop(), free


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; no row's lengths add up to more than ``capacity``."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = space.take(lengths[item])
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        row, free = found
        rows[row].append(item)
        if free > lengths[item]:
            space.add(row, free - lengths[item])
    return rows


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   context_length: int = 2048, vocabulary: str | None = None,
                   block_rows: int = 2048) -> DataFrame:
    """Rows of ``context_length`` token ids holding every token of every document.

    Returns ``pack_id`` (unique), ``ids`` (the row of the id matrix, little-endian,
    2 bytes an id where the vocabulary allows, else 4, padded with end-of-text),
    ``n_tokens`` without padding, ``cu_seqlens`` (cumulative segment lengths from
    0), ``position_resets`` (where positions start again from 0, the padding
    included), ``doc_ids`` and ``doc_offsets`` (whose tokens each segment holds,
    and from which token on).

    Each document ends with one end-of-text id.  Null and empty texts give no
    segment; a null id stays null; repeated rows are packed as often as they
    come; an empty table gives no rows.  Other columns are not read.  Pieces are
    packed in blocks of about ``block_rows`` rows, which bounds a task's memory.
    """
    path = vocabulary or default_vocabulary()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("pack_id", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("position_resets", T.ArrayType(T.IntegerType())),
        T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("doc_offsets", T.ArrayType(T.LongType()))])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_packer(path, context_length, block_rows), schema))


def _packer(path: str, context_length: int, block_rows: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        width = encoder.dtype.itemsize
        end, row_bytes = np.array([encoder.end_of_text], encoder.dtype).tobytes(), context_length * width
        next_id = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if not text:
                    continue
                ids = encoder.encode(text) + end
                pieces += [(doc_id, at // width, ids[at:at + row_bytes])
                           for at in range(0, len(ids), row_bytes)]
                held += len(ids)
                if held >= block_rows * row_bytes:
                    for out in _rows(pieces, context_length, width, end, next_id, id_type):
                        next_id += out.num_rows
                        yield out
                    pieces, held = [], 0
        if pieces:
            yield from _rows(pieces, context_length, width, end, next_id, id_type)

    return pack


def _rows(pieces: list[tuple], context_length: int, width: int, padding: bytes, next_id: int,
          id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    packed = best_fit_decreasing([len(ids) // width for _, _, ids in pieces], context_length)
    for at in range(0, len(packed), ROWS_PER_BATCH):
        rows = [[pieces[i] for i in row] for row in packed[at:at + ROWS_PER_BATCH]]
        bounds = [np.cumsum([0, *(len(ids) // width for _, _, ids in row)]).tolist() for row in rows]
        used = [cuts[-1] for cuts in bounds]
        yield pa.RecordBatch.from_arrays([
            pa.array(range(next_id + at, next_id + at + len(rows)), pa.int64()),
            pa.array([b"".join(ids for _, _, ids in row) + padding * (context_length - n)
                      for row, n in zip(rows, used)], pa.binary()),
            pa.array(used, pa.int32()),
            pa.array(bounds, pa.list_(pa.int32())),
            pa.array([cuts if n < context_length else cuts[:-1] for cuts, n in zip(bounds, used)],
                     pa.list_(pa.int32())),
            pa.array([[doc_id for doc_id, _, _ in row] for row in rows], pa.list_(id_type)),
            pa.array([[offset for _, offset, _ in row] for row in rows], pa.list_(pa.int64())),
        ], names=["pack_id", "ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])
