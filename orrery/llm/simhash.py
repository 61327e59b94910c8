"""SimHash near-duplicates: every pair of fingerprints within a few bits, exactly.

Equal texts share a fingerprint and are compared once.  Fingerprints within
``radius`` bits agree in at least ``blocks - radius`` of ``blocks`` blocks of
bits, so each is filed under every choice of that many blocks, and only
fingerprints filed together are compared.  The comparison is bit-sliced: one
machine word holds one bit of 64 fingerprints, carry-save counters add up 64
distances at once, and a block is left as soon as all its distances exceed the
radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.components import connected_components

#: Fingerprints compared in one go; larger buckets are cut into pairs of parts of this size.
PART = 4096
#: Fingerprints whose distances to the rest are worked out together.
QUERIES = 64
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is set if over half the shingles' hashes set it."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                       zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(places[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column, as a signed long; texts without words give 0.

    A-Z are lower-cased, words end at ASCII white space, and shingles of
    ``shingle_words`` words are hashed by XXH64 with seed 42, repeats included.
    """
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(prints, "long")(text.cast("binary"))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all fingerprints, 64 to a word; planes without a difference are left out."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    bits = bits[bits.any(axis=1) & ~bits.all(axis=1)]
    padded = np.zeros((len(bits), -(-len(prints) // 64) * 64), np.uint8)
    padded[:, :len(prints)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _within(planes: np.ndarray, queries: np.ndarray, radius: int, size: int) -> np.ndarray:
    """Which of ``size`` fingerprints lie within ``radius`` bits of each query (given by place)."""
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    of_query = (planes[:, queries // 64] >> (queries % 64).astype(np.uint64)) & np.uint64(1)
    flip = np.where(of_query == 1, ones, np.uint64(0))[:, :, None]
    counters = [np.zeros((len(queries), planes.shape[1]), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros_like(planes, shape=(len(queries), planes.shape[1]))
    near = ~over
    for at in range(0, len(planes), 2):
        a = planes[at] ^ flip[at]
        b = planes[at + 1] ^ flip[at + 1] if at + 1 < len(planes) else np.zeros_like(a)
        if radius:
            half = counters[0] ^ a
            carry = (counters[0] & a) | (half & b)
            counters[0] = half ^ b
            for i in range(1, len(counters)):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            over |= carry
        else:
            over |= a | b
        if at % 8 == 6 or at + 2 >= len(planes):
            near, equal = over.copy(), ~over
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    near |= equal & counters[i]
                    equal &= ~counters[i]
            near = ~near
            if not near.any():
                break
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :size].astype(bool)


def link_group(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the place of the first one it is connected with inside the group.

    Members of the largest component found so far are compared with the others,
    never among themselves, so a large group of near copies costs little.
    """
    root = np.arange(len(prints))
    planes, rest = _planes(prints), np.arange(len(prints))
    if not len(planes):
        return np.zeros_like(root)
    while True:
        roots, sizes = np.unique(root[rest], return_counts=True)
        if len(roots) < 2:
            return root
        queries = rest[root[rest] != roots[sizes.argmax()]][:QUERIES]
        near = _within(planes, queries, radius, len(prints))
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            joined = np.unique(root[near[i]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        rest = rest[~np.isin(rest, queries)]


def _linker(radius: int) -> Callable:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            starts = np.flatnonzero(np.diff(held[:, 0], prepend=held[:1, 0] - 1)) if len(held) else []
            ends = [*starts[1:], *([len(held)] if batch is None and len(held) else [])]
            nodes, lows = [], []
            for start, end in zip(starts, ends):
                if end - start > 1:
                    prints = np.ascontiguousarray(held[start:end, 1])
                    root = link_group(prints, radius)
                    member = np.flatnonzero(root != np.arange(len(root)))
                    nodes.append(prints[member])
                    lows.append(prints[root[member]])
            held = held[ends[-1]:] if len(ends) else held
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (nodes, lows)],
                                                 names=["node", "low"])

    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``node``, ``low`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint``.  The more there are, the
    more blocks the bits are cut into: keys grow longer and buckets stay small,
    while the links found are the same.  A bucket of more than ``PART``
    fingerprints is cut into parts, and each pair of parts is compared on its own.
    """
    count = prints.count()
    blocks = next((b for b in range(radius + 1, radius + 5)
                   if count >> 64 * (b - radius) // b <= PART // 2), radius + 4)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
             for chosen in itertools.combinations(range(blocks), blocks - radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    filed = prints.select("fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)))).alias("bucket"))
    sizes = filed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    groups = (filed.join(sizes, "bucket").withColumn("parts", parts).withColumn("part", part)
              .select("fingerprint", "bucket", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"),
                      "fingerprint"))
    return (groups.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(_linker(radius), "node long, low long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``radius`` differing bits, the document's own included.  Texts that are null
    or hold no word have fingerprint 0 and are linked like any other.  Repeated
    rows are kept; a null id never names a component unless all its ids are
    null; an empty table gives no rows.  Other columns are not read.
    """
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = (rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
             .select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Rows that repeat an id count as one document.  Rows without an id cannot be
    told apart by it and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    rows = docs.select(F.col(id_col).alias("_id"), F.struct("*").alias("_row"))
    # the join has put rows with one id together and in order, so numbering them costs no shuffle
    number = F.row_number().over(Window.partitionBy("_id").orderBy("_id"))
    return (rows.join(copies.withColumnRenamed(id_col, "_id"), "_id", "left_anti").withColumn("_number", number)
            .where((F.col("_number") == 1) | F.col("_id").isNull()).select("_row.*"))
