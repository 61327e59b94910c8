"""Prefix trie of conversations: which first turns they have in common, and how much text that saves.

Conversations are dealt to shards.  A shard keeps vertical bitmaps: for each
position and turn, the set of its conversations that have this turn there.  A
depth-first walk intersects the members of a node with the bitmaps of the next
position, which gives its children, their counts and the conversations that end
there.  A prefix has the same key in every shard, so the parts of a node are
added up by key, and a prefix that a third of all conversations share costs one
row per shard.

What a subtree holds is added up without visiting it level by level.  The
smallest member of a node owns it, and a conversation owns the end of its own
path.  So the distinct nodes below a prefix are those that its members own, and
each shard can count its members' share once it knows how much they own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Conversations whose bitmaps are held at once.
SHARD = 4096
ROOT = bytes(16)
_PARTS = "key binary, parent binary, depth long, least long, members long, ends array<long>"


def _sequences(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """One row per conversation with a digest and the length of each turn; texts go no further."""
    turns = F.coalesce(F.col(turns_col), F.array())
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    digest = lambda t: F.unhex(F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    return (conversations.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("conv"), F.struct(
                F.transform(turns, digest).alias("turns"), F.transform(turns, lambda t: F.length(text(t))).alias("sizes")).alias("path"))
            .groupBy("conv").agg(F.min("path").alias("path")).select("conv", "path.*"))


def _dealt(sequences: DataFrame) -> DataFrame:
    """Conversations with the same first turn lie together, in order of their ids; many of them fill several tasks."""
    order = [F.try_element_at("turns", F.lit(1)), F.col("conv")]
    return sequences.repartitionByRange(*order).sortWithinPartitions(*order)


def walk(turns: list[list[bytes]]) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
    """Nodes of one shard, parents first: key, parent's key, depth, members, and members that end there.

    Members are bitsets over the places in ``turns``.
    """
    having: dict[tuple[int, bytes | None], int] = defaultdict(int)
    for place, path in enumerate(turns):
        for at, turn in enumerate([*path, None]):
            having[at, turn] |= 1 << place
    stack = [(ROOT, None, 0, (1 << len(turns)) - 1)]
    while stack:
        key, parent, depth, members = stack.pop()
        ends = members & having.get((depth, None), 0)
        yield key, parent, depth, members, ends
        rest = members ^ ends
        while rest:
            turn = turns[_lowest(rest)][depth]
            child = rest & having[depth, turn]
            stack.append((md5(key + turn).digest(), key, depth + 1, child))
            rest ^= child


def _lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def _places(members: int) -> Iterator[int]:
    while members:
        yield _lowest(members)
        members &= members - 1


def _by_shard(work: Callable[[dict[str, list]], dict[str, list]], schema: pa.Schema) -> Callable:
    """Applies ``work`` to the columns of up to ``SHARD`` rows at a time, in order of ``conv``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for start in range(0, len(batch), SHARD):
                part = batch.slice(start, SHARD)
                if count + len(part) > SHARD:
                    yield from emit(held)
                    held, count = [], 0
                held.append(part)
                count += len(part)
        if held:
            yield from emit(held)

    def emit(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).sort_by("conv").to_pydict()
        yield from pa.table(work(rows), schema).to_batches(max_chunksize=10_000)

    return run


def _parts(rows: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {name: [] for name in ("key", "parent", "depth", "least", "members", "ends")}
    for key, parent, depth, members, ends in walk(rows["turns"]):
        for name, value in zip(out, (key, parent, depth, rows["conv"][_lowest(members)], members.bit_count(),
                                     [rows["conv"][i] for i in _places(ends)])):
            out[name].append(value)
    return out


def _sums(rows: dict[str, list]) -> dict[str, list]:
    """For each node, the leaves and the saved text that its members in this shard add to its subtree."""
    nodes = list(walk(rows["turns"]))
    at = {node[0]: i for i, node in enumerate(nodes)}
    leaves, saved = [0] * len(nodes), [0] * len(nodes)
    for i in reversed(range(len(nodes))):
        _, parent, depth, members, ends = nodes[i]
        first = _lowest(members)
        leaves[i] += sum(rows["leaf"][j] for j in _places(ends))
        if depth:
            owned = depth > len(rows["turns"][first]) - rows["owned"][first]
            saved[i] += (members.bit_count() - owned) * rows["sizes"][first][depth - 1]
            leaves[at[parent]] += leaves[i]
            saved[at[parent]] += saved[i]
    return {"key": [node[0] for node in nodes], "leaves": leaves, "saved": saved}


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at them.

    ``conversations`` has one row per conversation: a whole number as id, and its
    turns in order, an array of structs with ``role`` and ``text``.  A null role
    or text counts as empty, null turns as none.  Rows without an id are left
    out; of rows that repeat an id, one path counts.  An empty table has no nodes.

    Nodes: ``node`` (key), ``depth``, ``conv_id`` (smallest member, which names the
    node together with its depth), ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree) and
    ``saved_chars`` (characters of the subtree's turns that need no second
    computation if each prefix is computed once).  Ends: ``node`` and ``ends``,
    ascending ids; a node with many has several rows, whose ids don't interleave.

    One task holds the digests of a conversation's turns, not their texts.
    """
    sequences = _sequences(conversations, id_col, turns_col).checkpoint()
    parts = _dealt(sequences).mapInArrow(_by_shard(_parts, pa.schema([
        ("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("least", pa.int64()), ("members", pa.int64()),
        ("ends", pa.list_(pa.int64()))])), _PARTS).checkpoint()
    merged = parts.groupBy("key", "parent", "depth").agg(F.min("least").alias("least"), F.sum("members").alias("members"))
    children = merged.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("children"))
    nodes = merged.join(children, "key", "left").withColumn("children", F.coalesce("children", F.lit(0))).checkpoint()

    owners = nodes.groupBy(F.col("least").alias("conv")).agg(
        F.count("*").alias("owned"), F.count_if(F.col("children") == 0).alias("leaf"))
    shares = sequences.join(owners, "conv", "left").fillna(0, ["owned", "leaf"])
    sums = (_dealt(shares).mapInArrow(_by_shard(_sums, pa.schema([
        ("key", pa.binary()), ("leaves", pa.int64()), ("saved", pa.int64())])), "key binary, leaves long, saved long")
        .groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    above = nodes.select(F.col("key").alias("parent"), F.col("least").alias("parent_conv_id"))
    trie = nodes.join(sums, "key").join(above, "parent", "left").select(
        F.col("key").alias("node"), "depth", F.col("least").alias("conv_id"), "parent_conv_id", F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"))
    return trie, parts.where(F.size("ends") > 0).select(F.col("key").alias("node"), "ends")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 (lower-case hex) of its ids in ascending order, joined by commas.

    The lists of a node pass through one hash in turn and are never put together.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if key != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(node, state.hexdigest())])

    return (ends.repartition("node").sortWithinPartitions("node", F.element_at("ends", 1))
            .mapInArrow(digests, "node binary, sha256 string"))


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "sha256"])
