"""Approximate nearest neighbours by inner product, through one robustly pruned graph per shard.

Vectors are dealt to shards of bounded size.  In each shard, vectors join a
directed graph in growing batches: a greedy search from a fixed entry proposes
neighbours, and pruning keeps one only if no kept neighbour is clearly nearer to
it than the new vector is.  So edges lead in many directions, some of them far.
Queries walk the graph of every shard with a beam, in blocks, and the vectors met
there are scored anew in double precision.

One more coordinate gives all vectors of a shard the same length, so the largest
inner product is also the least distance and pruning can reason with distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, and queries compared with it in one task, on average.
SHARD = 8192
BLOCK = 8192
#: Edges that leave a vector after pruning; up to twice as many may gather in between.
DEGREE = 32
#: Vectors kept in view while neighbours are proposed, and while queries are answered.
BUILD_BEAM = 64
SEARCH_BEAM = 96
#: A neighbour is pruned if one already kept is nearer to it by this factor.
SLACK = 1.2
#: Rows worked on together, and vectors expanded for each of them in one step.
ROWS = 256
WIDTH = 4


class Graph:
    """Vectors of one shard and the edges between them; -1 fills unused places."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray):
        self.vectors, self.neighbours = _level(vectors), neighbours

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Places of the vectors that a beam search finds for each query, nearest first; -1 if there are fewer."""
        wide = np.zeros((len(queries), self.vectors.shape[1]), np.float32)
        wide[:, :queries.shape[1]] = queries
        return np.concatenate([_beam_search(self.vectors, self.neighbours, wide[i:i + ROWS], beam)[0]
                               for i in range(0, len(wide), ROWS)])


def _level(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with one more coordinate that makes them equally long."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    return np.concatenate([vectors, np.sqrt(squares.max() - squares)[:, None]], axis=1).astype(np.float32)


def _beam_search(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest vectors met on a walk from vector 0, and their inner products, best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for no vector
    seen[:, [0, -1]] = True
    found = np.full((len(queries), beam), -1, np.int32)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    found[:, 0], score[:, 0], open_[:, 0] = 0, queries @ vectors[0], True
    while open_.any():
        order = np.argsort(~open_, axis=1, kind="stable")[:, :WIDTH]  # best first, as rows are sorted
        chosen = np.where(open_[rows, order], found[rows, order], -1)
        open_[rows, order] = False
        near = np.where(chosen[:, :, None] >= 0, neighbours[chosen], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        busy = near.max(axis=0) >= 0
        near = near[:, busy]
        if not near.shape[1]:
            continue
        products = np.matmul(vectors[near], queries[:, :, None])[:, :, 0]
        products[near < 0] = -np.inf
        found, score = np.concatenate([found, near], axis=1), np.concatenate([score, products], axis=1)
        open_ = np.concatenate([open_, near >= 0], axis=1)
        best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        found, score, open_ = found[rows, best], score[rows, best], open_[rows, best]
    return found, score


def _prune(vectors: np.ndarray, places: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each of ``places`` among the candidates ``near`` (-1: none)."""
    rows = np.arange(len(places))
    near = np.sort(np.where(near == places[:, None], -1, near), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    others = vectors[near]
    length = vectors[0] @ vectors[0]
    away = length - np.matmul(others, vectors[places][:, :, None])[:, :, 0]  # half the squared distance
    away[near < 0] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    near, away, others = near[rows[:, None], order], away[rows[:, None], order], others[rows[:, None], order]
    between = length - np.matmul(others, others.transpose(0, 2, 1))
    alive = near >= 0
    kept = np.full((len(places), 2 * DEGREE), -1, np.int32)
    for i in range(DEGREE):
        pick = alive.argmax(axis=1)
        some = alive[rows, pick]
        if not some.any():
            break
        kept[:, i] = np.where(some, near[rows, pick], -1)
        alive &= SLACK ** 2 * between[rows, pick] > away
        alive[rows, pick] = False
    return kept


def _link_back(vectors: np.ndarray, neighbours: np.ndarray, places: np.ndarray) -> None:
    """Give the new neighbours of ``places`` an edge back; who has too many edges is pruned."""
    to, fro = neighbours[places, :DEGREE].ravel(), np.repeat(places, DEGREE)
    order = np.argsort(to, kind="stable")
    to, fro = to[order], fro[order]
    to, fro = to[to >= 0], fro[to >= 0]
    while len(to):
        targets, first = np.unique(to, return_index=True)
        rank = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
        free = 2 * DEGREE - (neighbours[to] >= 0).sum(axis=1)
        fits = rank < free
        neighbours[to[fits], 2 * DEGREE - free[fits] + rank[fits]] = fro[fits]
        full = targets[(neighbours[targets] >= 0).all(axis=1)]
        for i in range(0, len(full), ROWS):
            part = full[i:i + ROWS]
            neighbours[part] = _prune(vectors, part, neighbours[part])
        to, fro = to[~fits], fro[~fits]


def build_graph(vectors: np.ndarray) -> Graph:
    """The graph over the rows of ``vectors``; the first row is the entry."""
    wide = _level(vectors)
    neighbours = np.full((len(wide), 2 * DEGREE), -1, np.int32)
    done = 1
    while done < len(wide):
        places = np.arange(done, min(len(wide), done + min(done, ROWS)))
        found, _ = _beam_search(wide[:done], neighbours[:done], wide[places], BUILD_BEAM)
        neighbours[places] = _prune(wide, places, found)
        _link_back(wide, neighbours, places)
        done += len(places)
    return Graph(vectors, neighbours)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _index_shard(rows: pa.Table) -> pa.Table:
    """One row with the graph over the vectors of a shard, which joined it in random order."""
    rows = rows.sort_by("least")
    rows = rows.take(np.random.default_rng(len(rows)).permutation(len(rows)))
    vectors = _matrix(rows["vector"])
    return pa.table({
        "size": rows["size"][:1], "shard": rows["shard"][:1], "ids": pa.array([rows["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": [vectors.tobytes()], "neighbours": [build_graph(vectors).neighbours.tobytes()]})


def _searcher(k: int, beam: int, kind: str):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            asked = _matrix(queries["vector"])
            vectors = np.frombuffer(index["vectors"][0].as_py(), kind).reshape(-1, asked.shape[1])
            graph = Graph(vectors, np.frombuffer(index["neighbours"][0].as_py(), np.int32).reshape(len(vectors), -1))
            ids = index["ids"][0].values
            starts, ids = ids.offsets.to_numpy(), ids.flatten().to_numpy()
            for query, vector, found in zip(queries["query_id"].to_pylist(), asked.astype(np.float64), graph.search(asked, beam)):
                found = found[found >= 0]
                score = vectors[found].astype(np.float64) @ vector
                if len(found) > k + 1:
                    best = score >= -np.partition(-score, k)[k]
                    found, score = found[best], score[best]
                counts = starts[found + 1] - starts[found]
                own = np.concatenate([ids[a:b] for a, b in zip(starts[found], starts[found + 1])])
                score = np.repeat(score, counts)[own != query]
                own = own[own != query]
                order = np.lexsort((own, -score))[:k]
                hits["query_id"].append(np.full(len(order), query))
                hits["vec_id"].append(own[order])
                hits["score"].append(score[order])
        return pa.table({name: pa.array(np.concatenate(parts) if parts else [], pa.float64() if name == "score" else pa.int64())
                         for name, parts in hits.items()})

    return search


def nearest_by_graph(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as far as the graphs lead to them.

    Both tables have a whole number as id and an array of floats or doubles.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product
    in double precision; ties go to the smaller id, and a query never finds its own.
    Fewer candidates give fewer rows.

    Rows without an id, and vectors that are null, all zero, or hold a null or a
    value that isn't finite, take no part.  If an id repeats, its least vector
    counts.  Vectors of different length don't meet.  Equal vectors share one
    place in the graph, with their ``k + 1`` smallest ids: a larger one can't be
    among the ``k`` nearest.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: F.abs(x) < float("inf")) & F.exists(value, lambda x: x != 0)
    usable_rows = lambda rows: (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                                .where(F.col("id").isNotNull() & usable).groupBy("id").agg(F.min("vector").alias("vector")))
    shards, blocks = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, SHARD), (queries, BLOCK)))
    kind = vectors.schema[vector_col].dataType.elementType
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (usable_rows(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.collect_list("id").alias("ids")))
    index = (distinct.select("vector", "ids", F.array_min("ids").alias("least"), F.size("vector").alias("size"),
                             F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
             .groupBy("size", "shard").applyInArrow(
                 _index_shard, "size int, shard int, ids array<array<long>>, vectors binary, neighbours binary").checkpoint())
    asked = usable_rows(queries).select(
        F.col("id").alias("query_id"), F.col("vector").cast(f"array<{kind.simpleString()}>").alias("vector"), F.size("vector").alias("size"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each(shards).alias("shard"))
    keys = ["size", "shard", "block"]
    hits = (index.withColumn("block", each(blocks)).groupBy(keys).cogroup(asked.groupBy(keys))
            .applyInArrow(_searcher(k, beam, "f8" if kind.simpleString() == "double" else "f4"),
                          "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
