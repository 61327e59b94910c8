"""Mixing sources to target weights by a min-cost flow over membership patterns.

A document may belong to several sources.  Documents with the same set of
sources are interchangeable for the mix, so only one total per set reaches the
flow: words run from each set to the quotas of its sources, and every further
repetition of the same words costs more than the one before.  The flow says how
many words each set gives; documents are then drawn by a seeded hash until the
set's share is met.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cost per word of taking a document for the first, second and third time.
REPETITION_COSTS = (0, 1, 3)
#: Cells of the seeded draw: the share of a set is met to within one cell, then refined.
CELLS = 1 << 16


def word_count(text: Column) -> Column:
    """Words of a text: runs free of ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1),
                     most_copies: float = 3) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size.  No target exceeds ``most_copies`` times its source;
    the excess is shared out again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets = {source: 0.0 for source in order}
    open_sources, left = set(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > most_copies * sizes[s]}
        if not full:
            targets |= {s: unit * weight[s] for s in open_sources}
            break
        for source in full:
            targets[source] = float(most_copies * sizes[source])
            left -= targets[source]
        open_sources -= full
    return targets


def route(supply: list[int], members: list[list[int]], quotas: list[int],
          costs: Sequence[int] = REPETITION_COSTS) -> list[int]:
    """Words that each set of documents gives, by successive cheapest paths.

    ``supply[p]`` words may be taken once per entry of ``costs``; set ``p`` may
    serve the quotas in ``members[p]``.  As much of the quotas as can be met is
    met, at the least total cost of repetition.
    """
    start, end = len(supply) + len(quotas), len(supply) + len(quotas) + 1
    arcs: list[list[int]] = []  # from, to, free capacity, cost; arc i ^ 1 runs back

    def join(a: int, b: int, capacity: int, cost: int) -> None:
        arcs.extend(([a, b, capacity, cost], [b, a, 0, -cost]))

    for p, words in enumerate(supply):
        for cost in costs:
            join(start, p, words, cost)
        for quota in members[p]:
            join(p, len(supply) + quota, words * len(costs), 0)
    for quota, words in enumerate(quotas):
        join(len(supply) + quota, end, words, 0)
    while True:
        distance, via = [math.inf] * (end + 1), [-1] * (end + 1)
        distance[start], changed = 0, True
        while changed:
            changed = False
            for i, (a, b, free, cost) in enumerate(arcs):
                if free and distance[a] + cost < distance[b]:
                    distance[b], via[b], changed = distance[a] + cost, i, True
        if via[end] < 0:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node]][0]
        moved = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= moved
            arcs[i ^ 1][2] += moved
    given = [0] * len(supply)
    for a, b, free, _ in arcs[1::2]:
        if b == start:
            given[a] += free
    return given


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    return (docs.withColumn("_set", F.to_json(F.array_sort(F.array_distinct("sources"))))
            .withColumn("_draw", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(CELLS))))


def plan_mix(sized: DataFrame, targets: dict[str | None, float], seed: int = 0) -> DataFrame:
    """What each set of sources gives, as a small table for ``add_copies``.

    ``sized`` has one row per document: ``doc_id``, ``sources`` (an array of the
    sources it belongs to; null is a source of its own) and ``size`` in words.
    It is read several times, so pass a table that is cheap to read.  A source
    without a target gets nothing; an empty table gives an empty plan.

    Only one total per set of sources comes to the driver: sets are made of
    named sources, not of documents, so their number does not grow with the corpus.
    """
    keyed = _keyed(sized, seed)
    sets = (keyed.groupBy("_set").agg(F.first("sources").alias("sources"), F.sum("size").alias("words"))
            .orderBy("_set").collect())
    names = list(targets)
    given = route([row.words for row in sets],
                  [[i for i, name in enumerate(names) if name in row.sources] for row in sets],
                  [round(targets[name]) for name in names])
    plan = {row["_set"]: divmod(words, row.words) if row.words else (0, 0)
            for row, words in zip(sets, given)}
    cuts = _draw(keyed, {key: part for key, (_, part) in plan.items()})
    return sized.sparkSession.createDataFrame(
        [(key, whole, cuts[key]) for key, (whole, _) in plan.items()],
        "_set string, _whole int, _cuts array<struct<most: bigint, cell: bigint>>")


def add_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``: how often each document enters the mix, 0 to 3.

    Needs the columns that ``plan_mix`` reads, with the same seed, and keeps all
    others.  Rows with equal id and size are drawn alike.  The text is not shuffled.
    Documents are taken whole, so one that outweighs its source's target can leave it short.
    """
    drawn = F.exists("_cuts", lambda c: (F.col("size") <= c["most"]) & (F.col("_draw") < c["cell"]))
    return (_keyed(docs, seed).join(F.broadcast(plan), "_set", "left")
            .withColumn("copies", F.coalesce(F.col("_whole") + drawn.cast("int"), F.lit(0)))
            .drop("_set", "_draw", "_whole", "_cuts"))


def _draw(keyed: DataFrame, parts: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Per set, pairs (most, cell): documents of at most that size in lower cells are drawn.

    A pass takes whole cells while they fit.  The next one goes on from there
    with documents no larger than what is left, so that a long document at the
    border does not spoil the total.  Each pass takes a cell at least; they end when none
    fits, so what remains is less than a cell.
    """
    cuts: dict[str, list[tuple[int, int]]] = {key: [] for key in parts}
    left = {key: part for key, part in parts.items() if part}
    while left:
        need = keyed.sparkSession.createDataFrame(
            [(key, words, cuts[key][-1][1] if cuts[key] else 0) for key, words in left.items()],
            "_set string, _left bigint, _from bigint")
        cells = (keyed.join(F.broadcast(need), "_set")
                 .where((F.col("size") <= F.col("_left")) & (F.col("_draw") >= F.col("_from")))
                 .groupBy("_set", "_left", "_draw").agg(F.sum("size").alias("words")))
        taken = {row["_set"]: row for row in
                 _running_total(cells).where(F.col("upto") <= F.col("_left"))
                 .groupBy("_set").agg(F.max("_draw").alias("cell"), F.max("upto").alias("words")).collect()}
        for key, words in left.items():
            if key in taken:
                cuts[key].append((words, taken[key].cell + 1))
        left = {key: words - taken[key].words for key, words in left.items()
                if key in taken and words > taken[key].words}
    return cuts


def _running_total(cells: DataFrame) -> DataFrame:
    """``cells`` with ``upto``: the words of the set's cells up to and with this one.

    Blocks of cells are added up first, so that no task orders more than a few
    hundred rows of a set, however many documents it holds.
    """
    cells = cells.withColumn("_block", F.shiftright("_draw", 8))
    blocks = cells.groupBy("_set", "_block").agg(F.sum("words").alias("in_block"))
    before = F.sum("in_block").over(Window.partitionBy("_set").orderBy("_block")) - F.col("in_block")
    inside = F.sum("words").over(Window.partitionBy("_set", "_block").orderBy("_draw"))
    return (cells.join(blocks.withColumn("before", before).drop("in_block"), ["_set", "_block"])
            .withColumn("upto", F.col("before") + inside))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Sizes and mix of documents that have one source each, at the default weights.

    Returns ``sized`` (``doc_id``, ``sources``, ``size``, ``source_size``, ``target``) and
    the plan for ``add_copies``.  The sizes are written once and read from there.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.array(source_col).alias("sources"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    source = F.col("sources")[0]
    sizes = {row.source: row.words for row in sized.groupBy(source.alias("source")).agg(F.sum("size").alias("words")).collect()}
    targets = weighted_targets(sizes)
    totals = sized.sparkSession.createDataFrame([(name, sizes[name], target) for name, target in targets.items()],
                                                "source string, source_size bigint, target double")
    return (sized.join(F.broadcast(totals), source.eqNullSafe(F.col("source")), "left").drop("source"),
            plan_mix(sized, targets, seed))
