"""Prefix tries, vector graphs and collocations against brute force, on small rows made up for the test."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from orrery.llm import collocations, prefix_trie, vector_graph

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, key string, parent int"


def brute_trie(paths):
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    rows = []
    for top, convs in members.items():
        below = [p for p in members if p[:len(top)] == top]
        children = [p for p in below if len(p) == len(top) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) == len(p) + 1 for q in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(top))
        rows.append((len(top), min(convs), min(members[top[:-1]]) if top else None, len(convs), len(children), len(leaves),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "hi", "hi there", "né \U0001f600"]))
    paths = {i: [turn() for _ in range(draw.randrange(5))] for i in range(60)} | {i: [("user", "same")] * 9 for i in range(100, 130)}
    rows = [(i, path, "x", 1) for i, path in paths.items()]
    rows += [(100, [("user", "same")] * 9, "y", 2), (None, [("user", "lost")], "z", 3)]  # a repeated row, and one without an id
    rows[0] = (0, None, "x", 1)
    paths[0] = []
    trie, ends = prefix_trie.conversation_trie(spark.createDataFrame(rows, CONVERSATIONS))
    got = trie.join(prefix_trie.digest_ends(ends), "node", "left").drop("node")
    assert sorted(map(tuple, got.collect()), key=str) == brute_trie(paths)


def test_trie_of_nulls_and_of_nothing(spark):
    trie, _ = prefix_trie.conversation_trie(spark.createDataFrame([(1, [(None, None), None], "", 0), (2, [("", "")], "", 0)], CONVERSATIONS))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in trie.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    trie, ends = prefix_trie.conversation_trie(spark.createDataFrame([], CONVERSATIONS))
    assert trie.count() == ends.count() == 0


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_graph, "SHARD", 400)
    monkeypatch.setattr(vector_graph, "BLOCK", 20)
    vectors = np.random.default_rng(3).normal(size=(900, 16)).astype("f4").astype(float)
    vectors[100:160] = vectors[7]  # copies: ties go to the smaller id
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 2.0], []]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows + rows[:40] + [(None, [1.0] * 16, 1)], f"vec_id long, embedding array<{kind}>, shard int")
    found = {}
    for r in vector_graph.nearest_by_graph(table, table.where("vec_id % 9 = 7"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = []
    for query in range(7, 900, 9):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits.append(len({i for i, _ in found[query]} & set(best)) / 10)
        assert [s for _, s in found[query]] == pytest.approx([scores[i] for i, _ in found[query]]) and len(found[query]) == 10
    assert np.mean(hits) > 0.97 and [i for i, _ in found[7]] == list(range(100, 110))
    assert set(found) == set(range(7, 900, 9))  # the short vector 1005 would be a query of the next size, but has no one to meet


def test_nearest_vectors_of_few_and_of_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 5.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_graph.nearest_by_graph(table, table).orderBy("query_id").collect()] == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert vector_graph.nearest_by_graph(table.where("vec_id > 5"), table).count() == 0


def brute_phrases(texts, least):
    found, total = {}, Counter()
    for lang, text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.setdefault(lang or "und", Counter()).update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    rows = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if frequent[p[i:i + n]] == a}
        ranked = sorted((-min(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]) for k in range(1, len(p))), -a, " ".join(p).encode())
                        for p, a in frequent.items() if p not in inner)
        rows += [(lang, i, p.decode(), -a, -score) for i, (score, a, p) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize("limits", [{}, {"TRIE_PHRASES": 20, "WORDS_AT_ONCE": 4, "POSITIONS": 50}])
def test_collocations_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    draw = random.Random(2)
    texts = [(draw.choice(["en", "de", None]), "".join(
        draw.choice(["The", "old", "é", "x\x1cy", "tree "]) + draw.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(draw.randrange(60))))
        for _ in range(50)] + [("en", None), ("fr", ""), ("fr", " . ")]
    table = spark.createDataFrame([(*t, 1, "w") for t in texts], "lang string, text string, n int, word string")
    got = collocations.collocations(table, least=6, top=10**6)
    assert sorted((r.lang, r.rank, r.phrase, r.a, r.score) for r in got.collect()) == brute_phrases(texts, 6)


def test_collocations_of_nothing(spark):
    table = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert collocations.collocations(table).count() == collocations.collocations(table.where("lang is null")).count() == 0
