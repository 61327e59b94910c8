"""Document operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orrery.llm import decontamination, language_id, mixing, packing, perplexity, quality_rules, simhash
from orrery.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, copies string"
LONG = "lorem ipsum dolor sit amet " * 9000


def documents(spark, texts, lang="en"):
    """Rows with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, f"s{i % 3}", 0, "own", "own") for i, text in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " \n\t ", "a", "Ünï  çödé\r\n x ", "same words here again", "same words here again", "😀 #1 ...", LONG]


def test_packing_round_trip(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = packing.pack_documents(docs.union(docs.limit(4)), context_length=64, block_rows=8).collect()
    tokenizer = packing.tokenizer(packing.default_vocabulary())
    pieces = {}
    for row in rows:
        ids = np.frombuffer(row.ids, tokenizer.dtype)
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens <= 64
        assert (ids[row.n_tokens:] == tokenizer.end_of_text).all()
        assert row.position_resets == [cut for cut in row.cu_seqlens if cut < 64]
        for doc_id, offset, start, end in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            pieces.setdefault(doc_id, {})[offset] = ids[start:end]
    texts = {i: tokenizer.decode(np.concatenate([p for _, p in sorted(parts.items())])) for i, parts in pieces.items()}
    assert texts == {i: text for i, text in enumerate(ODD_TEXTS) if text}
    assert len({row.pack_id for row in rows}) == len(rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_remembered_words_give_the_ids_of_the_whole_text():
    tokenizer = packing.Tokenizer(packing.default_vocabulary())
    draw = random.Random(1)
    for _ in range(500):
        text = "".join(draw.choice(["word", "It's", " ", " ", "  ", "\n", "\t", ".", "é", "12", "'s", " "]) for _ in range(30))
        assert np.frombuffer(tokenizer.encode(text), tokenizer.dtype).tolist() == tokenizer.encoding.encode_ordinary(text)


def test_best_fit_decreasing_takes_the_fullest_row():
    draw = random.Random(2)
    lengths = [draw.randint(1, 50) for _ in range(300)]
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, space in enumerate(free) if space >= length]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= length
        else:
            free.append(50 - length)
    rows = packing.best_fit_decreasing(lengths, 50)
    assert sorted(itertools.chain(*rows)) == list(range(300))
    assert sorted(50 - sum(lengths[i] for i in row) for row in rows) == sorted(free)


def test_targets_and_route():
    assert mixing.weighted_targets({"a": 10, "b": 90, None: 100}) == pytest.approx({"a": 30, "b": 340 / 3, None: 170 / 3})
    assert mixing.weighted_targets({}) == {}
    # words that both sources hold go where they save a repetition
    assert mixing.route([100, 100, 50], [[0], [1], [0, 1]], [150, 100]) == [100, 100, 50]


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(3)
    docs = documents(spark, [" ".join("w" * draw.randint(1, 60)) for _ in range(600)] + ODD_TEXTS[:-1])
    sized, plan = mixing.mix_sources(docs, seed=5)
    rows = mixing.add_copies(sized, plan, 5).collect()
    assert len(rows) == 608 and all(0 <= row.copies <= 3 for row in rows)
    for source in {row.sources[0] for row in rows}:
        own = [row for row in rows if row.sources[0] == source]
        assert sum(row.size * row.copies for row in own) == pytest.approx(own[0].target, rel=0.01)
    again = mixing.add_copies(sized, mixing.plan_mix(sized, {s: t for s, t in {(r.sources[0], r.target) for r in rows}}, 5), 5)
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(r.doc_id, r.copies) for r in rows}
    sized, plan = mixing.mix_sources(docs.limit(0))
    assert mixing.add_copies(sized, plan).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    base = [draw.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(draw.randint(0, 99)) for _ in range(400)]
    near = [" ".join("Changed" if draw.random() < 0.004 else w for w in base) for _ in range(40)]
    texts = ODD_TEXTS + near + [" ".join(draw.sample(base, 30)) for _ in range(40)]
    prints = [brute_fingerprint(text) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                root[i] = root[j] = min(root[i], root[j])
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{prints[i]:016x}", root[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(documents(spark, texts).union(documents(spark, texts[:3])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns[-1] == "copies"


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_sliced_groups_equal_brute_force(radius):
    draw = np.random.default_rng(radius)
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 63, 150), 1 << draw.integers(0, 63, 200) | 1 << draw.integers(0, 63, 200)]))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= radius
    root = np.arange(len(prints))
    for _ in prints:
        root = np.where(near, root[None], len(prints)).min(axis=1)
    assert (simhash.link_group(prints, radius) == root).all()


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)
    prints = spark.createDataFrame([((1 << i) | (1 << j),) for i, j in itertools.combinations(range(20), 2)], "fingerprint long")
    roots = connected_components(simhash.fingerprint_links(prints, 4))
    assert {row.root for row in roots.collect()} == {3} and roots.count() == 189


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "node long, low long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 99)}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("table_words", [15, 10_000])
def test_benchmark_hits_equal_brute_force(spark, table_words):
    draw = random.Random(6)
    words = lambda n: " ".join(draw.choice("The of-a tree né".split(" ")) for _ in range(n))
    items = [(1, words(14)), (10, words(12)), (2, "Tree, tree"), (3, ""), (4, None), (2, words(11))]
    texts = ODD_TEXTS + [words(60) for _ in range(60)] + [f"x {items[0][1]} y" for _ in range(2)]
    split = decontamination.split_words
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = split((text or "").encode()), set(), set()
        for item_id, item in items:
            pattern = split((item or "").encode())
            size = min(10, len(pattern))
            for at in range(len(pattern) - size + 1) if size else ():
                for start in range(len(own) - size + 1):
                    if own[start:start + size] == pattern[at:at + size]:
                        hit |= set(range(start, start + size))
                        found.add(str(item_id))
        expected[i] = len(own), len(hit), sorted(found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(documents(spark, texts), benchmark, table_words=table_words)
    rows = found.select("doc_id", "found.*", decontamination.hit_words().alias("n")).collect()
    assert {r.doc_id: (r.n_words, r.n, r["items"]) for r in rows} == expected
    assert expected[len(texts) - 1][1] >= 14
    nothing = decontamination.benchmark_hits(documents(spark, texts), benchmark.limit(0))
    assert nothing.where(F.size("found.spans") > 0).count() == 0


#: Invented words of two made-up languages.
TONGUES = {"aa": ["kora", "belu", "tami", "soreka", "luma"], "bb": ["strizt", "gnurk", "wolft", "kraszt", "pfung"]}


def tongue_texts(seed, n=60):
    draw = random.Random(seed)
    return [(lang, " ".join("".join(draw.choices(words, k=draw.randint(1, 2))) for _ in range(25)))
            for lang, words in TONGUES.items() for _ in range(n)]


def test_language_of_held_out_texts(spark):
    train = spark.createDataFrame(tongue_texts(1) + [(None, "x"), ("aa", None)], "lang string, text string")
    model = language_id.fit_languages(train, rounds=2)
    test = spark.createDataFrame(tongue_texts(2) + [("und", t) for t in (None, "", "12 !?")], "lang string, text string")
    rows = test.select("lang", language_id.predict_language(F.col("text"), model).alias("p")).collect()
    assert all(row.p.lang == row.lang and 0 <= row.p.score <= 1 for row in rows)
    odd = documents(spark, ODD_TEXTS).select(language_id.predict_language(F.col("text"), model).alias("p"))
    assert {row.p.lang for row in odd.collect()} <= {"aa", "bb", "und"}
    nothing = language_id.fit_languages(train.limit(0))
    assert test.select(language_id.predict_language(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_word_score_sums_all_segmentations():
    path = language_id.default_vocabulary()
    keys, _ = language_id.read_pieces(path)
    chances = np.random.default_rng(1).random((len(keys), 1)) / 10
    model = language_id.PieceModel(path, chances)
    chance = {int(key): p for key, p in zip(keys, chances[:, 0])}
    word = b" there"
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        total += np.prod([chance.get(language_id.piece_key(word[a:b]), 0.0) for a, b in zip([0, *ends], ends)])
    assert model.score([word[1:]])[0, 0] == pytest.approx(np.log(total))


def test_long_words_and_rare_characters_keep_all_segmentations(monkeypatch):
    path = language_id.default_vocabulary()
    n = len(language_id.read_pieces(path)[0])
    model = language_id.PieceModel(path, np.random.default_rng(2).random((n, 2)) / n)
    words = [text.encode() for text in ("international" * 9, "ꙮ𒀀𐎠" * 60, "漢字かな交じり文" * 30, "a" * 3000, "ab")]
    counts = np.array([2.0, 1.0, 1.0, 3.0, 5.0])
    cut = model.score(words), model.expected_pieces(words, counts, 1)
    monkeypatch.setattr(language_id, "LONG_WORD", 10**9)
    assert np.isfinite(cut[0]).all()
    assert cut[0] == pytest.approx(model.score(words))
    assert cut[1] == pytest.approx(model.expected_pieces(words, counts, 1))
    # the pieces of a word add up to its bytes
    sizes = {language_id.piece_key(bytes([byte])): 1 for byte in range(256)}
    single = language_id.PieceModel(path, np.array([[1 / 256 if int(key) in sizes else 0.0] for key in language_id.read_pieces(path)[0]]))
    assert single.expected_pieces(words, counts, 0).sum() == pytest.approx(((np.array(list(map(len, words))) + 1) * counts).sum())


def test_rare_characters_do_not_turn_the_language(spark):
    model = language_id.fit_languages(spark.createDataFrame(tongue_texts(1), "lang string, text string"), rounds=2)
    texts = documents(spark, ["kora belu tami soreka ꙮ𒀀𐎠𐤀𐡀ꙮ𒀀𐎠𐤀𐡀ꙮ𒀀𐎠 luma kora", "ꙮ𒀀𐎠𐤀𐡀" * 400])
    rows = [r.p for r in texts.select(language_id.predict_language(F.col("text"), model).alias("p")).collect()]
    assert rows[0].lang == "aa" and all(0 <= row.score <= 1 for row in rows)


def test_perplexity_model(spark):
    texts = [text for lang, text in tongue_texts(3, 120) if lang == "aa"]
    docs = documents(spark, texts + ["#q$x &&& zz!! |" * 5] * 3 + ODD_TEXTS)
    model = perplexity.fit_model(docs.limit(len(texts)), order=4)
    grams = {r.gram: r.p for r in model.grams.collect()}
    contexts = {r.context: r.weight for r in model.contexts.collect()}

    def probability(gram):
        if gram in grams or not gram:
            return grams.get(gram, model.floor)
        return contexts.get(gram[:-1], 1.0) * probability(gram[1:])

    symbols = [gram for gram in grams if len(gram) == 1]
    for context in ("", "k", "or", "\x02", "uma"):
        assert sum(probability(context + c) for c in symbols) + probability(context + "☃") == pytest.approx(1)
    scored = docs.select("text", perplexity.log_probability(F.col("text"), model, 4).alias("p")).collect()
    assert [r.p for r in scored] == pytest.approx(
        [sum(math.log(probability(gram)) for gram in perplexity.text_grams(r.text or "", 4)) for r in scored])
    whole, parts = (docs.select(perplexity.log_probability(F.col("text"), model, 4, rows).alias("p")).collect() for rows in (10**6, 300))
    assert [r.p for r in whole] == pytest.approx([r.p for r in parts])
    judged = {r.doc_id: r for r in perplexity.judge_perplexity(docs, docs.where(f"doc_id < {len(texts)}").select("doc_id")).collect()}
    assert sum(judged[i].kept for i in range(len(texts))) > 0.95 * len(texts)
    assert not any(judged[len(texts) + i].kept for i in range(6)) and judged[len(texts) + 3].perplexity is None


def test_perplexity_sees_order_and_repetition_of_words(spark):
    good = "the old tree stood by the river and nobody knew how old it was"
    words = good.split()
    docs = documents(spark, [good] * 20 + [" ".join(words[::-1]), "the " * len(words)])
    model = perplexity.fit_model(docs.limit(20))
    scores = [r.p for r in docs.select(F.round(perplexity.log_probability(F.col("text"), model), 6).alias("p")).collect()]
    assert scores[0] > scores[20] + 10 and scores[0] > scores[21] + 10


def test_text_counts():
    text = "a b c\na b c\n\n \nx #1 <b> a b c"
    assert quality_rules.text_stats(text) == {"n_words": 12, "word_chars": 15, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 9}
    assert set(quality_rules.text_stats(None).values()) == {0}
    draw = random.Random(8)
    for _ in range(200):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_labels_are_the_most_likely_ones():
    draw = np.random.default_rng(9)
    for _ in range(30):
        model = quality_rules.LineLabeller(draw.normal(size=quality_rules.N_FEATURES), draw.normal(size=(2, 2)))
        features = draw.random((7, quality_rules.N_FEATURES))
        score = lambda y: sum(features[i] @ model.weights for i in range(7) if y[i]) + sum(model.transitions[a, b] for a, b in zip(y, y[1:]))
        assert quality_rules.decode_labels(features, model).astype(int).tolist() == list(max(itertools.product([0, 1], repeat=7), key=score))


def test_labeller_tells_boilerplate(spark):
    good = "The tree stood by the river and its leaves were green.\nNobody knew how old it was, but it was tall."
    bad = "HOME!! | LOGIN!! | CART!!\nSHOP!! $$$ | NEW!! ###"
    docs = documents(spark, [good, bad] * 40 + ODD_TEXTS)
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 60")
    model = quality_rules.train_labeller(docs, labels)
    rows = docs.select("doc_id", quality_rules.judge_text(F.col("text"), model).alias("j")).orderBy("doc_id").collect()
    assert [row.j.content_share for row in rows[:80]] == [1.0, 0.0] * 40 and rows[80].j.content_share == 0
    assert quality_rules.train_labeller(docs, labels.limit(0)).weights.any() == 0


def test_long_texts_train_with_lines_from_all_over():
    short = "\n".join(f"line {i}." for i in range(40))
    assert [len(run) for run in quality_rules.line_runs(short, 10)] == [40] and quality_rules.line_runs(" ", 10) == []
    seen = set()
    for seed in range(60):
        # the first half are sentences, the second half shouts
        text = "\n".join([f"text {seed} has its own line {i}." for i in range(500)] + [f"BUY {seed} NOW {i}" for i in range(503)])
        runs = quality_rules.line_runs(text, 10)
        assert [len(run) for run in runs] == [10] * 4
        seen |= {bool(run[-1, 3]) for run in runs}
    assert seen == {True, False}


def test_draw_goes_on_until_no_document_fits(spark):
    sizes = [2 ** i for i in range(12)] * 2
    sized = spark.createDataFrame([(i, ["a"], size) for i, size in enumerate(sizes)], "doc_id long, sources array<string>, size long")
    for target in (1, 777, 4095, 5000, 8190):
        rows = mixing.add_copies(sized, mixing.plan_mix(sized, {"a": float(target)})).collect()
        left = target - sum(row["size"] * row.copies for row in rows)
        assert left >= 0 and not any(row["size"] <= left and row.copies == 0 for row in rows)
