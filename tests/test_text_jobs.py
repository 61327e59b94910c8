"""Corpus and prompt jobs against DuckDB statements, goldens and brute force."""

import os

import pytest

from orrery.functions import text as TX
from orrery.operators import text as T
from orrery.plans import text as J
from orrery.plans import text_sql as Q
from tests.support import assert_same_rows, data_root, duck, duck_rows, spark_rows

CASES = [
    (J.tokenize_corpus_job, Q.TOKENIZE_CORPUS_SQL),
    (J.word_vocabulary_job, Q.WORD_VOCABULARY_SQL),
    (J.char_vocabulary_job, Q.CHAR_VOCABULARY_SQL),
    (J.non_letter_chars_job, Q.NON_LETTER_CHARS_SQL),
    (J.corpus_stats_job, Q.CORPUS_STATS_SQL),
    (J.word_sequence_examples_job, Q.WORD_SEQUENCE_EXAMPLES_SQL),
    (J.char_sequence_examples_job, Q.CHAR_SEQUENCE_EXAMPLES_SQL),
    (J.tokenize_prompts_job, Q.TOKENIZE_PROMPTS_SQL),
    (J.pad_prompt_context_job, Q.PAD_PROMPT_CONTEXT_SQL),
    (J.compare_tokenizers_job, Q.COMPARE_TOKENIZERS_SQL),
    (J.ngram_model_job, Q.NGRAM_MODEL_SQL),
    (J.ngram_cross_entropy_job, Q.NGRAM_CROSS_ENTROPY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr.alias("r")).first().r


def test_tokenizer_goldens(spark):
    # Invented lines in the style of a play script.
    assert _one(spark, TX.corpus_tokens("t"), "Ora:\nWait, wait.\n\nNext") == \
        ["Ora", ":", "\n", "Wait", ",", "wait", ".", "\n\n", "Next"]
    assert _one(spark, TX.corpus_tokens("t"), "") == [""]
    assert _one(spark, TX.prompt_tokens("t"), "Hello, my name is Quill") == \
        ["Hello", ",", "my", "name", "is", "Quill"]
    assert _one(spark, TX.prompt_tokens("t"), "a\nb") == ["a", "\nb"]
    words = TX.prompt_tokens("t")
    assert _one(spark, TX.pad_context(words, 10), "Hello my name is Quill") == \
        ["\n"] * 5 + ["Hello", "my", "name", "is", "Quill"]
    assert _one(spark, TX.pad_context(words, 3), "Hello my name is Quill") == ["name", "is", "Quill"]
    assert _one(spark, TX.detokenize(TX.corpus_tokens("t")), "Ora:\nWait, wait. Go") == "Ora:\nWait, wait. Go"


def test_char_windows_golden(spark):
    docs = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    vocab = T.char_vocabulary(docs)
    ids = {r.token: r.token_id for r in vocab.collect()}
    rows = sorted(T.char_sequence_examples(docs, 3, vocab).collect())
    assert [(r.pos, r.context, r.target) for r in rows] == [
        (0, [ids["\n"], ids["a"], ids["b"]], ids["c"]),
        (1, [ids["a"], ids["b"], ids["c"]], ids["d"]),
    ]


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_word_golden_and_brute_force(spark):
    vocab = spark.createDataFrame([("ROMEO",), ("RO",), ("JULIET",), ("rome",)], "token string")
    words = spark.createDataFrame([("ROME",)], "word string")
    assert T.nearest_words(words, vocab).first().nearest == "ROMEO"
    empty = spark.createDataFrame([], "token string")
    r = T.nearest_words(words, empty).first()
    assert (r.nearest, r.distance) == ("\n", None)
    # Odd words, including one far longer than any token and a tie.
    toks = ["ab", "ac", "hello", "world", "x", "", "ünï", "longishword"]
    ws = ["aa", "helo", "wrld", "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz", "uni", "q"]
    got = {r.word: (r.nearest, r.distance) for r in T.nearest_words(
        spark.createDataFrame([(w,) for w in ws], "word string"),
        spark.createDataFrame([(t,) for t in toks], "token string")).collect()}
    for w in ws:
        best = min((_levenshtein(w, t), t) for t in toks)
        assert got[w] == (best[1], best[0])


def test_repair_prompts_golden(spark):
    vocab = spark.createDataFrame([("\n",), ("PARIS",), ("hell",)], "token string")
    ctx = spark.createDataFrame([(1, "CORIS hello")], "prompt_id long, prompt string").select(
        "prompt_id", TX.pad_context(TX.prompt_tokens("prompt"), 5).alias("context"))
    r = J.repair_contexts(ctx, vocab).first()
    assert r.context == ["\n", "\n", "\n", "PARIS", "hell"]
    assert r.n_replaced == 2


def test_shuffle_batches_laws(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    a = J.shuffle_batches_job(spark, data_dir, batch_size=7).cache()
    n = J.word_sequence_examples_job(spark, data_dir).count()
    for epoch in (0, 1):
        rows = a.where(f"epoch = {epoch}").collect()
        assert len(rows) == n
        assert sorted(r.batch * 7 + r.slot for r in rows) == list(range(n))
    b = J.shuffle_batches_job(spark, data_dir, batch_size=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_decode_round_trip(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    dec = {(r.doc_id, r.pos): r.text for r in J.decode_sequences_job(spark, data_dir).collect()}
    toks = {}
    for r in J.tokenize_corpus_job(spark, data_dir).collect():
        toks.setdefault(r.doc_id, {})[r.pos] = r.token
    for (doc, pos), text in list(dec.items())[:200]:
        words = [toks[doc][p] for p in range(pos, pos + 11)]
        joined = " ".join(words)
        for m in TX.MARKS:
            joined = joined.replace(" " + m, m)
        assert text == joined.replace("\n ", "\n")


def test_id_lookup_paths_agree(spark):
    d = os.path.join(data_root(), "odd")
    docs = J._docs(spark, d)
    vocab = T.word_vocabulary(docs).cache()
    arrays = T.doc_token_arrays(docs)
    by_map = sorted(T.ids_of_arrays(arrays, vocab).collect())
    by_join = sorted(T.ids_of_arrays(arrays, vocab, max_broadcast=0).collect())
    assert by_map == by_join


def test_read_corpus_keeps_newlines(spark):
    import tempfile

    from orrery.sources.text_files import read_corpus

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up two-speech script.
    text = "ORA:\nWait, wait.\n\nNEXT:\nGo.\n"
    with open(os.path.join(folder, "play.txt"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_corpus(spark, folder).collect()
    assert len(rows) == 1 and rows[0].text == text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_and_decoding_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck(d)
    assert_same_rows(spark_rows(J.shuffle_batches_job(spark, d)), duck_rows(con, Q.SHUFFLE_BATCHES_SQL))
    assert_same_rows(spark_rows(J.decode_sequences_job(spark, d)), duck_rows(con, Q.DECODE_SEQUENCES_SQL))
