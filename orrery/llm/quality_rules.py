"""Quality rules: a few counts, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field labels the lines of a text together: how
a line looks counts, and so does what its neighbours are.  The most likely
labelling is decoded by dynamic programming, and a text is kept if enough of it is content.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Columns of ``line_features``.
N_FEATURES = 11
#: A text is kept if at least this part of it is content.
LEAST_CONTENT = 0.5
_SPACE = " \t\n\r\x0b\x0c"
_SENTENCE_END = re.compile(r"[.!?…:;][\"'”’)\]]*$")
_DOUBLED_MARK = re.compile(r"([!?#*$%&|=_~-])\1")
_NOTICE = re.compile(r"\b(?:all rights reserved|click here|cookies?|copyright|licen[cs]ed?|log ?in|privacy policy|sign up|"
                     r"subscribe|terms of (?:use|service))\b|©", re.I)
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class LineLabeller(NamedTuple):
    """Weights of the label "content" against "boilerplate"."""

    weights: np.ndarray
    #: transitions[a, b]: score of label b after label a; 1 is content
    transitions: np.ndarray


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    place: dict[bytes, int] = {}
    ids = np.array([place.setdefault(word, len(place)) for word in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(place) + ids[1:], return_inverse=True)
    _, window, counts = np.unique(pairs[:-1] * len(place) + ids[2:], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[i:len(words) - 2 + i] |= counts[window] > 1
    return int(repeated.sum())


def text_lines(text: str) -> list[str]:
    """Lines of a text that hold a word."""
    return [line for line in text.split("\n") if line.strip(_SPACE)]


def text_stats(text: str | None) -> dict[str, int]:
    """The counts behind the base rules; words end at ASCII white space."""
    text = text or ""
    words, lines = text.encode().split(), text_lines(text)
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, _SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words)}


def line_features(lines: list[str]) -> np.ndarray:
    """What the labeller sees of each line, every value from 0 to 1."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        letters = sum(map(str.isalpha, line))
        capitals = sum(map(str.isupper, line))
        rows.append((1.0, sum(map(line.count, SYMBOLS)) > 0.02 * len(line), letters < 0.6 * len(line),
                     capitals > 0.5 * max(1, letters), len(set(words)) < 0.5 * len(words), len(words) < 4,
                     len(words) > 12, bool(_SENTENCE_END.search(line)), len(_DOUBLED_MARK.findall(line)) > 1 + len(words) // 20,
                     bool(_NOTICE.search(line)), line in seen))
        seen.add(line)
    return np.array(rows, np.float64).reshape(len(lines), N_FEATURES)


def decode_labels(features: np.ndarray, model: LineLabeller) -> np.ndarray:
    """The most likely labels of a text's lines together: True for content."""
    content = features @ model.weights
    stay = model.transitions.tolist()
    best, back = [0.0, 0.0], []
    for i, gain in enumerate(content.tolist()):
        if i:
            from_content = [best[1] + stay[1][label] > best[0] + stay[0][label] for label in (0, 1)]
            back.append(from_content)
            best = [best[from_content[label]] + stay[from_content[label]][label] for label in (0, 1)]
        best[1] += gain
    labels = [best[1] > best[0]]
    for from_content in reversed(back):
        labels.append(from_content[labels[-1]])
    return np.array(labels[::-1] if len(content) else [], bool)


def _log_add(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis)
    return top + np.log(np.exp(a - np.expand_dims(top, axis)).sum(axis=axis))


def fit_labeller(texts: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.1,
                 penalty: float = 1e-3) -> LineLabeller:
    """Fit the weights to texts (line features, label of all lines) by gradient ascent on the likelihood.

    The texts are run through together, line by line, the longest first.
    """
    texts = sorted((text for text in texts if len(text[0])), key=lambda text: -len(text[0]))
    if not texts:
        return LineLabeller(np.zeros(N_FEATURES), np.zeros((2, 2)))
    lengths = np.array([len(features) for features, _ in texts])
    labels = np.array([label for _, label in texts])
    active = [int((lengths > t).sum()) for t in range(lengths[0])]
    at = [np.stack([features[t] for features, _ in texts[:n]]) for t, n in enumerate(active)]
    n_lines = lengths.sum()
    seen = sum(f[labels[:n] == 1].sum(axis=0) for f, n in zip(at, active))
    followed = np.array([[(lengths[labels == a] - 1).sum() if a == b else 0 for b in (0, 1)] for a in (0, 1)])
    parameters = np.zeros(N_FEATURES + 4)
    momentum, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, transitions = parameters[:-4], parameters[-4:].reshape(2, 2)
        score = [np.stack([np.zeros(n), f @ weights], axis=1) for f, n in zip(at, active)]
        forward = [score[0]]
        for t, n in enumerate(active[1:], 1):
            forward.append(score[t] + _log_add(forward[-1][:n, :, None] + transitions, 1))
        backward = np.zeros((active[-1], 2))
        total = np.concatenate([_log_add(forward[t][active[t + 1] if t + 1 < len(active) else 0:], 1)
                                for t in reversed(range(len(active)))])
        expected, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
        for t in reversed(range(len(active))):
            n = active[t]
            if len(backward) < n:
                backward = np.vstack([backward, np.zeros((n - len(backward), 2))])
            chance = np.exp(forward[t] + backward - total[:n, None])
            expected += chance[:, 1] @ at[t]
            if t:
                ahead = transitions + (score[t] + backward)[:, None, :]
                moves += np.exp(forward[t - 1][:n, :, None] + ahead - total[:n, None, None]).sum(axis=0)
                backward = _log_add(ahead, 2)
        gradient = np.concatenate([seen - expected, (followed - moves).ravel()]) / n_lines - penalty * parameters
        momentum = 0.9 * momentum + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        parameters = parameters + rate * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineLabeller(parameters[:-4], parameters[-4:].reshape(2, 2))


def train_labeller(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   good_col: str = "quality", texts_per_class: int = 1000, lines_per_run: int = 50) -> LineLabeller:
    """Fit the labeller on about ``texts_per_class`` good and as many bad texts.

    A text passes its own label on to its lines; what good and bad texts have in
    common evens out.  A text of more than four times ``lines_per_run`` lines adds four runs of
    that many lines, drawn from all of it.
    Rows without text or label are left out; without labels no line counts as content
    for sure, and ``content_share`` keeps every text.
    """
    labelled = labels.select(id_col, F.col(good_col).alias("good")).dropna().distinct()
    sizes = {row.good: row["count"] for row in labelled.groupBy("good").count().collect()}
    share = F.coalesce(*(F.when(F.col("good") == good, F.lit(min(1.0, texts_per_class / n))) for good, n in sizes.items()),
                       F.lit(0.0))
    drawn = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col)
            .select("good", F.explode(_runs_udf(lines_per_run)("text")).alias("features")).collect())
    return fit_labeller([(np.array(row.features).reshape(-1, N_FEATURES), int(row.good > 0)) for row in rows])


def line_runs(text: str, lines_per_run: int, runs: int = 4) -> list[np.ndarray]:
    """Features of a text's lines, or of ``runs`` stretches of a long text, spread by a hash of the text."""
    features = line_features(text_lines(text))
    if len(features) <= runs * lines_per_run:
        return [features] if len(features) else []
    blocks = len(features) // lines_per_run
    drawn = np.random.default_rng(zlib.crc32(text.encode())).choice(blocks, runs, replace=False)
    # the last block also stands for the lines left over
    spare = len(features) - blocks * lines_per_run
    starts = [int(block) * lines_per_run + (spare if block == blocks - 1 else 0) for block in sorted(drawn)]
    return [features[start:start + lines_per_run] for start in starts]


def _runs_udf(lines_per_run: int):
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array([[run.ravel() for run in line_runs(text.as_py() or "", lines_per_run)] for text in texts],
                        pa.list_(pa.list_(pa.float64())))

    return F.arrow_udf(runs, "array<array<double>>")


def judge_text(text: Column, model: LineLabeller) -> Column:
    """Struct of the text's counts and ``content_share``: the part of its characters in content lines.

    Null and empty texts, and texts without a word, have counts and a share of 0.
    """
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            value = value.as_py()
            lines = text_lines(value or "")
            sizes = np.array([len(line) for line in lines])
            content = decode_labels(line_features(lines), model)
            rows.append(text_stats(value) | {"content_share": float(sizes[content].sum() / sizes.sum()) if lines else 0.0})
        return pa.array(rows, pa.struct([*((field.split()[0], pa.int64()) for field in _STATS.split(", ")),
                                         ("content_share", pa.float64())]))

    return F.arrow_udf(judge, f"{_STATS}, content_share double")(text)


def base_failed(stats: str) -> Column:
    """Too short, or more than half of it repeats itself; ``stats`` names a ``judge_text`` column."""
    return (F.col(f"{stats}.n_words") < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * F.col(f"{stats}.n_words"))
