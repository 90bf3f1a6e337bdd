"""Keep texts by their share of content lines, labelled by a conditional random field.

A linear-chain conditional random field scores each line by what it looks like
and each pair of neighbours by their labels; Viterbi decoding finds the best
labelling of the whole text.  So a doubtful line goes with the lines around it.
Lines have no labels of their own to learn from: the lines of texts that were
rated good stand for content, those of texts rated bad for boilerplate.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Share of a text's characters that must stand in content lines.
MIN_CONTENT = 0.5
#: Rated texts of each kind that the labeller learns from, and lines of each.
TRAINING_TEXTS, TRAINING_LINES = 1500, 60
#: Runs of neighbouring lines that are taken from a longer text.
RUNS = 4
FEATURES = ("any", "short", "long", "symbols", "capitals", "digits", "marks", "repeated words", "earlier line",
            "sentence end", "long words")


@dataclass(frozen=True)
class LineModel:
    """Scores that favour boilerplate: by feature, and by the labels of two neighbours."""
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    steps: tuple[tuple[float, float], ...] = ((0.0, 0.0), (0.0, 0.0))


def line_features(line: bytes, earlier: bool) -> list[float]:
    """What a line with a word looks like, each from 0 to 1, in the order of ``FEATURES``."""
    words = line.split()
    size = max(len(line) - len(words) + 1, 1)
    letters = sum(map(len, words)) / len(words)
    capitals = size - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")) + len(line) - size
    marks = len(line) - len(line.translate(None, b"!?=_~^{}[]\\/"))
    return [1.0, float(len(words) < 4), float(len(words) > 40),
            min(1.0, 4 * (len(line) - len(line.translate(None, SYMBOLS))) / size), capitals / size,
            (len(line) - len(line.translate(None, b"0123456789"))) / size, min(1.0, 4 * marks / size),
            1 - len(set(words)) / len(words), float(earlier), float(b". " in line or line.rstrip().endswith((b".", b"?", b":"))),
            float(letters > 14)]


def text_lines(text: bytes) -> tuple[list[list[float]], list[int], int]:
    """Features and bytes of each line with a word, and how many equal an earlier one."""
    seen: set[bytes] = set()
    features, sizes, repeated = [], [], 0
    for line in text.split(b"\n"):
        if line.strip(SPACES):
            features.append(line_features(line, line in seen))
            sizes.append(len(line))
            repeated += line in seen
            seen.add(line)
    return features, sizes, repeated


def label_lines(features: list[list[float]], model: LineModel) -> list[int]:
    """The best labelling by Viterbi decoding: 1 for boilerplate; content wins ties."""
    (cc, cb), (bc, bb) = model.steps
    content, boilerplate, back = 0.0, 0.0, []
    for i, score in enumerate((np.asarray(features) @ np.asarray(model.weights)).tolist()):
        if i:
            back.append((int(boilerplate + bc > content + cc), int(boilerplate + bb > content + cb)))
            content, boilerplate = (max(content + cc, boilerplate + bc), max(content + cb, boilerplate + bb))
        boilerplate += score
    labels = [int(boilerplate > content)]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that occur twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def judge_text(text: str | None, model: LineModel) -> dict:
    """Counts of one text, whether it fails the fixed limits, and whether it is kept."""
    data = (text or "").encode()
    words = data.split()
    repeats = repeated_words(words)
    features, sizes, repeated_lines = text_lines(data)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    share = 0.0
    if features:
        labels = label_lines(features, model)
        share = sum(n for n, x in zip(sizes, labels) if not x) / sum(sizes)
    return {"n_words": len(words), "word_chars": len(text or "") - (len(data) - len(data.translate(None, SPACES))),
            "n_symbols": len(data) - len(data.translate(None, SYMBOLS)), "n_dup_lines": repeated_lines,
            "n_repeat_words": repeats, "base_failed": failed, "content_share": share,
            "kept": not failed and share >= MIN_CONTENT}


VERDICT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                     ("content_share", pa.float64()), ("kept", pa.bool_())])


def text_verdict(text: Column, model: LineModel) -> Column:
    """A struct with the counts and the verdict on each text.

    A null or empty text has no words and fails.  Equal texts get equal verdicts.
    """
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([judge_text(t.as_py(), model) for t in texts], VERDICT)
    return F.arrow_udf(judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
                              "base_failed boolean, content_share double, kept boolean")(text)


def fit_lines(texts: list[tuple[np.ndarray, int]], rounds: int = 300, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Fit the field to ``(features of the lines, label of all of them)`` by gradient ascent.

    The gradient is the difference between observed counts and those expected
    under the model, which a forward and a backward pass over all texts at once give.
    Without texts of both labels, every line counts as content.
    """
    if len({label for _, label in texts}) < 2:
        return LineModel()
    longest = max(len(x) for x, _ in texts)
    x = np.zeros((len(texts), longest, len(FEATURES)))
    there = np.zeros((len(texts), longest))
    for i, (f, _) in enumerate(texts):
        x[i, :len(f)], there[i, :len(f)] = f, 1
    y = np.array([label for _, label in texts])
    # Both labels weigh alike, and so does each text, however long it is.
    weight = (1 / np.where(y, y.sum(), len(y) - y.sum()))[:, None] / there.sum(1, keepdims=True)
    w, t = np.zeros(len(FEATURES)), np.zeros((2, 2))
    speed_w, speed_t = np.zeros_like(w), np.zeros_like(t)
    pairs = there[:, 1:] * weight
    observed_t = np.array([[(pairs * (y == 0)[:, None]).sum(), 0], [0, (pairs * (y == 1)[:, None]).sum()]])
    for _ in range(rounds):
        own = np.exp(np.clip(np.stack([np.zeros(x.shape[:2]), x @ w], -1), -30, 30))
        step = np.exp(t)
        ahead, behind = np.ones_like(own), np.ones_like(own)
        for i in range(longest):
            a = own[:, i] * (ahead[:, i - 1] @ step if i else 1)
            ahead[:, i] = a / a.sum(1, keepdims=True)
        for i in range(longest - 2, -1, -1):
            b = (own[:, i + 1] * behind[:, i + 1]) @ step.T
            behind[:, i] = np.where(there[:, i + 1:i + 2] > 0, b / b.sum(1, keepdims=True), 1)
        both = ahead * behind
        p = both[..., 1] / both.sum(-1)
        joint = ahead[:, :-1, :, None] * step * (own * behind)[:, 1:, None, :]
        joint /= joint.sum((-1, -2), keepdims=True)
        up_w = (((y[:, None] - p) * there * weight)[..., None] * x).sum((0, 1)) - decay * w
        up_t = observed_t - (joint * pairs[..., None, None]).sum((0, 1)) - decay * t
        speed_w, speed_t = 0.9 * speed_w + up_w, 0.9 * speed_t + up_t
        w, t = w + rate * speed_w, t + rate * speed_t
    return LineModel(tuple(w.tolist()), tuple(map(tuple, t.tolist())))


def spread_lines(features: list[list[float]], lines: int) -> list[list[float]]:
    """At most ``lines`` lines, as runs spread evenly over the whole text."""
    if len(features) <= lines:
        return features
    ends = [lines * (i + 1) // RUNS for i in range(RUNS)]
    skipped = len(features) - lines
    return [features[j + skipped * i // (RUNS - 1)] for i, end in enumerate(ends) for j in range(ends[i - 1] if i else 0, end)]


def learn_lines(docs: DataFrame, ratings: DataFrame, texts: int = TRAINING_TEXTS, lines: int = TRAINING_LINES) -> LineModel:
    """Learn a labeller from ``docs`` (``doc_id, text``) and their ``ratings`` (``doc_id, quality`` 0 or 1).

    At most ``texts`` texts of either rating are used, chosen by a hash of the id,
    and ``lines`` lines of each, in runs from its beginning to its end: that bounds what the driver gets.
    """
    def chosen(quality: int) -> DataFrame:
        return (ratings.where(F.col("quality") == quality).select("doc_id", "quality").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))

    def of_lines(rows: pa.Array) -> pa.Array:
        return pa.array([sum(spread_lines(text_lines((t.as_py() or "").encode())[0], lines), []) for t in rows], pa.list_(pa.float64()))

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen(0).union(chosen(1))), "doc_id")
    rows = picked.select("doc_id", "quality", F.arrow_udf(of_lines, "array<double>")("text").alias("f")).collect()
    rows = sorted((r.doc_id, r.quality, r.f) for r in rows if r.f)
    return fit_lines([(np.array(f).reshape(-1, len(FEATURES)), 1 - quality) for _, quality, f in rows])


def keep_content(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` without the texts that the rules reject; rows and columns stay as they are."""
    return docs.where(text_verdict(docs["text"], model)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_lines(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", text_verdict(docs["text"], model).alias("v")).select("doc_id", "v.*")
