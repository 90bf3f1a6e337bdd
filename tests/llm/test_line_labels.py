from collections import Counter
import random

import numpy as np
import pytest

from pvfleet.llm import line_labels
from tests.llm.rows import PROSE, documents, odd_texts


def plain_counts(text):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_counts_match_their_definition(spark):
    pick = random.Random(1)
    texts = ["\n".join(" ".join(pick.choices(["a", "bé", "$c", "d|", "\U0001f600"], k=pick.randint(0, 8))) for _ in range(12)) for _ in range(60)]
    docs = documents(spark, texts + odd_texts()[:8])
    for r in docs.select("text", line_labels.text_verdict(docs["text"], line_labels.LineModel()).alias("v")).collect():
        assert tuple(r.v)[:5] == plain_counts(r.text)
        assert r.v.base_failed == (r.v.n_words < 10 or 100 * r.v.n_repeat_words > 20 * r.v.n_words)


def test_decoding_finds_the_best_labelling():
    pick = np.random.default_rng(3)
    for _ in range(30):
        model = line_labels.LineModel(tuple(pick.normal(size=len(line_labels.FEATURES))), tuple(map(tuple, pick.normal(size=(2, 2)))))
        lines = pick.random((6, len(line_labels.FEATURES)))
        own = lines @ np.array(model.weights)

        def score(labels):
            return sum(own[i] * x for i, x in enumerate(labels)) + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max(([n >> i & 1 for i in range(6)] for n in range(64)), key=score)
        assert line_labels.label_lines(lines.tolist(), model) == best


# Made-up boilerplate: menus, shouting and symbols, in place of real web pages.
JUNK = ["home | news | sport | mail | shop | login |", "BUY!! NOW!! BEST!! DEAL!! EVER!!", "a### b$$$ c%%% d&&& e***"]


@pytest.fixture(scope="module")
def model(spark):
    pick, sentences = random.Random(2), PROSE.split(". ")
    good = ["\n".join(pick.choices([s + "." for s in sentences], k=6)) for _ in range(60)]
    bad = ["\n".join(pick.choices(JUNK, k=6)) for _ in range(60)]
    docs = documents(spark, good + bad)
    return line_labels.learn_lines(docs, docs.selectExpr("doc_id", "int(doc_id < 60) AS quality"))


def test_content_stays_and_boilerplate_goes(spark, model):
    mixed = PROSE.replace(". ", ".\n") + "\n" + JUNK[0]
    docs = documents(spark, [PROSE, mixed, JUNK[0] + "\n" + JUNK[2] + "\n" + JUNK[1], "too short"])
    kept = line_labels.keep_content(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_odd_rows_and_missing_ratings(spark, model):
    docs = documents(spark, odd_texts())
    assert {r.text for r in line_labels.keep_content(docs, model).collect()} == {PROSE, PROSE + " It was over."}
    assert line_labels.keep_content(docs.limit(0), model).count() == 0
    none = docs.selectExpr("doc_id", "1 AS quality").limit(0)
    assert line_labels.learn_lines(docs, none) == line_labels.LineModel()


def test_lines_to_learn_from_reach_the_end_of_a_text():
    lines = [[float(i)] for i in range(1000)]
    taken = [int(x) for x, in line_labels.spread_lines(lines, 60)]
    assert len(set(taken)) == 60 and taken == sorted(taken)
    assert taken[:15] == list(range(15)) and taken[-15:] == list(range(985, 1000))
    assert line_labels.spread_lines(lines[:60], 60) == lines[:60]
