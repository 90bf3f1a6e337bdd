import hashlib
import random
import re

from pvfleet.llm import fill_middle
from pvfleet.llm.texts import Memory
from tests.llm.rows import PROSE, documents, odd_texts


def plain_cut(key, text):
    """``n, form, prefix_chars, middle_chars, output``, with the text split into lines as it stands."""
    text, digest = text or "", hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    lines, h = re.findall(r"[^\n]*\n|[^\n]+", text), [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    return len(lines), form, len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"


def varied_texts():
    pick = random.Random(12)
    parts = [PROSE, "\n", "\n\n", "é\n", "\U0001f600", "\r\n", "short line\n", "x" * 3000, "<", "P>", "\x85", PROSE.replace(". ", ".\n")]
    return ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(150)] + ["a <P> b\nc", "\n", "a<", "<S\n>", "\n" * 30_000]


def test_matches_splitting_whole_texts(spark):
    docs = documents(spark, varied_texts() + odd_texts())
    cut = docs.select("doc_id", "text", fill_middle.fill_in_middle(docs["doc_id"], docs["text"]).alias("m")).select("doc_id", "text", "m.*")
    rows = cut.withColumn("restored", fill_middle.restore_text(cut["output"], cut["form"])).collect()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {"plain", "psm", "spm"} == {r.form for r in rows}
    assert docs.limit(0).select(fill_middle.fill_in_middle(docs["doc_id"], docs["text"])).count() == 0


def test_share_of_texts_and_of_forms(spark):
    docs = documents(spark, [f"a {i}\nb\nc" for i in range(400)])
    forms = docs.select(fill_middle.fill_in_middle(docs["doc_id"], docs["text"], share=50, suffix_first=0).alias("m")).groupBy("m.form").count()
    counts = {r.form: r["count"] for r in forms.collect()}
    assert set(counts) == {"plain", "psm"} and 150 < counts["psm"] < 250


def test_texts_share_the_chunks_of_shared_passages():
    pick = random.Random(3)
    passage = bytes(pick.choices(b"abcdefgh \n", k=40_000))
    one, other = (fill_middle.chunks(start + passage) for start in (b"one start", b"quite another start\n" * 20))
    assert b"".join(one) == b"one start" + passage
    assert len(set(one) & set(other)) > 0.9 * len(one)
    assert max(map(len, fill_middle.chunks(b"a" * 100_000))) == fill_middle.LONGEST


def test_memory_keeps_what_is_used():
    asked = []
    memory = Memory(lambda k: asked.append(k) or k * 2, 3)
    for k in [1, 2, 3, 1, 4, 1, 5, 6, 1, 7, 8, 1]:
        assert memory[k] == 2 * k
    assert asked.count(1) == 1 and len(memory) + len(memory.older) <= 6
