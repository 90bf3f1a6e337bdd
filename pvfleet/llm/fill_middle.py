"""Cut texts in three and move the middle to the end, so that a model learns to fill gaps.

Cuts fall between lines.  To find a line by its number, a text is cut into chunks whose borders
depend on the content alone: a rolling hash over 16 bytes decides.  Passages that many texts share
become the same chunks, and a process remembers for each chunk where its lines end.  Adding up the
lines of the chunks tells in which one a cut lies.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import Memory, read_table

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of the rolling window; mean and greatest size of a chunk.
WINDOW, CHUNK, LONGEST = 16, 1024, 8192
#: Chunks that a process remembers: about 40 MB.
CHUNKS_KEPT = 20_000
#: A random number for each byte, and the factor of the rolling hash.
BYTES, FACTOR = np.random.default_rng(12).integers(0, 2**32, 256, np.uint32), 0x9E3779B1


def chunks(data: bytes) -> list[bytes]:
    """``data`` in pieces that end where the hash of the last 16 bytes says so, or at ``LONGEST`` bytes."""
    hashes, width = BYTES[np.frombuffer(data, np.uint8)], 1
    while width < WINDOW and len(hashes) > width:  # twice the window from two neighbouring ones
        hashes, width = hashes[:-width] * np.uint32(pow(FACTOR, width, 2**32)) + hashes[width:], 2 * width
    ends = np.flatnonzero(hashes < 2**32 // CHUNK) + WINDOW if width == WINDOW else []
    cuts = [0]
    for end in [*ends, len(data)]:
        cuts += range(cuts[-1] + LONGEST, end, LONGEST)
        cuts.append(int(end))
    return [data[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def line_ends(chunk: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Characters of a chunk, and after how many bytes and characters its lines end."""
    codes = np.frombuffer(chunk, np.uint8)
    characters = np.cumsum((codes & 0xC0) != 0x80, dtype=np.int32)
    breaks = np.flatnonzero(codes == 10).astype(np.int32)
    return int(characters[-1]), breaks + 1, characters[breaks]


class Lines:
    """The lines of a text, from what is known of its chunks."""

    def __init__(self, data: bytes, known: dict[bytes, tuple]):
        parts = chunks(data)
        self.known = [known[p] for p in parts]
        self.bytes = [0, *accumulate(map(len, parts))]
        self.characters = [0, *accumulate(k[0] for k in self.known)]
        self.breaks = [0, *accumulate(len(k[1]) for k in self.known)]
        #: The last line may lack its break.
        self.count = self.breaks[-1] + (data[-1:] not in (b"", b"\n"))

    def end(self, number: int) -> tuple[int, int]:
        """After how many bytes and characters the first ``number`` lines end."""
        if number > self.breaks[-1]:
            return self.bytes[-1], self.characters[-1]
        if not number:
            return 0, 0
        chunk = bisect_left(self.breaks, number) - 1
        _, ends, characters = self.known[chunk]
        at = number - self.breaks[chunk] - 1
        return self.bytes[chunk] + int(ends[at]), self.characters[chunk] + int(characters[at])


@lru_cache(maxsize=1)
def remembered_chunks() -> Memory:
    return Memory(line_ends, CHUNKS_KEPT)


def rearrange(text: str, numbers: list[int], share: int, suffix_first: int, known: dict) -> dict:
    """One text cut at two lines, as four random ``numbers`` tell."""
    data = text.encode()
    lines = Lines(data, known)
    first, second = sorted(n % (lines.count + 1) for n in numbers[:2])
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= share:
        return {"n": lines.count, "form": "plain", "output": text}
    (a, a_characters), (b, b_characters) = lines.end(first), lines.end(second)
    prefix, middle, suffix = (PREFIX + data[:a].decode(), MIDDLE + data[a:b].decode(), SUFFIX + data[b:].decode())
    form = "spm" if numbers[3] % 100 < suffix_first else "psm"
    return {"n": lines.count, "form": form, "prefix_chars": a_characters, "middle_chars": b_characters - a_characters,
            "output": (suffix + prefix if form == "spm" else prefix + suffix) + middle}


def fill_in_middle(doc_id: Column, text: Column, share: int = 100, suffix_first: int = 50, seed: int = 7) -> Column:
    """``n, form, prefix_chars, middle_chars, output`` of each text: its lines, and the text with its middle at the end.

    ``share`` percent of texts are rearranged, and of these ``suffix_first`` percent begin with the suffix
    (form ``spm``, else ``psm``).  Empty and null texts, and those that hold a mark themselves, stay ``plain``.
    The cuts depend on ``seed`` and ``doc_id`` alone; texts without an id are cut by the same numbers.
    """
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        known, out = remembered_chunks(), []
        for key, t in zip(ids, texts):
            digest = hashlib.sha256(f"{seed}:{key.as_py() or ''}".encode()).hexdigest()
            numbers = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
            out.append(rearrange(t.as_py() or "", numbers, share, suffix_first, known))
        return pa.array(out, kind)
    return F.arrow_udf(cut, "n long, form string, prefix_chars long, middle_chars long, output string")(doc_id.cast("string"), text)


def restore_text(output: Column, form: Column) -> Column:
    """The text as it was, from what :func:`fill_in_middle` made of it."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    psm, spm = (reduce(F.concat, [parts[i] for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text rebuilt from it."""
    docs = read_table(spark, data_dir, "documents")
    cut = docs.select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("m")).select("doc_id", "m.*")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
