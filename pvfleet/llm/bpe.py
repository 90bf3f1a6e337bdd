"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a piece ends in exactly one token, and that
token together with the encoding of what comes before it is the encoding of
the prefix.  Two tokens can be neighbours only if no merge across their border
would have come before the merges inside them.  So one table with the last token
of each prefix holds the encodings of all prefixes: text can be appended
exactly, and after an edit only what follows it is encoded again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split into pieces that are encoded apart.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for ASCII texts, which the standard library splits in half the time.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Pieces and token pairs that a process remembers: about 35 MB and 30 MB.
PIECES_KEPT, PAIRS_KEPT = 160_000, 300_000
#: Bits of a token's rank; a pair of neighbours is one number.
RANK_BITS = 32
#: Characters that are split into pieces at a time.
PORTION = 300_000


class Vocabulary:
    """Tokens by rank, and which of them can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Every ending of a token; its rank if it is a token too, else -1.
        self.endings = {t[i:]: -1 for t in ranks for i in range(len(t))} | ranks
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.neighbours: dict[int, bool] = {}

    def merged_from(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if no merge does."""
        if token not in self.halves:
            data, found = self.tokens[token], None
            for i in range(1, len(data)):
                a, b = self.ranks.get(data[:i]), self.ranks.get(data[i:])
                if (a is not None and b is not None and a < token and b < token
                        and self.arises(a) and self.arises(b) and self.border_holds(a, b, token)):
                    found = a, b
                    break
            self.halves[token] = found
        return self.halves[token]

    def arises(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.merged_from(token) is not None

    def border_holds(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether merges of a lower rank than ``before`` leave ``a`` and ``b`` apart.

        Undoes the merges inside both, the latest first, and looks each time for
        one across the border that would have come earlier.  Equal merges are
        made from left to right.
        """
        ties_cross = False
        while True:
            across = self.ranks.get(self.tokens[a] + self.tokens[b])
            if across is not None and (across < before or ties_cross and across == before):
                return False
            left, right = len(self.tokens[a]) > 1, len(self.tokens[b]) > 1
            if right and (not left or b >= a):
                before, ties_cross, b = b, True, self.merged_from(b)[0]
            elif left:
                before, ties_cross, a = a, False, self.merged_from(a)[1]
            else:
                return True

    def can_follow(self, a: int, b: int) -> bool:
        """Whether ``b`` can be the token after ``a``, or the first one if ``a`` is -1."""
        if len(self.neighbours) >= PAIRS_KEPT:
            self.neighbours.clear()
        holds = self.neighbours[a << RANK_BITS | b] = self.arises(b) and (a < 0 or self.border_holds(a, b))
        return holds


class PrefixTable:
    """The last token of each prefix of ``data``, which can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        v, start = self.vocabulary, len(self.data)
        self.data = data = self.data + more
        endings, last, known = v.endings, self.last, v.neighbours
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, -1, -1):
                token = endings.get(data[begin:end])
                if token is None:
                    raise ValueError(f"the vocabulary can't encode byte {data[end - 1]}")
                if token >= 0:
                    pair = last[begin] << RANK_BITS | token
                    if known[pair] if pair in known else v.can_follow(last[begin], token):
                        last.append(token)
                        break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``; prefixes that end before ``start`` keep their tokens."""
        rest = new + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(rest)

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Codec:
    """Encodes and decodes texts; remembers the pieces that it met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary, self.known, self.older = Vocabulary(ranks), {}, {}
        self.names = {rank: str(rank) for rank in ranks.values()}

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order: each starts from the prefix it shares with the one before."""
        table = PrefixTable(self.vocabulary)
        for data, piece in sorted((p.encode(), p) for p in pieces):
            if (whole := self.vocabulary.ranks.get(data)) is not None:
                self.known[piece] = (whole,)
                continue
            shared, most, before = 0, min(len(table.data), len(data)), table.data
            while shared < most and before[shared] == data[shared]:
                shared += 1
            table.replace(shared, len(table.data), data[shared:])
            self.known[piece] = tuple(table.ids())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = [(ASCII_PIECES if t.isascii() else PIECES).findall(t) for t in texts]
        if len(self.known) > PIECES_KEPT // 2:  # pieces that are still used come back from the older half
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        back = self.older.keys() & new
        self.known.update((p, self.older[p]) for p in back)
        self.learn(new - back)
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_codec(rank_file: str | None = None) -> Codec:
    """The codec of a rank file: a token in base64 and its rank on each line.

    Without a path, the multilingual ranks in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of ``PORTION`` characters or one text, so that little is held at a time."""
    held, size = [], 0
    for t in texts:
        held.append(t.as_py() or "")
        size += len(held[-1])
        if size >= PORTION:
            yield held
            held, size = [], 0
    yield held


def encode_texts(text: Column, rank_file: str | None = None) -> Column:
    """Token ids of each text; none for an empty or null one."""
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(rank_file)
        parts = [pa.array(codec.encode(p), pa.list_(pa.int32())) for p in portions(texts)]
        return pa.concat_arrays(parts)
    return F.arrow_udf(encode, "array<int>")(text)


def decode_tokens(ids: Column, rank_file: str | None = None) -> Column:
    """The bytes that token ids stand for; null for null."""
    def decode(rows: pa.Array) -> pa.Array:
        codec = load_codec(rank_file)
        return pa.array([codec.decode(r.as_py()) if r.is_valid else None for r in rows], pa.binary())
    return F.arrow_udf(decode, "binary")(ids)


def round_trip(text: Column, rank_file: str | None = None) -> Column:
    """Encode each text, decode the ids, and digest both: what two runs must agree on."""
    def digest(texts: pa.Array) -> pa.Array:
        codec, out = load_codec(rank_file), []
        for ids in chain.from_iterable(map(codec.encode, portions(texts))):
            out.append({"n_tokens": len(ids), "ids_sha256": hashlib.sha256(",".join(map(codec.names.__getitem__, ids)).encode()).hexdigest(),
                        "decoded_sha256": hashlib.sha256(codec.decode(ids)).hexdigest()})
        return pa.array(out, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))
    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip(docs["text"]).alias("t")).select("doc_id", "t.*")
