import os
import random

import pytest
import tiktoken

from pvfleet.llm import bpe
from tests.llm.rows import PROSE, documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.load_codec()


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.vocabulary.ranks, special_tokens={})


def test_ids_match_the_library(codec, library):
    parts = ["a", "aaa", " ", "  ", "\n", "\r\n", "'s", "'S", "é", "ß", "\x1c", "\x85", "\xa0", "​", "　", "12", "!!",
             "日本", "\U0001d4b3", "́", "the", "ing", "---", "\U0001f600", "<|endoftext|>", "ſ", "٣"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3000)] + [PROSE, "x" * 3000, " " * 500, ""]
    ids = codec.encode(texts)
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [codec.decode(i).decode() for i in ids] == texts


def test_appending_and_editing_match_encoding_anew(codec):
    pick, letters = random.Random(6), b"thein gaou"
    table = bpe.PrefixTable(codec.vocabulary, b"the")
    for _ in range(300):
        new = bytes(pick.choices(letters, k=pick.randint(0, 6)))
        if pick.random() < 0.5:
            table.append(new)
        else:
            start = pick.randint(0, len(table.data))
            table.replace(start, min(len(table.data), start + pick.randint(0, 9)), new)
        assert table.ids() == bpe.PrefixTable(codec.vocabulary, table.data).ids()


def test_columns_round_trip(spark, codec):
    docs = documents(spark, odd_texts())
    rows = docs.select("text", bpe.encode_texts(docs["text"]).alias("ids")).select("text", "ids", bpe.decode_tokens("ids").alias("back"))
    for r in rows.collect():
        assert bytes(r.back).decode() == (r.text or "")
        assert bool(r.ids) == bool(r.text)
    assert docs.limit(0).select(bpe.encode_texts(docs["text"])).count() == 0
