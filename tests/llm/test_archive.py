import glob
import hashlib
import random

import zstandard

from pvfleet.llm import archive

PAGES = "page_id long, url string, html string, payload string, digest string"


def pages(spark):
    pick = random.Random(4)
    big = ["<p>" + " ".join(pick.choices(["river", "hill", "boat", "é"], k=400)) for _ in range(40)]
    texts = big + big[:15] + [big[0]] * 30 + ["small"] * 5 + ["", None, "x" * 300_000, "\r\n\r\nWARC/1.1\r\n", "z" * 999, "z" * 999]
    rows = [(i, f"http://example.com/{i}\n x", t, "p", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, None, big[3], None, None)], PAGES), texts


def test_pages_come_back(spark, tmp_path):
    table, texts = pages(spark)
    folder = str(tmp_path / "archives")
    archive.write_archives(archive.mark_revisits(table.repartition(3)), folder)
    rows = {r.page_id: r for r in archive.read_archives(spark, folder).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        data, r = (text or "").encode(), rows[i]
        kept = max(j for j, t in enumerate(texts) if t == text)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if len(data) >= 1000 and kept != i:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", kept, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
    assert rows[None].record_type == "revisit"


def test_archives_are_plain_zstandard_behind_the_dictionary(spark, tmp_path):
    table, texts = pages(spark)
    folder = str(tmp_path / "archives")
    archive.write_archives(archive.mark_revisits(table.coalesce(1)), folder)
    data = b"".join(open(f, "rb").read() for f in glob.glob(f"{folder}/part-*"))
    size = int.from_bytes(data[4:8], "little")
    assert data[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18])
    tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    with tool.stream_reader(data[8 + size:], read_across_frames=True) as reader:
        assert reader.read().count(b"\r\nWARC-Record-ID: ") == len(texts) + 1


def test_no_pages_give_no_records(spark, tmp_path):
    folder = str(tmp_path / "archives")
    archive.write_archives(archive.mark_revisits(pages(spark)[0].limit(0)), folder)
    assert archive.read_archives(spark, folder).count() == 0
