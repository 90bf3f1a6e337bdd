"""Write web pages to dictionary-compressed WARC archives, and read them back.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from records of the archive.  Every record follows as a frame of its own,
so a reader can start at any record and small pages still compress well.
Spark writes and commits the files, so archives can go to any store it can reach,
and a task that is run again replaces its own archive.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table
from pvfleet.session import run_folder

#: Start of a skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame: Spark's text writer puts it between records, and Zstandard readers pass over it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 * 1024
#: Bytes of records that the dictionary is built from.
SAMPLE_BYTES = 4 * 2**20
#: Equal payloads of at least this size are stored once.
REVISIT_BYTES = 1000
EPOCH = "1970-01-01T00:00:00Z"


def mark_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload, digest, refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest id is kept in full, and the others refer to it.  ``refers_to`` is null for full
    records.  Rows that repeat the largest id are all kept in full.  A null
    ``html`` is an empty payload.  Only digests and ids are shuffled to find the largest.
    """
    hashed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    hashed = hashed.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least
    kept = (hashed.where(large).groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("digest", "kept_id"))
    refers = F.when(large & (F.col("page_id").isNull() | (F.col("page_id") < F.col("kept_id"))), F.col("kept_id"))
    return hashed.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. The page's id is its record id; a revisit has no payload of its own."""
    kind = "response" if refers_to is None else "revisit"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": EPOCH,
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    length = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = length + (payload if refers_to is None else b"")
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from ``records``; where they are too few to train one, the records themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n",
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then each record.

    Records are held only until there are ``SAMPLE_BYTES`` to build the dictionary from.
    """
    held, size = [], 0
    for r in records:
        held.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    dictionary = build_dictionary(held)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    while held:
        yield press.compress(held.pop(0))
    for r in records:
        yield press.compress(r)


def write_archives(marked: DataFrame, folder: str) -> None:
    """Write the pages of ``mark_revisits`` to archives in ``folder``, one for each partition."""
    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*(c[i].as_py() for c in b.columns)) for b in batches for i in range(b.num_rows))
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    frames = marked.mapInArrow(press, "frame binary")
    # The cast keeps the bytes as they are, and the writer copies them.
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR.decode()).text(folder)


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    view, at, expand = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        one = expand.decompressobj()
        parts, start = [], at
        while not one.eof:
            parts.append(one.decompress(view[at:at + 65536]))
            at += 65536
        at = min(at, len(view)) - len(one.unused_data)
        if at <= start:
            raise ValueError(f"no frame at byte {start}")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """What a record says of its page, and the payload it holds."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,"
          "payload binary")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``; ``payload`` is null for revisits.

    The digest of each payload is checked against the one its record states.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for data in archive_records(content.as_py()):
                    rows.append(parse_record(data))
                    size += len(data)
                    stored = rows[-1]["payload"]
                    if stored is not None and hashlib.sha1(stored).hexdigest() != rows[-1]["payload_digest"]:
                        raise ValueError(f"the payload of page {rows[-1]['page_id']} doesn't match its digest")
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list the records."""
    folder = run_folder(spark, "page_archives")
    write_archives(mark_revisits(read_table(spark, data_dir, "pages")), folder)
    return read_archives(spark, folder).drop("payload", "url")
