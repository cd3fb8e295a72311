"""Web archives of individually compressed records with an embedded dictionary.

An archive is a sequence of Zstandard frames. The first is a skippable frame that
holds a dictionary built from records of that archive; each record follows as a frame
of its own, compressed with it. Spark's text writer stores the frames, so archives
reach any file system that Spark writes to, under its commit protocol. It separates
rows by a fixed string, for which an empty skippable frame serves: decoders pass over it.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import limit_batches
from ledgerflow.session import cut_lineage

#: Payloads with fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 100
#: Payload bytes in one archive, about.
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is built from: the archive's first, up to so many bytes.
SAMPLE_BYTES = 4 << 20

_DICTIONARY_FRAME, _EMPTY_FRAME = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 0)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str, archives: int) -> DataFrame:
    """``id, url, payload, digest, refers_to`` per page, payloads that occur again left out, dealt to ``archives`` partitions.

    Only ids and digests are compared. The revisits they give are stored first and dealt
    like the pages, so payloads move once, to their archives.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digests = pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    large = digests.filter(F.col("size") >= MIN_REVISIT_BYTES).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    record = F.concat("digest", F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit(""))).alias("record")
    revisits = large.join(first, "digest").filter(~F.col("id").eqNullSafe(F.col("refers_to"))).select(record, "refers_to").distinct()
    revisits = cut_lineage(revisits).withColumn("revisit", F.lit(True))
    full = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    full = full.withColumn("record", record).repartition(archives, "record")
    revisit = F.coalesce("revisit", F.lit(False))
    return full.join(revisits.repartition(archives, "record"), "record", "left").select(
        "id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "digest", "refers_to", revisit.alias("revisit")
    )


def _record(row: dict) -> bytes:
    """One record in the WARC 1.1 format."""
    block = b"" if row["revisit"] else _HTTP % len(row["payload"]) + row["payload"]
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row["id"]} {row["url"]} {row["digest"]}')}>",
        "WARC-Target-URI": " ".join((row["url"] or "").split()) or None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Page-ID": row["id"],
        "WARC-Refers-To-Page-ID": row["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if row["revisit"] else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on the samples; with too few to train on, their content itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of one archive."""
    records = (_record(row) for batch in batches for at in range(0, batch.num_rows, 200) for row in batch.slice(at, 200).to_pylist())
    sample: list[bytes] = []
    size = 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = _dictionary(sample)
    content = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary, write_checksum=True)
    yield _rows([struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content])
    held: list[bytes] = [compressor.compress(r) for r in sample]
    for record in records:
        held.append(compressor.compress(record))
        if len(held) >= 500:
            yield _rows(held)
            held = []
    yield _rows(held)


def _rows(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC record per page to archives in the new folder ``folder``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the
    smallest id is stored as a response and the others as revisits of it; rows that
    repeat that id are responses as well. Null payloads are stored as empty.
    """
    limit_batches(pages.sparkSession)
    size = pages.agg(F.sum(F.octet_length(F.coalesce(F.col(payload_col), F.lit(""))))).first()[0] or 0
    records = plan_records(pages, id_col, url_col, payload_col, size // ARCHIVE_BYTES + 1)
    frames = records.mapInArrow(_frames, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", _EMPTY_FRAME.decode("latin-1")).text(folder)


def read_records(archive: pa.Buffer) -> Iterator[dict]:
    """Header fields and ``payload`` of each record of an archive, in order."""
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size].to_pybytes()) if magic == _DICTIONARY_FRAME else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while stream.readline():
        lines = iter(stream.readline, b"\r\n")
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields | {"payload": block.partition(b"\r\n\r\n")[2]}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload, digest`` of every record in the archives of a folder."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("digest", pa.string())])
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for r in read_records(archive.as_buffer()):
                    digest = r["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append({"page_id": r.get("WARC-Page-ID"), "record_type": r["WARC-Type"], "refers_to": r.get("WARC-Refers-To-Page-ID"), "payload": r["payload"], "digest": digest})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, "page_id string, record_type string, refers_to string, payload binary, digest string")
