"""Write web pages as WARC archives, and read them back.

Records are range-sorted by page id, so the same pages always give the same
files, byte for byte. Each task rolls its files by compressed size and writes
them under temporary names; a finished file is renamed, and the manifest, which
Spark commits last, names the files that count. A task that is lost or run
twice therefore leaves nothing that a reader would see.

Of pages with the same payload only the one with the largest id is stored in
full; the others become revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANIFEST = "file string, records long, bytes long, first_page_id long, last_page_id long"
RECORD = ("page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder URI; ``file:/x`` is how Hadoop writes ``file:///x``."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def _record(kind: str, fields: Iterable[tuple[str, object]], block: bytes, date: str, level: int) -> bytes:
    """One record as a gzip member of its own, with no clock time in it."""
    lines = [("WARC-Type", kind), ("WARC-Date", date), *((k, v) for k, v in fields if v is not None), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8") + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id, url, payload: bytes, digest: str, refers_to, date: str, level: int) -> bytes:
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}")
    fields = [("WARC-Record-ID", f"<urn:uuid:{name}>"),
              ("WARC-Target-URI", None if url is None else quote(url, safe="%!#$&'()*+,/:;=?@[]~")),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("Page-Id", page_id), ("Payload-Length", len(payload)), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        return _record("revisit", [*fields, ("WARC-Profile", _PROFILE), ("Refers-To-Page", refers_to)], b"", date, level)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record("response", fields, http.encode() + payload, date, level)


def _write(folder: str, roll_bytes: int, date: str, level: int):
    """Write a sorted partition. Notes on revisits stand before the page they are about."""

    def run(frames):
        from pyspark import TaskContext

        store, root = _open(folder)
        number, out, done, notes, noted = 0, None, None, {}, None

        def close():
            nonlocal out, number
            out.close()
            store.move(temporary, f"{root}/{done[0]}")
            out, number = None, number + 1
            return pd.DataFrame([done], columns=[c.split()[0] for c in MANIFEST.split(", ")])

        for frame in frames:
            for page_id, is_page, digest, refers_to, url, html in frame.itertuples(index=False):
                page_id = None if pd.isna(page_id) else int(page_id)
                if page_id != noted:
                    notes, noted = {}, page_id
                if not is_page:
                    notes[digest] = int(refers_to)
                    continue
                if out is None:
                    done = [f"part-{TaskContext.get().partitionId():05d}-{number:05d}.warc.gz", 0, 0, page_id, page_id]
                    temporary = f"{root}/.{done[0]}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                    info = _record("warcinfo", [("WARC-Filename", done[0]), ("Content-Type", "application/warc-fields")],
                                   b"format: WARC File Format 1.1\r\n", date, level)
                    out.write(info)
                    done[2] = len(info)
                payload = (html or "").encode("utf-8")
                digest = hashlib.sha1(payload).hexdigest()
                data = _page_record(page_id, url, payload, digest, notes.get(digest), date, level)
                out.write(data)
                done[1:3], done[4] = [done[1] + 1, done[2] + len(data)], page_id
                if done[2] >= roll_bytes:
                    yield close()
        if out is not None:
            yield close()

    return run


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 1000, roll_bytes: int = 256 << 20,
                   date: str = "2000-01-01T00:00:00Z", level: int = 4) -> DataFrame:
    """Write ``pages`` as compressed WARC files into the new folder ``folder`` and return its manifest.

    Takes ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    ``folder`` is a path or URI that all executors reach. Every row becomes one
    record; a null page is an empty one. Payloads of at least
    ``smallest_revisit`` bytes are stored once. Rows without an id are stored in
    full, and so are all rows that share the largest id of their payload.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    lean = pages.where(f"page_id is not null and octet_length(html) >= {smallest_revisit}").select("page_id", F.sha1("html").alias("digest"))
    kept = lean.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least != refers_to")
    notes = lean.join(kept.drop("least"), "digest").where("page_id != refers_to").distinct()
    rows = pages.selectExpr("page_id", "true is_page", "cast(null as string) digest", "cast(null as long) refers_to", "url", "html").unionByName(
        notes.selectExpr("page_id", "false is_page", "digest", "refers_to", "cast(null as string) url", "cast(null as string) html"))
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", "is_page", "url", "html")
    ordered.mapInPandas(_write(folder, roll_bytes, date, level), MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed archive."""
    with gzip.GzipFile(fileobj=stream) as data:
        while data.readline():
            fields = {}
            while line := data.readline().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8").partition(": ")
                fields[name] = value
            yield fields, data.read(int(fields["Content-Length"]))
            data.read(4)


def _read(folder: str):
    def parsed(fields: dict[str, str], block: bytes) -> tuple:
        number = lambda name: int(fields[name]) if name in fields else None
        html = block.partition(b"\r\n\r\n")[2].decode("utf-8") if fields["WARC-Type"] == "response" else None
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return (number("Page-Id"), fields.get("WARC-Target-URI"), html, number("Payload-Length"), digest, fields["WARC-Type"],
                number("Refers-To-Page"))

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
            {"page_id": "Int64", "refers_to": "Int64"})

    def run(frames):
        store, root = _open(folder)
        for names in frames:
            for name in names.file:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as stream:
                    for fields, block in records(stream):
                        if fields["WARC-Type"] != "warcinfo":
                            rows.append(parsed(fields, block))
                            held += len(block) + 200
                        if held >= _BATCH_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                if rows:
                    yield frame(rows)

    return run


def read_archives(spark, folder: str) -> DataFrame:
    """The page records of a folder that ``write_archives`` completed, one file per task at a time.

    ``html`` is null for revisits; ``refers_to`` names the page that holds it.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInPandas(_read(folder), RECORD)
