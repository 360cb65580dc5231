import gzip
import hashlib
import os
from collections import defaultdict

from kiln.llm.warc import read_archives, write_archives
from kiln.session import fresh_path

SCHEMA = "page_id long, url string, html string, digest string, is_page int"


def local(path):
    return "/" + path.split(":", 1)[-1].lstrip("/")


def pages(spark):
    rows = [(i, f"http://host/{i}?q=ä b\r\nX: 1", f"<p>{i}\r\n\r\nWARC/1.1\r\n</p>é" * (i % 90), None, 1) for i in range(300)]
    rows += [(1000 + i, "http://copy", "same " * 250, None, 1) for i in range(50)] + [(1049, "http://copy", "same " * 250, None, 1)]
    rows += [(2000, "u", "short", None, 1), (2001, "u", "short", None, 1), (2002, None, None, None, 1), (2003, "u", "", None, 1),
             (None, "u", "same " * 250, None, 1), (2004, "u", "x" * 3_000_000, None, 1), (7, "again", "other text", None, 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_round_trip(spark):
    rows, df = pages(spark)
    folder = fresh_path(spark, "archives")
    manifest = write_archives(df.repartition(3), folder, roll_bytes=4000).collect()
    got = read_archives(spark, folder).collect()
    largest = defaultdict(lambda: -1)
    for page_id, _, html, *_ in rows:
        if html and len(html.encode()) >= 1000 and page_id is not None:
            largest[html] = max(largest[html], page_id)
    want = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        to = largest[html] if page_id is not None and html in largest and largest[html] != page_id else None
        want.append((page_id, None if to is not None else html or "", len(payload), hashlib.sha1(payload).hexdigest(),
                     "response" if to is None else "revisit", to))
    assert sorted(((r.page_id, r.html, *r[3:]) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 10
    for m in manifest:
        data = open(f"{local(folder)}/{m.file}", "rb").read()
        assert len(data) == m.bytes and gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    assert sorted(f for f in os.listdir(local(folder)) if not f.endswith(".crc")) == sorted(["manifest", *(m.file for m in manifest)])


def test_same_pages_give_the_same_files(spark):
    _, df = pages(spark)
    df, sums = df.where("page_id is not null"), []
    for n in (2, 5):
        folder = fresh_path(spark, "archives")
        files = write_archives(df.repartition(n).coalesce(2), folder, roll_bytes=1 << 30).collect()
        data = b"".join(gzip.decompress(open(f"{local(folder)}/{m.file}", "rb").read()) for m in sorted(files, key=lambda m: m.file))
        sums.append(sorted(part for part in data.split(b"WARC/1.1\r\nWARC-Type") if b"warcinfo" not in part))
    assert sums[0] == sums[1]


def test_empty_table(spark):
    folder = fresh_path(spark, "archives")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert read_archives(spark, folder).count() == 0
