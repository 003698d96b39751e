import datetime as dt
import glob
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cumulus.llm import web_archive
from cumulus.llm.web_archive import ranges, read_records, write_archives

PAGES = "page_id bigint, url string, html string, length int, archive string"


def rows():
    """Made-up pages with shared, empty, missing and misleading content."""
    rng = random.Random(4)
    page = lambda n: "<p>" + "".join(rng.choice("abc é😀\r\n") for _ in range(n))
    common, short = page(3000), "x" * 999
    out = [(i, f"http://host/{i}", page(rng.randrange(4000))) for i in range(0, 200, 3)]
    out += [(i, f"http://host/{i}", common) for i in range(1, 200, 3)] + [(i, None, short) for i in range(2, 60, 3)]
    out += [(300, "http://h/\r\nX: y", None), (301, "", ""), (302, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 90), (303, "é", "y" * 1000), (-5, "neg", "y" * 1000)]
    out += [(None, "none", common), (304, "twice", page(2000))] + [(305, "same", "z" * 2000)] * 2 + [(306, "long", "ab\n" * 1_000_000)]
    return out


@pytest.mark.parametrize("step", [100, 8 << 20])
def test_round_trip(spark, scratch, monkeypatch, step):
    monkeypatch.setattr(web_archive, "RANGE", step)
    pages = rows()
    df = spark.createDataFrame([(*r, 0, "clash") for r in pages], PAGES).repartition(5)
    index = write_archives(df, f"{scratch}/out", dt.datetime(2024, 1, 2))
    out = read_records(index).collect()

    largest = {}
    for page_id, _, html in pages:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    expected = []
    for page_id, url, html in pages:
        body = (html or "").encode()
        other = largest[html or ""] if len(body) >= 1000 and page_id is not None and largest[html or ""] != page_id else None
        url = (url or "").replace("\r", "%0D").replace("\n", "%0A")
        expected.append((page_id, url, "response" if other is None else "revisit", other, len(body), hashlib.sha1(body).hexdigest(), None if other is not None else body))
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((*r[:6], None if r[6] is None else bytes(r[6])) for r in out), key=key) == sorted(expected, key=key)
    assert {r.record_type for r in index.collect()} == {"response", "revisit"}


def test_archives_are_plain_records_in_order(spark, scratch):
    """Reading an archive from its start, by the lengths that records give of themselves, meets all records."""
    df = spark.createDataFrame([(*r, 0, "") for r in rows()], PAGES)
    index = write_archives(df, f"{scratch}/out")
    found = 0
    for file in glob.glob(f"{scratch}/out/warc/*.txt"):
        data, at = open(file, "rb").read(), 0
        while at < len(data):
            head = data[at:].split(b"\r\n\r\n", 1)[0]
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
            at += len(head) + 4 + size + 4
            assert data[at - 4 : at] == b"\r\n\r\n"
            found += 1
    assert found == index.count() == len(rows())


def test_selected_records_only(spark, scratch, monkeypatch):
    df = spark.createDataFrame([(*r, 0, "") for r in rows()], PAGES)
    index = write_archives(df, f"{scratch}/out")
    chosen = index.where((F.col("page_id") % 10 == 0) & (F.col("record_type") == "response"))
    assert sorted(r.page_id for r in read_records(chosen, payload=False).collect()) == sorted(r.page_id for r in chosen.collect())


def test_near_records_share_a_range(monkeypatch):
    monkeypatch.setattr(web_archive, "GAP", 10)
    monkeypatch.setattr(web_archive, "RANGE", 100)
    places = [("a", 0, 20), ("a", 25, 20), ("a", 70, 20), ("a", 90, 40), ("b", 90, 500), ("b", 590, 1)]
    assert list(ranges(places)) == [("a", 0, 45, [0, 1]), ("a", 70, 130, [2, 3]), ("b", 90, 590, [4]), ("b", 590, 591, [5])]
    assert list(ranges([])) == []


@pytest.mark.parametrize("step", [1, 50, 10_000])
def test_headers_are_found_however_the_file_is_read(monkeypatch, step):
    monkeypatch.setattr(web_archive, "RANGE", step)
    record = lambda n: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % n + b"\r\n" * (n // 2) + b"\r\n\r\n"
    data = b"".join(record(n) for n in (0, 2, 300, 4, 20))
    places = [(at, length) for _, at, length in web_archive.headers(pa.BufferReader(data))]
    assert [data[at : at + length] for at, length in places] == [record(n) for n in (0, 2, 300, 4, 20)]


def test_damage_is_noticed(spark, scratch):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Target-URI: u\r\nWARC-Payload-Digest: sha1:00\r\nContent-Length: 37\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    with pytest.raises(ValueError):
        web_archive.parse_record(record)


def test_no_pages(spark, scratch):
    index = write_archives(spark.createDataFrame([], PAGES), f"{scratch}/out")
    assert read_records(index).count() == 0
