import hashlib
from pathlib import Path

import pytest

from parity.llm.warc import archive_round_trip, read_archives, write_archives

BIG = "<p>" + "same page é " * 20
# A whole record inside a page must not be taken for one.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
ROWS = [(5, "http://a/5", BIG), (2, "http://a/2", BIG), (9, None, BIG), (2, "http://a/2", BIG), (1, "u\r\nX: y", None), (3, "u", ""),
        (4, "u", "short"), (6, "u", "short"), (7, "u", INNER * 5 + "tail"), (8, "u", "\r\n\r\n" + INNER), (None, "u", BIG),
        (10, "u", "x" * 300_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string")
    want = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        copy = html == BIG and page_id not in (None, 2)
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if copy else "response",
                     2 if copy else None, None if copy else payload))
    for size in (2000, 2):
        got = [(*tuple(r)[:5], None if r.payload is None else bytes(r.payload)) for r in archive_round_trip(pages, size).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_archives_are_limited_by_bytes(spark, scratch):
    sizes = [10] * 50 + [9_000] * 30 + [70_000] * 3
    pages = spark.createDataFrame([(i, "u", chr(97 + i % 26) * (n + i)) for i, n in enumerate(sizes)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/archives", file_bytes=100_000, records_per_file=50)
    assert max(f.stat().st_size for f in Path(scratch, "archives").glob("part-*")) <= 100_000
    got = [(r.page_id, r.payload_bytes) for r in read_archives(spark, f"{scratch}/archives").collect()]
    assert sorted(got) == [(i, n + i) for i, n in enumerate(sizes)]


def test_archives_are_read_in_ranges(spark, scratch):
    # Whole records, cut ones and absurd lengths inside pages, and headers longer than a range.
    odd = ["", INNER, INNER[:-9], INNER * 9, INNER.replace("3", "9" * 5000), "WARC/1.1\r\n" * 50, "WARC/1.1\r\nA: b\r\n\r\n", "é" * 700]
    rows = [(i, "u" * (i % 7) * 200, f"{i}" + odd[i % len(odd)]) for i in range(60)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/archives")
    for size in (300, 1_000, 7_919, 1 << 20):
        got = [(r.page_id, bytes(r.payload).decode()) for r in read_archives(spark, f"{scratch}/archives", size).collect()]
        assert sorted(got) == [(i, html) for i, _, html in rows]


def test_damaged_archives_raise(spark, scratch):
    pages = spark.createDataFrame([(i, "u", "page") for i in range(3)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{scratch}/good")
    good = max(Path(scratch, "good").glob("part-*"), key=lambda f: f.stat().st_size).read_bytes()
    for i, data in enumerate((good, good[:-1], b"x" + good, good + b"tail", b"no record")):
        Path(scratch, str(i)).mkdir()
        Path(scratch, str(i), "part-0").write_bytes(data)
        if data == good:
            assert read_archives(spark, f"{scratch}/{i}").count() == 3
        else:
            with pytest.raises(ValueError):
                read_archives(spark, f"{scratch}/{i}")
