"""Archives read back as written, whatever the split."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import pytest
from pyarrow import fs

from keyshift.llm import warc

PAGES = "page_id long, url string, html string, record_type string"


@pytest.fixture()
def pages():
    # Made up for the test: copies, nulls, an odd URL, a page that looks like a record, and noise.
    noise = random.Random(1)
    rows = [(i, f"http://a.example/{i}", "".join(chr(noise.randrange(32, 0x2FF)) for _ in range(4000)), "x") for i in range(10, 60)]
    rows += [(3, "http://b.example/ü\r\nX: 1", "copy", None), (2, None, "copy", None), (7, "u", "copy", None), (2, None, "copy", None), (None, "u", "copy", None)]
    return rows + [(4, "u", None, None), (5, "u", "", None), (6, "u", "WARC/1.1\r\n\r\n\x1f\u008b\x08", None), (None, "v", "alone", None)]


def test_round_trip(spark, pages, scratch_dir, monkeypatch):
    files = warc.write_archives(spark.createDataFrame(pages, PAGES).coalesce(2), scratch_dir)
    assert files.count() and files.agg({"records": "sum"}).first()[0] == len(pages)
    monkeypatch.setattr(warc, "SPLIT_BYTES", 9000)
    rows = warc.read_archives(spark, scratch_dir).collect()
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    html = [(i, (h or "").encode()) for i, _, h, _ in pages]
    digest = lambda h: base64.b32encode(hashlib.sha1(h).digest()).decode()
    assert sorted([(r.page_id, r.payload_digest, r.payload_bytes) for r in rows], key=key) == sorted([(i, digest(h), len(h)) for i, h in html], key=key)
    for r in rows:
        same = [i for i, h in html if digest(h) == r.payload_digest and i is not None]
        first = min(same, default=None)
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        assert r.payload is None if r.refers_to else digest(r.payload) == r.payload_digest
    assert {r.url for r in rows if r.page_id == 3} == {"http://b.example/%C3%BC%0D%0AX:%201"}


def test_small_copies_stay_whole(spark, pages, scratch_dir):
    warc.write_archives(spark.createDataFrame(pages, PAGES), scratch_dir, min_payload=5)
    assert {r.record_type for r in warc.read_archives(spark, scratch_dir).collect()} == {"response"}


def test_other_readers_can_open_them(spark, pages, scratch_dir):
    (file,) = [r.file for r in warc.write_archives(spark.createDataFrame(pages, PAGES).coalesce(1).limit(1), scratch_dir).collect()]
    store, path = fs.LocalFileSystem(), file.removeprefix("file:")
    text = gzip.decompress(store.open_input_file(path).readall())
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and os.path.exists(path)


@pytest.mark.parametrize("size", [1, 700, 5000])
def test_each_member_has_one_owner(tmp_path, monkeypatch, size):
    monkeypatch.setattr(warc, "READ_BYTES", 300)
    data = [warc.record(i, "u", random.Random(i).randbytes(i * 37) + warc.MAGIC, None) for i in range(40)]
    (tmp_path / "a").write_bytes(b"".join(data))
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a")) as f:
        found = [x for at in range(0, f.size(), size) for x in warc.members(f, at, at + size)]
    assert found == [gzip.decompress(x) for x in data]


def test_empty_table(spark, scratch_dir):
    assert warc.write_archives(spark.createDataFrame([], PAGES), scratch_dir).count() == 0
