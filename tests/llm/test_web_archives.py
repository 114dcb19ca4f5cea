"""Archives of web pages: exact round trips and searches. All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from fleetpulse.llm import web_archives
from fleetpulse.llm.web_archives import address_key, find_captures, read_captures, write_archives, write_index


def test_address_keys():
    assert address_key("HTTP://user@WWW.Example.com:80/a?b=1#top") == "com,example,www)/a?b=1"
    assert address_key("https://example.com:8080") == "com,example:8080)/"
    assert address_key("//example.com/a b\n") == "com,example)/a%20b%0A"
    assert address_key("http://[::1]:80/x") == "[::1])/x"
    assert (address_key("no address"), address_key(None)) == ("no%20address", "")


PAGES = [(i, f"http://h{i % 7}.example.org/{i % 50}", f"<p>page {i}</p>" if i % 3 else "<p>copy</p>") for i in range(1, 400)]
PAGES += [(500, None, None), (501, "", ""), (502, "not an\naddress", "é" * 200_000), (None, "http://h1.example.org/1", "<p>copy</p>"), (7, "http://h0.example.org/7", "<p>page 7</p>")]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives").as_uri()
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {"LINES_PER_BLOCK": 10, "LINES_PER_FILE": 60, "ARCHIVE_BYTES": 4000, "KEY_CHARACTERS": 16}.items():
            patch.setattr(web_archives, name, value)
        pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, key int").repartition(3)
        write_index(write_archives(pages, f"{path}/archives"), f"{path}/index")
        yield pages, path


def test_every_page_comes_back(archived):
    pages, path = archived
    rows = read_captures(find_captures(pages, f"{path}/index")).collect()
    firsts = {}
    for page_id, _, html in sorted((p for p in PAGES if p[0] is not None), key=lambda p: p[0]):
        firsts.setdefault(html or "", page_id)
    expected = []
    for page_id, url, html in PAGES:
        payload, first = (html or "").encode(), firsts[html or ""]
        copy = page_id not in (None, first)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        url = url and url.replace(" ", "%20").replace("\n", "%0A")
        ids = (page_id if page_id is None else str(page_id), url, "revisit" if copy else "response", len(payload), digest)
        expected.append((*ids, str(first) if copy else None, None if copy else payload))
    plain = lambda r: str((*r[:6], r[6] if r[6] is None else bytes(r[6])))
    assert sorted(map(plain, rows)) == sorted(map(plain, expected))


def test_search_finds_all_captures_of_an_address_and_no_others(spark, archived):
    _, path = archived
    asked = spark.createDataFrame([("https://H1.example.org/1#x",), ("http://h1.example.org/1",), ("http://unknown.org/",), ("zzz",)], "url string")
    found = read_captures(find_captures(asked, f"{path}/index"), with_payload=False).collect()
    expected = [str(i) if i else None for i, url, _ in PAGES if url == "http://h1.example.org/1"]
    assert sorted(map(str, (r["page_id"] for r in found))) == sorted(map(str, expected))
    assert all(r["payload"] is None for r in found)


def test_archives_are_plain_warc_files(archived):
    _, path = archived
    files = sorted(Path(path.removeprefix("file://")).glob("archives/*.warc.gz"))
    assert len(files) > 3
    text = gzip.decompress(files[0].read_bytes())
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert text.endswith(b"\r\n\r\n")


def test_changed_content_fails(spark, archived, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org/", "text that will be changed")], "page_id long, url string, html string")
    row = write_archives(pages, tmp_path.as_uri()).first()
    file = Path(row["file"].removeprefix("file://"))
    data = file.read_bytes()
    record = gzip.decompress(data[row["offset"] :]).replace(b"changed", b"CHANGED")
    other = tmp_path / "other.warc.gz"
    other.write_bytes(gzip.compress(record))
    place = spark.createDataFrame([(other.as_uri(), 0, other.stat().st_size)], "file string, offset long, length long")
    with pytest.raises(Exception, match="does not match its digest"):
        read_captures(place).collect()


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_index(write_archives(pages, tmp_path.as_uri()), f"{tmp_path.as_uri()}/index")
    assert find_captures(pages, f"{tmp_path.as_uri()}/index").collect() == []
