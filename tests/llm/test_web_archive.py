import gzip
import hashlib
import re
from base64 import b32encode
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from roomtide.llm import queries
from roomtide.llm.capture_index import IndexReader, url_key
from roomtide.llm.gzip_members import MemberFolder
from roomtide.llm.warc_records import Capture, format_record, parse_record
from roomtide.llm.web_archive import WebArchive
from tests.llm.corpus import SCHEMAS, add_conflicting_columns, write_test_tables
from tests.support import to_multiset, create_dataframe

# All pages and URLs in this module are synthetic.
PAGES = [
    (page_id, f"https://site{page_id % 7}.example/{page_id}", f"<p>{page_id % 150}</p>")
    for page_id in range(200)
]
PAGES += [
    (page_id, "http://www.hot.example/", f"visit {page_id}")
    for page_id in range(200, 300)
]


def digest(html: str | None) -> str:
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = create_dataframe(spark, PAGES, SCHEMAS["pages"])
    capture_time = datetime(2024, 3, 1, 12, tzinfo=UTC)
    WebArchive.write(
        add_conflicting_columns(pages_df),
        str(path),
        capture_time,
        min_revisit_bytes=9,
        block_entries=8,
    )
    return path


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    cases = [
        ((1, "http://a.example/x", "same"), 9),
        ((9, None, "same"), None),
        ((9, None, "same"), None),
        ((None, "no url\r\nWARC-Type: revisit", "same"), 9),
        ((None, "", "only here"), None),
        ((2, "http://a.example/x", None), 3),
        ((3, "https://a.example/x#top", ""), None),
        ((-4, "http://bücher.example/😀", warc_like_payload), 0),
        ((0, "http://bücher.example/～", warc_like_payload), None),
        ((5, "http://a.example/" + "y" * 50_000, "long " * 2_000_000), None),
    ]
    archived_df = queries.archive_pages(
        spark, write_test_tables(tmp_path, pages=[page for page, _ in cases])
    )
    record_types = {True: "response", False: "revisit"}
    assert to_multiset(archived_df) == to_multiset(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            record_types[original_id is None],
            original_id,
        )
        for (page_id, _, html), original_id in cases
    )


def test_archive_pages_handles_empty_input(spark, tmp_path):
    assert (
        queries.archive_pages(spark, write_test_tables(tmp_path, pages=[])).collect()
        == []
    )


def test_files_parse_as_standard_warc_without_index(folder):
    remaining = b"".join(
        gzip.decompress(f.read_bytes()) for f in folder.glob("*.warc.gz")
    )
    headers = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        headers.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
        length = int(headers[-1]["Content-Length"])
        assert remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]

    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(headers_by_id) == len(headers) == len(PAGES)
    assert sorted(int(header["Page-ID"]) for header in revisits) == list(range(10, 50))
    for header in revisits:
        assert (
            headers_by_id[header["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == header["WARC-Payload-Digest"]
        )
        assert header["WARC-Date"] == "2024-03-01T12:00:00Z"


def test_fetch_returns_all_url_captures_across_blocks(spark, folder):
    urls = [
        "https://HOT.example",
        "http://site3.example:80/17#top",
        "http://absent.example/",
        None,
    ]
    captures_df = WebArchive.open(spark, str(folder)).fetch(
        create_dataframe(spark, [*zip(urls * 2)], "url string")
    )
    expected = [
        (page_id, url, html.encode())
        for page_id, url, html in [PAGES[17], *PAGES[200:]]
    ]
    assert to_multiset(captures_df.select("page_id", "url", "payload")) == to_multiset(
        expected
    )


def test_index_lookup_reads_one_directory_and_one_block(spark, folder):
    archive = WebArchive.open(spark, str(folder))
    reads = []

    class SpyMemberFolder(MemberFolder):
        def read(self, *extent):
            reads.append(extent)
            return super().read(*extent)

    index = IndexReader(SpyMemberFolder(archive.uri), archive.index_parts)
    lookup_key = ["example,site3)/17", 17, digest("<p>17</p>")]
    (block,) = index.blocks(lookup_key, lookup_key)
    (entry,) = index.entries(block, lookup_key, lookup_key)
    assert (entry.original_serial, len(reads)) == (167, 2)


def test_rejects_overwrite_and_opening_incomplete_archive(spark, folder, tmp_path):
    with pytest.raises(FileExistsError):
        WebArchive.write(create_dataframe(spark, [], SCHEMAS["pages"]), str(folder))
    with pytest.raises(FileNotFoundError):
        WebArchive.open(spark, str(tmp_path))


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://www.Example.com/A?b=1#c": "com,example)/A?b=1",
        "http://me@blog.example.org:8080?q": "org,example,blog:8080)/?q",
        "https://[::1]:443": "[::1])/",
        "mailto:me": "mailto:me",
        None: "",
    }
    keys_df = create_dataframe(spark, [*zip(expected_keys)], "url string").select(
        "url", url_key(col("url"))
    )
    assert dict(keys_df.collect()) == expected_keys


def test_parse_record_rejects_payload_digest_mismatch():
    record = format_record(
        Capture(1, None, digest("abc")), "2024-03-01T12:00:00Z", b"abd", None
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record)
