"""Tests for WARC round trips, file format and reads. All pages and corrupted data are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows
from tillwise.llm import warc
from tillwise.llm.queries import TABLE_SCHEMAS

PAGES = [
    (number, f"https://x.example/{number}", html)
    for number, html in enumerate(EDGE_CASE_TEXTS, 100)
] + [
    (1, "https://x.example/ä b\r\nWARC-Type: forged", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (3, "", "<p>same</p>"),
    (3, "", "<p>same</p>"),
    (None, "https://x.example/", "<p>same</p>"),
    (4, "https://x.example/", "\r\n\r\nWARC/1.1\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "with space")
    pages = with_conflicting_columns(
        spark.createDataFrame(PAGES, TABLE_SCHEMAS["pages"]).coalesce(2)
    )
    return warc.write_archives(pages, path), path


def test_round_trip_preserves_all_pages(archived):
    assert_same_rows(
        warc.read_pages(*archived),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )


def test_duplicate_payloads_become_revisits_of_largest_page_id(archived):
    def digest(html: str | None) -> str:
        return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()

    revisit_targets = {1: 3, 2: 3, None: 3, 100: 101}
    expected = [
        (
            page_id,
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            digest(html),
        )
        for page_id, _, html in PAGES
    ]
    assert_same_rows(warc.read_records(*archived).drop("url", "payload"), expected)


def test_revisit_resolves_when_its_response_is_filtered_out(archived):
    index, path = archived
    assert_same_rows(
        warc.read_pages(index.filter("page_id = 2"), path), [(2, None, "<p>same</p>")]
    )


def test_archives_can_be_read_sequentially_without_index(archived):
    headers = []
    for file in Path(archived[1], "archives").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                header_block.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    response_ids = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES)
    assert all(
        fields["WARC-Refers-To"] in response_ids
        for fields in headers
        if fields["WARC-Type"] != "response"
    )


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "a", "é"), (2, "b", "é"), (3, "c", "x"), (4, "d", "x")],
        TABLE_SCHEMAS["pages"],
    )
    index = warc.write_archives(pages.coalesce(1), str(tmp_path), min_revisit_bytes=2)
    assert_same_rows(
        index.select("page_id", "refers_to"), [(1, 2), (2, None), (3, None), (4, None)]
    )

    (file,) = (tmp_path / "archives").iterdir()
    file.write_bytes(file.read_bytes()[:-9])
    assert warc.read_records(index.filter("page_id < 4"), str(tmp_path)).count() == 3
    with pytest.raises(PythonException, match="CorruptRecordError"):
        warc.read_records(index, str(tmp_path)).collect()


def test_nearby_ranges_are_coalesced_within_gap_and_size_limits():
    def group_sizes(*entries: tuple) -> list[int]:
        index_rows = (
            dict(zip(("file", "offset", "length", "payload_bytes"), entry))
            for entry in entries
        )
        return list(map(len, warc.coalesce_ranges(index_rows)))

    far_offset = 2 * warc.MAX_GAP_BYTES
    assert group_sizes(
        ("a", 0, 9, 9),
        ("a", 9, 9, 9),
        ("a", 500, 9, 9),
        ("a", far_offset, 9, 9),
        ("b", far_offset, 9, 9),
    ) == [3, 1, 1]
    assert group_sizes(
        *(("a", 9 * i, 9, warc.MAX_READ_BYTES // 2) for i in range(5))
    ) == [2, 2, 1]
