import gzip
import io
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pytest

from stemhouse.llm.capture_index import build_capture_index, merge_runs
from stemhouse.llm.queries import archived_captures
from stemhouse.llm.tables import read_table
from stemhouse.llm.url_parts import url_key
from stemhouse.llm.warc import read_archives, write_archives
from stemhouse.llm.warc_records import pack_record, unpack_records
from tests.compare import assert_same_rows, data_folder
from tests.llm.corpus import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def brute_force_records(pages: list[tuple]) -> list[tuple]:
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(
            (pid for pid, _, body in pages if body == html and pid is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and page_id != max_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    return expected


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 64])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = Random(count)
    runs = [
        sorted(rng.choices(range(50), k=rng.choice([0, 1, 30]))) for _ in range(count)
    ]
    assert list(merge_runs(runs)) == sorted(entry for run in runs for entry in run)


def test_truncated_archive_raises():
    record = pack_record({"WARC-Type": "resource"}, b"block")
    assert [entry[0] for entry in unpack_records(io.BytesIO(record * 2))] == [
        0,
        len(record),
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(unpack_records(io.BytesIO(record + record[:-3])))


def test_edge_case_pages_round_trip(spark, scratch, tmp_path):
    # Synthetic data that mimics record boundaries and injected headers.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large = "é" * 500
    small = "x" * 999
    url = "http://example.org/"
    pages = [
        (1, url, large),
        (9, f"{url}é x\r\nPage-ID: 4", large),
        (9, url, large),
        (None, url, large),
    ]
    pages += [
        (-2, None, large),
        (3, url, small),
        (4, url, small),
        (5, "", None),
        (5, url, ""),
    ]
    pages += [
        (6, url, fake_boundary),
        (7, url, random_text(Random(1), 100_000)),
        *[(None, url, "y" * 1000)] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "digest", "captured"
    )
    folder = str(tmp_path / "new archives")
    archives = write_archives(pages_df.coalesce(2), folder, scratch, archive_bytes=1500)
    records = read_archives(archives)
    assert archives.count() > 2
    assert_same_rows(records.select(*RECORD_COLUMNS), brute_force_records(pages))
    stored_payloads = {row.payload for row in records.collect()}
    assert stored_payloads == {None, *((html or "").encode() for _, _, html in pages)}

    def read_header(row, name: str) -> bytes:
        content = Path(unquote(urlparse(row.archive).path)).read_bytes()
        record = gzip.decompress(content[row.offset : row.offset + row.length])
        return re.search(rb"\r\n%b: (\S+)" % name.encode(), record)[1]

    response_ids = {
        read_header(row, "WARC-Record-ID")
        for row in records.filter("page_id = 9").collect()
    }
    assert {
        read_header(r, "WARC-Refers-To") for r in records.collect() if r.refers_to
    } <= response_ids


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@m.example.org": "org,example,m)/",
        "http://example.org/a b": "org,example)/a%20b",
        "about:blank": "",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_capture_index_is_sorted_across_runs_and_merges(spark, scratch):
    rng = Random(2)
    captures = [
        (
            rng.choice(["hot", "hot", "hot/1", f"p{i % 40}"]),
            rng.randint(1965, 1975),
            i - 99,
        )
        for i in range(600)
    ]
    pages_df = spark.createDataFrame(
        [
            (pid, f"http://a.org/{p}", "", datetime(y, 1, 1, tzinfo=UTC))
            for p, y, pid in captures
        ],
        f"{PAGES_SCHEMA}, seen timestamp",
    )
    records = read_archives(
        write_archives(pages_df, scratch.uri, scratch, captured="seen")
    )
    records = with_conflicting_columns(records, "sort_key", "capture_no")
    index = build_capture_index(records, scratch, captures_per_merge=40)

    totals = Counter(path for path, _, _ in captures)
    running_counts = Counter()
    expected = []
    for index_no, (path, _, page_id) in enumerate(sorted(captures), start=1):
        running_counts[path] += 1
        expected.append((page_id, index_no, running_counts[path], totals[path], "own"))
    assert_same_rows(
        index["page_id", "index_no", "capture_no", "n_captures", "sort_key"], expected
    )


def test_archived_captures_matches_brute_force(spark):
    folder = data_folder("sf0.01")
    expected = brute_force_records(read_table(spark, folder, "pages").collect())
    assert_same_rows(archived_captures(spark, folder).select(*RECORD_COLUMNS), expected)
