"""Tests for WARC round trips and capture index ordering (against an in-memory sort). All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from pathlib import Path
from random import Random
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careops.llm.capture_index import build_capture_histories, merge_sorted, url_key
from careops.llm.queries import archived_pages
from careops.llm.warc import (
    arrow_uri,
    fetch_records,
    parse_records,
    read_archives,
    write_archives,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import sort_rows, rows


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=3)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_sorted([iter(sorted(run)) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a?z=1&b=2#top", "org,example)/a?b=2&z=1"),
        ("http://someone@m.example.org:8080", "org,example,m:8080)/"),
        ("not a url", "not%20a%20url"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_report_matches_brute_force(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(Random(1), 100_000),
    ] * 2
    urls = [None, "", "http://example.org/é a\r\nWARC-Type: x", "https://example.org/"]
    pages = [(20 - n, urls[n % 4], html) for n, html in enumerate(payloads)]
    pages += [(None, None, "one"), *[(30, "u", "x")] * 2]

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    report_df = archived_pages(spark, write_table(tmp_path, "pages", pages))
    assert rows(report_df.drop("url_key", "timestamp")) == sort_rows(
        build_expected_row(*page) for page in pages
    )
    assert archived_pages(spark, write_table(tmp_path / "empty", "pages", [])).isEmpty()


def test_capture_histories_are_sorted_across_shards_and_resolve_to_payloads(
    spark, tmp_path
):
    rng = Random(2)
    pages = [
        (n, f"http://example.org/{rng.randrange(99) * (n % 2)}", f"page {n % 800}")
        for n in range(900)
    ]
    pages_df = table(spark, tmp_path, "pages", pages).selectExpr(
        "*",
        "timestampadd(HOUR, page_id * 7919 % 500, TIMESTAMP_NTZ '2024-03-01') AS fetched",
    )
    options = {
        "captured_at": "fetched",
        "min_revisit_bytes": 7,
        "archive_bytes": 60_000,
    }
    archives_df = write_archives(
        with_conflicting_columns(pages_df, "payload sha1 size"),
        str(tmp_path / "a folder"),
        **options,
    )
    index_df = build_capture_histories(archives_df, shards=6, run_lines=100, fan_in=4)
    entries = sorted(index_df.collect())

    keys = [(entry.url_key, entry.timestamp) for entry in entries]
    assert keys == sorted(keys) and keys[0][1] == "20240301000000"
    assert sorted(entry.page_id for entry in entries) == list(range(900))
    assert (
        len({entry.shard for entry in entries if entry.url_key == "org,example)/0"}) > 1
    )
    revisits = {
        entry.page_id: entry.refers_to
        for entry in entries
        if entry.record_type == "revisit"
    }
    assert revisits == {n: n - 800 for n in range(810, 900)}

    records = read_archives(archives_df).collect()
    assert sorted(fetch_records(index_df).collect()) == sorted(records)
    payloads = {record.headers["warc-record-id"]: record.payload for record in records}
    for record in records:
        resolved_payload = payloads[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        assert (record.url, resolved_payload.decode()) == pages[
            int(record.headers["page-id"])
        ][1:]
    first_archive = archives_df.first()
    content = gzip.decompress(
        Path(unquote(urlparse(first_archive.archive).path)).read_bytes()
    )
    assert content.count(b"WARC/1.1\r\n") == first_archive.records


@pytest.mark.parametrize(
    ("content", "cut", "complaint"),
    [
        (b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n", -3, "cut short"),
        (
            b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx\r\n\r\n",
            None,
            "not one WARC record",
        ),
        (
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:A\r\n\r\n\r\n\r\n",
            None,
            "digest",
        ),
    ],
)
def test_rejects_corrupt_records(content, cut, complaint):
    # These records are corrupted on purpose.
    with pytest.raises(ValueError, match=complaint):
        list(parse_records(io.BytesIO(gzip.compress(content)[:cut])))


def test_converts_hadoop_uris_to_arrow_uris():
    uris = ["s3a://made-up/x", "s3n://made-up/x", "hdfs://node/s3a://", "file:/x"]
    assert list(map(arrow_uri, uris)) == ["s3://made-up/x", "s3://made-up/x", *uris[2:]]
