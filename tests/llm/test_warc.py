"""Tests for WARC record parsing and revisit resolution. All records and sites are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from slopefit.llm.urls import canonical_url
from slopefit.llm.warc import parse_records, resolve_revisits
from slopefit.sources.tables import create_dataframe
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import assert_extra_columns_unchanged, with_conflicting_columns

URL = "http://site.example/page"
ETAG = 'ETag: "v"'
START = datetime(2025, 3, 9, tzinfo=UTC)
PROFILES = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id,
    offset_seconds,
    status=200,
    headers=(ETAG,),
    url=URL,
    payload=None,
    newline="\r\n",
    **fields,
) -> bytes:
    payload = record_id.encode() * (status != 304) if payload is None else payload
    http_block = (
        newline.join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + payload
    )
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Profile": PROFILES + "server-not-modified" if status == 304 else None,
        "Record-ID": record_id,
        "Date": (
            None
            if offset_seconds is None
            else f"{START + timedelta(seconds=offset_seconds):%FT%TZ}"
        ),
        "Target-URI": url,
    } | fields
    lines = [f"WARC-{field}: {value}" for field, value in fields.items() if value]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(http_block)}", "", ""]
    )
    return warc_header.encode() + http_block + b"\r\n\r\n"


def make_archive_df(spark, records):
    return parse_records(
        create_dataframe(spark, [(raw,) for raw in records], "record binary")
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTP://me:pw@Site.Example.:80": "http://site.example/",
        " https://site.example:443/a/./b/../c/..?b=2&utm_source=x&a=1#top ": (
            "https://site.example/a/?a=1&b=2"
        ),
        "https://site.example:80/%7euser/%c3%a9%2f%zz?utm_medium=y": (
            "https://site.example:80/~user/%C3%A9%2F%zz"
        ),
        "http://[::1]:8080/../A//b/?%41=1": "http://[::1]:8080/A//b/?A=1",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = create_dataframe(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


@pytest.mark.parametrize("newline", ["\r\n", "\n"])
@pytest.mark.parametrize("opening", [b"", b"\n\n", b"\r\n"])
def test_parses_record_and_preserves_payload_bytes(spark, newline, opening):
    payload = opening + bytes(range(256)) + b"\r\n\r\nmore"
    headers = ["Set-Cookie: a=1", "set-cookie: b=2", "X-Long:  één", "\ttwee "]
    raw = make_warc_record(
        "<urn:1>", 5, headers=headers, payload=payload, newline=newline
    )
    (parsed,) = collect_tuples(make_archive_df(spark, [raw]))
    assert parsed[:7] == (
        "<urn:1>",
        "response",
        URL,
        datetime(2025, 3, 9, 0, 0, 5),
        None,
        False,
        200,
    )
    header_pairs = [(field["name"], field["value"]) for field in parsed[7]]
    assert header_pairs == [
        ("Set-Cookie", "a=1"),
        ("set-cookie", "b=2"),
        ("X-Long", "één twee"),
    ]
    assert parsed[8] == payload


def test_resolves_revisits_with_lf_or_mixed_header_line_endings(spark):
    payload = b"one\r\n\r\ntwo\n\nthree"
    header_cases = {"bare": [ETAG], "mixed": [ETAG + "\r"]}
    records = []
    for name, headers in header_cases.items():
        records.append(
            make_warc_record("old", 0, 200, headers, URL + name, payload, newline="\n")
        )
        records.append(make_warc_record(name, 1, 304, url=URL + name))
    result_df = resolve_revisits(make_archive_df(spark, records)).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(result_df, [(name, "resolved", payload) for name in header_cases])


@pytest.mark.parametrize("slice_seconds", [1, 40, 10**6])
def test_as_of_join_matches_brute_force(spark, slice_seconds):
    rng = random.Random(1)
    pages = [rng.choice([0, 0, rng.randrange(40)]) for _ in range(500)]
    visits = [
        (page, rng.randrange(300), f"r{i}", rng.choice([200, 304, 404]))
        for i, page in enumerate(pages)
    ]
    url_templates = ["http://site.example/{}", "HTTP://SITE.example:80/{}#x"]
    records = [
        make_warc_record(
            record_id,
            offset_seconds,
            status,
            url=rng.choice(url_templates).format(page),
        )
        for page, offset_seconds, record_id, status in visits
    ]
    expected = []
    for page, offset_seconds, record_id, _ in (
        visit for visit in visits if visit[3] == 304
    ):
        earlier_responses = [
            v for v in visits if v[0] == page and v[1] < offset_seconds and v[3] == 200
        ]
        latest_id = max(earlier_responses)[2] if earlier_responses else None
        expected.append((record_id, latest_id, (latest_id or "").encode()))
    result_df = resolve_revisits(
        make_archive_df(spark, records), slice_seconds=slice_seconds
    )
    assert_same_rows(result_df.select("record_id", "response_id", "payload"), expected)


@pytest.mark.parametrize("lenient", [False, True])
def test_etag_and_last_modified_determine_outcome(spark, lenient):
    monday, tuesday = (
        f"Last-Modified: {day} 2025 00:00:00 GMT" for day in ("3 Mar", "4 Mar")
    )
    cases = [
        (['ETag: "a"', monday], ['etag: W/"a"', tuesday], "resolved"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [tuesday], "mismatch"),
        ([monday], ['ETag: "a"'], "unverified"),
        ([], [], "unverified"),
    ]
    records, expected = [], []
    for i, (stored_headers, revisit_headers, outcome) in enumerate(cases):
        url = f"{URL}{i}"
        expect_payload = outcome == "resolved" or lenient and outcome == "unverified"
        records += [
            make_warc_record("older", 0, 200, revisit_headers, url),
            make_warc_record("old", 1, 200, stored_headers, url),
        ]
        records.append(make_warc_record("new", 2, 304, revisit_headers, url))
        expected.append(
            (url, outcome, *((200, b"old") if expect_payload else (304, b"")))
        )
    result_df = resolve_revisits(
        make_archive_df(spark, records), accept_unverified=lenient
    )
    assert_same_rows(
        result_df.select("target_uri", "outcome", "status", "payload"), expected
    )


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Type: text/html",
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
        'ETag: "v"',
    ]
    revisit_headers = [
        'ETag: "v"',
        "content-length: 0",
        "Set-Cookie: x=1",
        "VARY: c",
        "Expires: never",
    ]
    result_df = resolve_revisits(
        make_archive_df(
            spark,
            [
                make_warc_record("old", 0, 200, stored_headers),
                make_warc_record("new", 1, 304, revisit_headers),
            ],
        )
    )
    merged_headers = [f"{name}: {value}" for name, value in result_df.first().headers]
    assert merged_headers == [
        *stored_headers[:2],
        'ETag: "v"',
        "VARY: c",
        "Expires: never",
    ]


def test_handles_duplicate_malformed_and_incomplete_records(spark):
    large_payload = b"x" * 3_000_000
    records = [make_warc_record("whole", 0, payload=large_payload)] * 2 + [
        make_warc_record("again", 9, 304)
    ] * 2
    # Deliberately corrupted records.
    records += [
        make_warc_record("declared", 1, Truncated="length"),
        make_warc_record("cut off", 2)[:-8],
        None,
        b"",
        b"\xff",
    ]
    records += [
        make_warc_record("no date", None, 304),
        make_warc_record("no url", 9, 304, url=None),
        make_warc_record("undated", None),
    ]
    records += [
        make_warc_record(
            "by digest", 9, 304, Profile=PROFILES + "identical-payload-digest"
        )
    ]
    records += [
        make_warc_record("no profile", 9, 304, Profile=None),
        make_warc_record("simultaneous", 0, 304),
    ]
    result_df = resolve_revisits(
        with_conflicting_columns(
            make_archive_df(spark, records), "outcome", "url", "capture"
        )
    )
    assert_extra_columns_unchanged(result_df)
    expected = [
        (record_id, "resolved", "whole", large_payload)
        for record_id in ("again", "again", "no profile")
    ]
    expected += [
        (record_id, "no_response", None, b"")
        for record_id in ("no date", "no url", "simultaneous")
    ]
    assert_same_rows(
        result_df.select("record_id", "outcome", "response_id", "payload"), expected
    )


def test_empty_archive_returns_no_rows(spark):
    assert (
        resolve_revisits(make_archive_df(spark, [])).select("outcome").collect() == []
    )
