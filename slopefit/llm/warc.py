"""Resolve "not modified" WARC revisit records to the content of their original responses.

A crawler that receives status 304 stores only the headers. The content comes from the latest
earlier full response for the URL, provided that the validators match (RFC 9111, section 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.relational import enrich_rows, aggregate_for_join
from slopefit.llm.urls import canonical_url
from slopefit.operators.joins import prefilter_by_keys
from slopefit.sources.files import materialize

# Freshness and identity headers that a 304 response may update. Headers that describe the stored
# payload, the connection or the client session are excluded.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def _fields(header_block: Column) -> Column:
    """Unfold a header block and parse the `name: value` lines that follow its first line."""
    unfolded = F.regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    pattern = F.lit(r"\n([^:\s]+):([^\r\n]*)")
    names, values = (F.regexp_extract_all(unfolded, pattern, group) for group in (1, 2))
    trimmed = F.transform(values, lambda value: F.btrim(value, F.lit(" \t")))
    return F.arrays_zip(names.alias("name"), trimmed.alias("value"))


def get_header(headers: Column, name: str) -> Column:
    """Return a header's first value by case-insensitive name, or null if absent or empty."""
    matches = F.filter(headers, lambda field: F.lower(field["name"]) == name.lower())
    return F.nullif(F.get(matches, 0)["value"], F.lit(""))


def _split_head_and_body(data: Column, **extra_fields: Column) -> Column:
    """Split at the first blank line into a struct of `head` text, `rest` bytes and `extra_fields`.

    The struct is emitted by a generator, which Catalyst can't inline. Otherwise every filter on a
    field would re-evaluate the whole expression, including the search for the blank line.
    """
    before_crlf = F.substring_index(data.cast("string"), "\n\r\n", 1)
    before_lf = F.substring_index(F.concat(before_crlf, F.lit("\n")), "\n\n", 1)
    head_end = F.least(F.octet_length(before_crlf), F.octet_length(before_lf))
    is_bare_lf = F.substr(data, head_end + 2, F.lit(1)) == F.lit(b"\n")
    fields = extra_fields | {
        "head": F.make_valid_utf8(F.substr(data, F.lit(1), head_end).cast("string")),
        "rest": F.substr(data, head_end + F.when(is_bare_lf, 3).otherwise(4)),
    }
    return F.explode_outer(
        F.array(F.struct(*(col.alias(name) for name, col in fields.items())))
    )


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Replace a binary column holding one uncompressed WARC record per row with its parsed fields.

    Adds `record_id, warc_type, target_uri, warc_date, profile, truncated`, plus the HTTP response's
    `status`, `headers` (ordered name/value pairs) and `payload` (the bytes as stored). Missing or
    malformed fields are null. A block shorter than its declared length is marked `truncated`.
    WARC and HTTP header lines may end in CRLF or, as some servers send them, in a bare LF.
    """
    record = F.col(column)

    def get_warc_field(name: str, header_block: Column = record["warc"]) -> Column:
        value = F.regexp_extract(header_block, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    length = get_warc_field("Content-Length", record["head"]).try_cast("int")
    block = F.substr(record["rest"], F.lit(1), length)
    http = _split_head_and_body(
        block, warc=record["head"], is_short=F.length(record["rest"]) < length
    )
    split_df = raw_df.withColumn(
        column, _split_head_and_body(record.cast("binary"))
    ).withColumn(column, http)
    parsed_columns = {
        "record_id": get_warc_field("WARC-Record-ID"),
        "warc_type": F.lower(get_warc_field("WARC-Type")),
        "target_uri": F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")),
        "warc_date": get_warc_field("WARC-Date").try_cast("timestamp"),
        "profile": get_warc_field("WARC-Profile"),
        "truncated": get_warc_field("WARC-Truncated").isNotNull() | record["is_short"],
        "status": F.regexp_extract(record["head"], r"^HTTP/\S+ +(\d{3})", 1).try_cast(
            "int"
        ),
        "headers": _fields(record["head"]),
        "payload": record["rest"],
    }
    return split_df.withColumns(parsed_columns).drop(column)


def _is_full_response() -> Column:
    return F.expr(
        "warc_type = 'response' AND status = 200 AND payload IS NOT NULL AND truncated IS NOT TRUE"
    )


def _is_not_modified() -> Column:
    profile_matches = F.col("profile").rlike("server-not-modified>?$")
    return (F.col("warc_type") == "revisit") & F.coalesce(
        profile_matches, F.col("status") == 304
    )


def _capture_key() -> Column:
    """Build a response key that sorts by date, with record ID and content hash as tiebreakers."""
    content_hash = F.xxhash64("target_uri", "headers", "payload").alias("content")
    return F.struct("warc_date", "record_id", content_hash)


def _find_previous_captures(events: DataFrame, slice_seconds: int) -> DataFrame:
    """Return `url, warc_date, capture` with the latest earlier capture per URL and timestamp.

    Timestamps are bucketed into slices. One window runs within each slice and another across a
    URL's slices, so the time range bounds both partition sizes however often a URL is fetched.
    """
    timeline = events.groupBy("url", "warc_date").agg(F.max("capture").alias("capture"))
    timeline = timeline.withColumn(
        "slice", F.floor(F.unix_seconds("warc_date") / slice_seconds)
    )
    slices = aggregate_for_join(
        timeline, ["url", "slice"], F.max("capture").alias("capture")
    )

    def get_previous_capture(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("capture").over(window.rowsBetween(Window.unboundedPreceding, -1))

    carryover = slices.select(
        "url", "slice", get_previous_capture("slice", "url").alias("capture")
    )
    # Rows carried forward from earlier slices have a null date, so they sort first in their slice.
    combined = timeline.unionByName(carryover.dropna(), allowMissingColumns=True)
    previous_capture = get_previous_capture("warc_date", "url", "slice").alias(
        "capture"
    )
    return combined.select("url", "warc_date", previous_capture).dropna()


def _validators_match(new: Column, stored: Column) -> Column:
    """Compare ETags (weak comparison), else Last-Modified; null if no validator is on both sides."""
    etags = [
        F.regexp_replace(get_header(headers, "ETag"), "^W/", "")
        for headers in (new, stored)
    ]
    dates_match = get_header(new, "Last-Modified") == get_header(
        stored, "Last-Modified"
    )
    return F.coalesce(etags[0] == etags[1], dates_match)


def _merge_headers(
    new: Column, stored: Column, permitted_headers: tuple[str, ...]
) -> Column:
    """Upsert permitted headers from `new` into `stored`, replacing all stored values of each."""
    allowlist = [name.lower() for name in permitted_headers]
    new = F.coalesce(new, F.array())
    stored = F.coalesce(stored, F.array())
    updates = F.filter(new, lambda field: F.lower(field["name"]).isin(allowlist))
    names = F.transform(updates, lambda field: F.lower(field["name"]))
    unchanged = F.filter(
        stored, lambda field: ~F.array_contains(names, F.lower(field["name"]))
    )
    return F.concat(unchanged, updates)


def resolve_revisits(
    records: DataFrame,
    accept_unverified: bool = False,
    permitted_headers: tuple[str, ...] = PERMITTED_HEADERS,
    slice_seconds: int = 600,
) -> DataFrame:
    """Return not-modified revisits in `records` (see `parse_records`), backfilled where possible.

    Each revisit is matched to the latest strictly earlier response with the same canonical URL,
    status 200 and a complete payload. Ties are broken by the greatest `record_id`. The output
    includes the matched `response_id` and `response_date`, and an `outcome`:

    - `resolved`: the validators match. `status` becomes 200, and `payload` and `headers` come from
      the response, with `permitted_headers` updated from the revisit.
    - `mismatch`: the validators differ, so the content changed in between. Not backfilled.
    - `unverified`: the records share no validator type. Backfilled if `accept_unverified`.
    - `no_response`: no response matches, or the revisit lacks a valid URL or date.

    Revisits with other profiles are excluded. Duplicate revisits are preserved, while responses are
    deduplicated. Existing columns with an output column's name are overwritten. Payloads are
    excluded from the as-of join and prefiltered, so few unreferenced ones are shuffled.
    """
    if slice_seconds < 1:
        raise InvalidParams("slice_seconds must be at least 1")
    events = records.select(
        "target_uri",
        "warc_date",
        _is_not_modified().alias("is_revisit"),
        F.when(_is_full_response(), _capture_key()).alias("capture"),
    )
    events = materialize(
        events.withColumn("url", canonical_url("target_uri")), "captures"
    )
    events = events.dropna(subset=["url", "warc_date"]).filter(
        "is_revisit OR capture IS NOT NULL"
    )
    lookup = (
        events.filter("is_revisit").select("target_uri", "url", "warc_date").distinct()
    )
    lookup = lookup.join(
        _find_previous_captures(events, slice_seconds), ["url", "warc_date"]
    )
    lookup = materialize(lookup.drop("url"), "revisits")

    responses = records.select(
        F.when(_is_full_response(), _capture_key()).alias("capture"),
        F.struct("headers", "payload").alias("stored"),
    )
    responses = prefilter_by_keys(responses, lookup, "capture")
    responses = aggregate_for_join(
        responses, ["capture"], F.any_value("stored").alias("stored")
    )

    def build_output_columns(response: Column) -> dict[str, Column]:
        new, stored = F.col("headers"), response["stored"]
        is_match = _validators_match(new, stored["headers"])
        should_fill = response.isNotNull() & F.coalesce(
            is_match, F.lit(accept_unverified)
        )
        outcome = F.when(response.isNull(), "no_response").when(is_match, "resolved")
        return {
            "outcome": outcome.when(~is_match, "mismatch").otherwise("unverified"),
            "response_id": response["capture"]["record_id"],
            "response_date": response["capture"]["warc_date"],
            "status": F.when(should_fill, 200).otherwise(F.col("status")),
            "headers": F.when(
                should_fill, _merge_headers(new, stored["headers"], permitted_headers)
            ).otherwise(new),
            "payload": F.when(should_fill, stored["payload"]).otherwise(
                F.col("payload")
            ),
        }

    # `response_id` temporarily holds the full capture key, which is the join key for the payloads.
    revisits = enrich_rows(
        records.filter(_is_not_modified()),
        lookup,
        {"target_uri": F.col("target_uri"), "warc_date": F.col("warc_date")},
        lambda lookup_row: {"response_id": lookup_row["capture"]},
    )
    return enrich_rows(
        revisits, responses, {"capture": F.col("response_id")}, build_output_columns
    )
