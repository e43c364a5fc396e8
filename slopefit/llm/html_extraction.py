"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

No single task processes all pages of a host. Each task first merges its pages that have the same
shape. A host's shapes are then aligned in salted groups, and the few partial results are merged.
All merges are streamed in shape hash order, so a wrapper doesn't depend on the input partitioning.

A wrapper is joined to every page it applies to, so a host whose wrapper grows too large gets one
wrapper per layout instead. Wrappers are never truncated.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slopefit.errors import InvalidParams
from slopefit.llm.article_slots import article_blocks, body_labels
from slopefit.llm.html_tokens import parse_page
from slopefit.llm.relational import (
    enrich_rows,
    aggregate_after_join,
    aggregate_for_join,
)
from slopefit.llm.urls import host_of
from slopefit.llm.words import slice_by_size, to_utf8_bytes
from slopefit.llm.wrappers import (
    ROOT,
    Term,
    from_json,
    generalize,
    pattern,
    place_within,
    iter_path_ids,
    term_count,
    to_json,
)
from slopefit.sources.files import materialize

_SCHEMA = (
    "host string, layout long, shape long, pages long, pattern string, wrapper string"
)
_ARROW_SCHEMA = pa.schema(
    (name, pa.string() if dtype == "string" else pa.int64())
    for name, dtype in map(str.split, _SCHEMA.split(","))
)
_ROWS_PER_BATCH = 256

# Minimum page count for a container to get its own layout. Pages with a rarer container, such as
# one named after its article, use the enclosing element's wrapper, which covers the site template.
_LAYOUT_PAGES = 16

_Key = tuple[str, int, int]


def _decode_html(html: pa.Array) -> Iterator[str]:
    return (page.decode("utf-8-sig", "replace") for page in to_utf8_bytes(html))


def _to_record_batches(
    wrappers: Iterable[tuple[_Key, Term | None]],
) -> Iterator[pa.RecordBatch]:
    def serialize(term: Term | None) -> tuple:
        return (
            (term.pages, pattern(term), to_json(term)) if term else (None, None, None)
        )

    for rows in batched(
        ((*key, *serialize(term)) for key, term in wrappers), _ROWS_PER_BATCH
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_ARROW_SCHEMA)


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["html"]):
            merged: dict[_Key, Term] = {}
            for host, html in zip(
                batch["host"][rows].to_pylist(), _decode_html(batch["html"][rows])
            ):
                page, _ = parse_page(html)
                key = host, ROOT, xxh3_64_intdigest(pattern(page).encode()) >> 1
                merged[key] = generalize(merged[key], page) if key in merged else page
            yield from _to_record_batches(merged.items())


def _align_shapes(
    shapes: DataFrame, salts: int, max_terms: int | None = None
) -> DataFrame:
    """Merge shapes into one wrapper per host, layout and salt, storing the salt in `shape`.

    The wrapper is null if it, or any wrapper merged into it, exceeds `max_terms`.
    """

    def merge_wrappers(rows: Iterator[dict]) -> Term | None:
        wrapper = None
        for _, shape_rows in groupby(rows, itemgetter("shape")):
            if (first := next(shape_rows)["wrapper"]) is None:
                return None
            rest = (from_json(row["wrapper"]) for row in shape_rows)
            shape = reduce(generalize, rest, from_json(first))
            wrapper = generalize(wrapper, shape) if wrapper else shape
            if max_terms and term_count(wrapper) > max_terms:
                return None
        return wrapper

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter(*keys))
        return _to_record_batches((key, merge_wrappers(group)) for key, group in groups)

    keys = "host", "layout", "salt"
    salted = shapes.withColumn("salt", F.pmod("shape", salts)).select(
        *keys, "shape", "wrapper"
    )
    ordered = salted.repartition(*keys).sortWithinPartitions(*keys, "shape")
    return ordered.mapInArrow(align_partition, _SCHEMA)


def _article_path(html: Column) -> Column:
    """Return the path ids from the root to the article container, inferred from each page alone."""

    @F.arrow_udf("array<long>")
    def find_paths(html: pa.Array) -> pa.Array:
        pages = (
            page for rows in slice_by_size(html) for page in _decode_html(html[rows])
        )
        labels = (body_labels(*parse_page(page, numbered=True)) for page in pages)
        paths = [list(accumulate(path, place_within, initial=ROOT)) for path in labels]
        return pa.array(paths, pa.list_(pa.int64()))

    return find_paths(html)


def _shapes_by_layout(pages: DataFrame) -> DataFrame:
    """Return the shapes of `host, html` rows, repeated for each layout whose container they have."""

    @F.arrow_udf("array<long>")
    def extract_path_ids(wrappers: pa.Array) -> pa.Array:
        path_ids = [
            sorted({*iter_path_ids(from_json(wrapper.as_py()))}) for wrapper in wrappers
        ]
        return pa.array(path_ids, pa.list_(pa.int64()))

    keys = ["host", "layout"]
    shapes = materialize(
        pages.mapInArrow(_merge_equal_shapes, _SCHEMA).drop("pattern"), "shapes"
    )
    containers = shapes.withColumn(
        "layout", F.explode(extract_path_ids("wrapper"))
    ).drop("wrapper")
    containers = materialize(
        containers.groupBy(*keys, "shape").agg(F.sum("pages").alias("pages")), "places"
    )
    page_counts = aggregate_for_join(containers, keys, F.sum("pages").alias("pages"))
    frequent = page_counts.filter(
        (F.col("pages") >= _LAYOUT_PAGES) | (F.col("layout") == ROOT)
    )
    paths = pages.select("host", _article_path(F.col("html")).alias("route"))
    paths = materialize(paths.distinct(), "routes")
    path_nodes = paths.select("*", F.posexplode("route").alias("depth", "layout"))
    innermost = F.max_by("layout", "depth").alias("layout")
    layouts = aggregate_after_join(
        path_nodes.join(frequent, keys), ["host", "route"], innermost
    ).select(*keys)
    layout_shapes = containers.join(
        materialize(layouts.distinct(), "layouts"), keys
    ).drop("pages")
    return shapes.drop("layout").join(layout_shapes, ["host", "shape"])


def infer_wrappers(
    pages: DataFrame, salts: int = 256, max_terms: int = 2000
) -> DataFrame:
    """Infer `host, layout, pages, pattern, wrapper` for every host in the `url, html` rows.

    `pattern` is the human-readable expression, and `wrapper` is its JSON form with statistics.
    Duplicate pages each count; pages without markup or an absolute URL are ignored.

    Each host gets one wrapper, with `layout` set to `ROOT`, unless it exceeds `max_terms`. In that
    case the host gets one wrapper per article container, with the container's path id as `layout`.
    These wrappers are inferred from all pages that have the container, even if their own article
    is elsewhere, and have no size limit.
    """
    if salts < 1 or max_terms < 1:
        raise InvalidParams("salts and max_terms must be at least 1")
    valid_pages = pages.select(
        host_of("url").alias("host"), F.col("html").cast("string")
    ).dropna()
    shapes = valid_pages.mapInArrow(_merge_equal_shapes, _SCHEMA)
    by_host = _align_shapes(_align_shapes(shapes, salts, max_terms), 1, max_terms)
    by_host = materialize(by_host.drop("shape"), "wrappers")
    oversized_hosts = by_host.filter(F.isnull("wrapper")).select("host")
    if oversized_hosts.isEmpty():
        return by_host
    by_layout = _align_shapes(
        _align_shapes(
            _shapes_by_layout(valid_pages.join(oversized_hosts, "host")), salts
        ),
        1,
    )
    by_layout = materialize(by_layout.drop("shape"), "layout-wrappers")
    return by_host.filter(F.isnotnull("wrapper")).union(by_layout)


def _with_layout(pages: DataFrame, wrappers: DataFrame, layout_col: str) -> DataFrame:
    """Add the innermost id on each page's article path for which its host has a wrapper."""
    layout_wrappers = wrappers.filter(F.col("layout") != ROOT)
    if layout_wrappers.isEmpty():
        return pages.withColumn(layout_col, F.lit(ROOT))

    def resolve_layout(match: Column) -> dict[str, Column]:
        path = _article_path(F.when(match.isNotNull(), F.col("html").cast("string")))
        known_layouts = F.filter(
            path, lambda path_id: F.array_contains(match["layouts"], path_id)
        )
        return {
            layout_col: F.coalesce(
                F.try_element_at(known_layouts, F.lit(-1)), F.lit(ROOT)
            )
        }

    layouts = aggregate_for_join(
        layout_wrappers, ["host"], F.collect_list("layout").alias("layouts")
    )
    return enrich_rows(
        pages,
        materialize(layouts, "host-layouts"),
        {"host": host_of("url")},
        resolve_layout,
    )


def main_text(html: str, wrapper: Term | None = None) -> str:
    """Extract a page's article, using single-page heuristics for parts the wrapper doesn't cover."""
    page, blocks = parse_page(html, numbered=True)
    aligned = generalize(wrapper, page) if wrapper else page
    return "\n".join(blocks[index] for index in article_blocks(aligned, blocks))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a `text` column to `url, html` rows, holding the article with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines in page order. A plain paragraph inside the article is kept however many pages
    repeat it, unless it only says "Advertisement". `wrappers` is the output of `infer_wrappers`,
    and is inferred from `pages` by default.

    All input rows are preserved. Null markup, or a page without an article, gives an empty string.
    Pages without a host or wrapper fall back to single-page heuristics. Identical pages of a host
    get identical text, and an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrappers: pa.Array) -> pa.Array:
        chunks = []
        for rows in slice_by_size(html):
            serialized = wrappers[rows].to_pylist()
            parsed = {
                json_str: json_str and from_json(json_str)
                for json_str in set(serialized)
            }
            texts = map(
                main_text, _decode_html(html[rows]), map(parsed.get, serialized)
            )
            chunks.append(pa.array(texts, pa.string()))
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    layout_col = f"layout_{uuid4().hex}"
    return enrich_rows(
        _with_layout(pages, wrappers, layout_col),
        wrappers.select("host", "layout", "wrapper"),
        {"host": host_of("url"), "layout": F.col(layout_col)},
        lambda match: {"text": extract(F.col("html").cast("string"), match["wrapper"])},
    ).drop(layout_col)
