"""Deduplicate long word sequences that occur in an earlier document, using an FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content:

1. A window's anchor is its minimizer, the minimum hash of its short word n-grams. Consecutive
   windows with the same anchor form a passage. Equal windows have equal anchors, so they are routed
   to the same shard. Anchors that occur in only one document can't match and are filtered out.
2. Duplicate passages are shuffled only once. A skewed anchor, with too many distinct passages for
   one shard, is replaced by the hashes of its full windows, which spreads it over all shards.
3. Each shard indexes its passages and queries the index with them. Backward search gives the
   longest match in an earlier document at every word, and long enough matches are reported.

Hashes are used to route and deduplicate passages; the index compares the actual words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slopefit.errors import InvalidParams
from slopefit.llm.fm_index import FMIndex
from slopefit.llm.relational import (
    enrich_rows,
    lookup_join,
    choose_num_groups,
    assign_group,
    group_round_robin,
    identified_texts,
    aggregate_for_join,
    text_key,
)
from slopefit.llm.words import (
    WORD_PATTERN,
    Words,
    gram_hashes,
    ragged_range,
    run_starts,
    slice_by_size,
    to_utf8_bytes,
    split_words,
)
from slopefit.sources.files import materialize

_PASSAGE_KEYS = ["anchor", "passage"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_into_passages(
    texts: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    words = Words(to_utf8_bytes(texts["text"]))
    hashes = words.hashes()
    row, start = ragged_range(np.maximum(words.counts - window + 1, 0))
    positions = words.firsts[row] + start
    anchors = _sliding_minimum(
        gram_hashes(hashes, anchor_words), window - anchor_words + 1
    )[positions]
    _, offset_in_run = ragged_range(
        np.diff(run_starts(row, anchors), append=len(positions))
    )
    first_idx = np.flatnonzero(offset_in_run % window == 0)
    sizes = np.diff(first_idx, append=len(positions)) + window - 1
    extents = zip(positions[first_idx].tolist(), sizes.tolist())
    passage_hashes = [
        xxh3_64_intdigest(hashes[offset : offset + size]) for offset, size in extents
    ]
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(row[first_idx]),
            "text_key": texts["text_key"].take(row[first_idx]),
            "start": texts["start"].to_numpy()[row[first_idx]] + start[first_idx],
            "size": sizes,
            "anchor": anchors[first_idx].view(np.int64),
            "passage": np.array(passage_hashes, np.uint64).view(np.int64),
        }
    )


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Locate passages whose anchor occurs in multiple documents. Each is under two windows long."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"]):
                yield _split_into_passages(batch[row_slice], window, anchor_words)

    schema = (
        "doc_id long, text_key int, start long, size long, anchor long, passage long"
    )
    # This is the largest table and is needed only here. Persisting it preserves its lineage.
    passages = texts.mapInArrow(extract_passages, schema).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
        shared_anchors = aggregate_for_join(passages, ["anchor"], is_shared).filter(
            "shared"
        )
        return materialize(
            passages.join(shared_anchors, "anchor", "left_semi"), "passages"
        )
    finally:
        passages.unpersist()


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's words as `text`. Each document is shuffled and tokenized only once."""
    fields = [name for name in passages.columns if name != "doc_id"]
    by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )
    tokenized = lookup_join(by_doc, texts, "doc_id").select(
        "doc_id",
        "places",
        text_key().alias("found_key"),
        split_words("text").alias("words"),
    )
    exploded = tokenized.select("*", F.inline("places")).filter("found_key = text_key")
    text = F.concat_ws(" ", F.slice("words", F.col("start") + 1, F.col("size")))
    return exploded.select(*passages.columns, text.alias("text"))


def _split_skewed_anchors(
    passages: DataFrame, texts: DataFrame, window: int, most: int
) -> DataFrame:
    """Split passages into single windows if their anchor has more than `most` distinct passages."""
    passage_counts = passages.groupBy("anchor").agg(
        F.count_distinct("passage").alias("passages")
    )
    skewed_anchors = materialize(
        passage_counts.filter(F.col("passages") > most), "crowded-anchors"
    )
    if skewed_anchors.isEmpty():
        return passages
    skewed_texts = _with_passage_text(
        passages.join(skewed_anchors, "anchor", "left_semi"), texts
    )
    windows = _find_shared_passages(skewed_texts, window, anchor_words=window)
    return passages.join(skewed_anchors, "anchor", "left_anti").unionByName(windows)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages, query the index with them and return matches of `window`+ words.

    A passage is queried once for its first document if an earlier document has its anchor, and
    once for all of its later documents, which share the same matches.
    """
    words = pc.split_pattern(shard["text"].combine_chunks(), " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    _, doc_idx = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    index = FMIndex(
        np.insert(symbols, ends, 0), np.repeat(doc_idx, sizes + 1), int(sizes.max())
    )

    _, anchors = np.unique(shard["anchor"].to_numpy(), return_inverse=True)
    min_doc_idx = np.full(len(doc_idx), len(doc_idx))
    np.minimum.at(min_doc_idx, anchors, doc_idx)
    is_later, query_rows = np.nonzero(
        [doc_idx > min_doc_idx[anchors], shard["recurs"].to_numpy()]
    )
    query, offset = ragged_range(sizes[query_rows])
    lengths = index.matching_statistics(
        symbols[(ends - sizes)[query_rows][query] + offset],
        sizes[query_rows],
        doc_idx[query_rows] + is_later,
    )
    is_match = (lengths >= window) & ((offset == 0) | (np.roll(lengths, 1) <= lengths))
    passages = shard.select(["anchor", "passage", "doc_id"]).take(
        query_rows[query[is_match]]
    )
    return pa.table(
        [
            *passages.columns,
            is_later[query[is_match]] == 1,
            offset[is_match],
            lengths[is_match],
        ],
        ["anchor", "passage", "first_doc", "later", "offset", "length"],
    )


def find_repeated_intervals(
    documents: DataFrame, window: int = 50, shard_words: int = 400_000
) -> DataFrame:
    """Find intervals of `window` or more words that also occur in a document with a smaller id.

    Returns `doc_id, text_key, start, end`, with zero-based word offsets and an exclusive end.
    Intervals may overlap; together they cover every repeated window. A shard holds about
    `shard_words` words, and its task needs about 200 bytes of memory per word. The shard size
    doesn't affect which words are covered.
    """
    if window < 1 or shard_words < 1:
        raise InvalidParams("window and shard_words must be at least 1")
    texts = identified_texts(documents)
    full_texts = texts.withColumns(
        {"text_key": text_key(), "start": F.lit(0).cast("long")}
    )
    passages = _find_shared_passages(
        full_texts, window, anchor_words=max(window // 3, 1)
    )
    passages = _split_skewed_anchors(
        passages, texts, window, most=max(shard_words // (32 * window), 1)
    )

    deduped = passages.groupBy(*_PASSAGE_KEYS).agg(
        F.min(F.struct("doc_id", "text_key", "start", "size")).alias("first"),
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
    )
    deduped = materialize(
        deduped.select(*_PASSAGE_KEYS, "first.*", "recurs"), "distinct-passages"
    )
    num_shards = choose_num_groups(
        deduped, deduped.agg(F.sum("size")).first()[0] or 0, shard_words
    )

    def find_matches(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    sharded = _with_passage_text(deduped, texts).withColumn(
        "shard", assign_group("anchor", num_shards)
    )
    matches = group_round_robin(sharded, "shard").applyInArrow(
        find_matches,
        "anchor long, passage long, first_doc long, later boolean, offset long, length long",
    )
    matched_passages = passages.join(matches, _PASSAGE_KEYS).filter(
        "later = (doc_id > first_doc)"
    )
    return matched_passages.selectExpr(
        "doc_id",
        "text_key",
        "start + offset AS start",
        "start + offset + length AS end",
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent intervals into a sorted array of `spans`."""
    window_spec = Window.partitionBy("doc_id", "text_key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.expr(
        "CASE WHEN start > coalesce(reached, -1) THEN struct(start, reached) END"
    )
    by_text = intervals.withColumn("reached", prev_max_end).groupBy(
        "doc_id", "text_key"
    )
    span_starts = F.sort_array(F.collect_list(span_start)).alias("opened")
    by_text = by_text.agg(span_starts, F.max("end").alias("end"))
    # Each span ends at the running maximum of `end` just before the next span starts.
    ends = F.array_append(F.array_compact("opened.reached"), F.col("end"))
    spans = F.arrays_zip(F.col("opened.start").alias("start"), ends.alias("end"))
    return by_text.select("doc_id", "text_key", spans.alias("spans"))


def _remove_spans(spans: Column) -> Column:
    """Remove the words in `spans` from `text`, along with each word's trailing whitespace."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.size(words).cast("long"))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(parts), "")

    words_with_spacing = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
    # Passing the words through a one-element array splits the text once, not once per span.
    remaining = F.transform(F.array(words_with_spacing), join_remaining_words)[0]
    return F.concat(F.regexp_extract("text", r"^\s*", 0), remaining)


def remove_repeated_substrings(
    documents: DataFrame, window: int = 50, shard_words: int = 400_000
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Returns every row with its remaining `text`, original `n_words`, `n_removed` and
    `removed_spans` (zero-based word offsets, end exclusive). Remaining words keep their spacing.

    Duplicates within a document are kept. Rows that share an id form one document: each is cleaned,
    but they are not matched against each other. Rows with a null id are skipped and keep their
    text, as do rows with null, empty or short text. Existing columns with an output column's name
    are overwritten.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array())
        sizes = F.transform(spans, lambda span: span["end"] - span["start"])
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(
                _remove_spans(match["spans"])
            ),
            "n_words": F.size(split_words("text")).cast("long"),
            "n_removed": F.aggregate(
                sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
            ),
            "removed_spans": spans,
        }

    spans = _merge_intervals(find_repeated_intervals(documents, window, shard_words))
    return enrich_rows(
        documents,
        spans,
        {"doc_id": F.col("doc_id"), "text_key": text_key()},
        build_columns,
    )
