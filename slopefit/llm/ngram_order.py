"""Sort each document's word n-grams by corpus-wide document frequency, rarest first.

A corpus has about as many n-grams as words, so they are counted in packed arrays, not one per row.
Documents are partitioned into blocks of bounded size. Each block emits one partial count per
distinct n-gram, shuffled by hash range. Each range sums the counts and reports those above one back
to the blocks. An n-gram that occurs in every document therefore costs one entry per block.

Each n-gram is a 56-bit hash whose counter is keyed by its range and the next 32 bits. Occasional
counter collisions overestimate frequencies, but the order stays consistent across all documents.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from slopefit.llm.relational import (
    choose_num_groups,
    assign_group,
    group_round_robin,
    identified_texts,
)
from slopefit.llm.words import (
    Words,
    gram_hashes,
    ragged_range,
    run_starts,
    to_utf8_bytes,
)
from slopefit.sources.files import materialize

_HASH_BITS = 56
_COUNTER_BITS = 32


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the parent row index of each."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_parent_indices().to_numpy()


def _ngram_sets(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document ids and distinct (id index, n-gram) pairs, sorted by n-gram."""
    block = block.sort_by("doc_id")
    doc_ids, row_to_doc = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
    words = Words([text.lower() for text in to_utf8_bytes(block["text"])])
    # Zero-pad each text so that one with fewer than n words still yields a single n-gram.
    padded = np.insert(words.hashes(), np.repeat(words.firsts + words.counts, n - 1), 0)
    row, start = ragged_range(
        np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
    )
    grams = gram_hashes(padded, n)[words.firsts[row] + row * (n - 1) + start]
    grams = (grams >> (64 - _HASH_BITS)).view(np.int64)
    order = np.argsort(grams, kind="stable")
    doc_idx = row_to_doc[row[order]]
    grams = grams[order]
    distinct_idx = run_starts(grams, doc_idx)
    return doc_ids, doc_idx[distinct_idx], grams[distinct_idx]


def _count_block(block: pa.Table, n: int, dropped_bits: int) -> pa.Table:
    counters = _ngram_sets(block, n)[2] >> dropped_bits
    first_idx = run_starts(counters)
    counts = np.diff(first_idx, append=len(counters))
    counters = counters[first_idx]
    starts = run_starts(counters >> _COUNTER_BITS)
    # Nearly all counts are 1, so explicit counts are stored only for repeated counters.
    repeated = np.flatnonzero(counts > 1)
    repeated_starts = np.searchsorted(repeated, starts)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "range": (counters[starts] >> _COUNTER_BITS).astype(np.int32),
            "once": _to_list_array(
                counters[counts == 1].astype(np.int32), starts - repeated_starts
            ),
            "counters": _to_list_array(
                counters[repeated].astype(np.int32), repeated_starts
            ),
            "counts": _to_list_array(
                counts[repeated].astype(np.int32), repeated_starts
            ),
        }
    )


def _merge_range_counts(sent: pa.Table) -> pa.Table:
    """Sum partial counts and return each block's counters above one, with their frequency classes.

    Classes range from 1 to 127, with four per doubling of the count. They fit in the bits above
    the hash in a long, so a numeric sort orders n-grams by frequency.
    """
    (singletons, singleton_rows), (repeated, repeated_rows) = _flatten_lists(
        sent["once"]
    ), _flatten_lists(sent["counters"])
    counters = np.append(singletons, repeated)
    rows = np.append(singleton_rows, repeated_rows)
    counts = np.append(
        np.ones(len(singletons), np.int32), _flatten_lists(sent["counts"])[0]
    )
    order = np.argsort(counters)
    first_idx = run_starts(counters[order])
    totals = np.empty(len(order), np.int64)
    sums = np.add.reduceat(counts[order], first_idx, dtype=np.int64)
    totals[order] = np.repeat(sums, np.diff(first_idx, append=len(order)))
    shared = np.flatnonzero(totals > 1)
    shared = shared[np.argsort(rows[shared], kind="stable")]
    starts = np.searchsorted(rows[shared], np.arange(len(sent)))
    classes = np.minimum(4 * np.log2(totals[shared]) - 3, 127).astype(np.int8)
    return pa.table(
        {
            "block": sent["block"],
            "range": sent["range"],
            "counters": _to_list_array(counters[shared], starts),
            "classes": _to_list_array(classes, starts),
        }
    )


def _order_block(
    block: pa.Table,
    frequencies: pa.Table,
    n: int,
    dropped_bits: int,
    threshold: Fraction,
) -> pa.Table:
    doc_ids, doc_idx, grams = _ngram_sets(block, n)
    low_bits, rows = _flatten_lists(frequencies["counters"])
    ranges = frequencies["range"].to_numpy().astype(np.int64)
    counters = ranges[rows] << _COUNTER_BITS | low_bits.view(np.uint32)
    order = np.argsort(counters)
    positions = np.searchsorted(counters[order], grams >> dropped_bits)
    is_shared = np.append(counters[order], -1)[positions] == grams >> dropped_bits
    classes = np.append(_flatten_lists(frequencies["classes"])[0][order], 0).astype(
        np.int64
    )[positions]
    keys = np.where(is_shared, classes, 0) << _HASH_BITS | grams

    sizes = np.bincount(doc_idx, minlength=len(doc_ids))
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(doc_ids))
    is_candidate = (n_shared * threshold.denominator >= sizes * threshold.numerator) & (
        sizes > 0
    )
    doc_idx, keys = doc_idx[is_candidate[doc_idx]], keys[is_candidate[doc_idx]]
    order = np.lexsort((keys, doc_idx))
    ngram_sets = np.split(keys[order], np.cumsum(sizes * is_candidate)[:-1])
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "fingerprint": pa.array(
                [xxh3_128_digest(keys) if len(keys) else None for keys in ngram_sets],
                pa.binary(),
            ),
            "grams": pa.array(
                [
                    keys[len(keys) - count :]
                    for keys, count in zip(ngram_sets, n_shared)
                ],
                pa.list_(pa.int64()),
            ),
        }
    )


def build_ordered_sets(
    documents: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's `doc_id` and the `size`, `fingerprint` and `grams` of its n-gram set.

    `grams` is sorted by ascending frequency. N-grams unique to the document would sort first and
    are omitted. If those alone make the similarity `threshold` unreachable, the document gets
    empty `grams` and a null fingerprint.
    """
    texts = identified_texts(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_blocks = choose_num_groups(texts, total_bytes, block_bytes)
    dropped_bits = max(_HASH_BITS - _COUNTER_BITS - (num_blocks.bit_length() - 1), 0)

    def group_by_block() -> GroupedData:
        return group_round_robin(
            texts.withColumn("block", assign_group("doc_id", num_blocks)), "block"
        )

    def count_ngrams(block: pa.Table) -> pa.Table:
        return _count_block(block, n, dropped_bits)

    def order_ngrams(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _order_block(block, frequencies, n, dropped_bits, threshold)

    partial_counts = group_by_block().applyInArrow(
        count_ngrams,
        "block int, range int, once array<int>, counters array<int>, counts array<int>",
    )
    frequencies = group_round_robin(partial_counts, "range").applyInArrow(
        _merge_range_counts,
        "block int, range int, counters array<int>, classes array<tinyint>",
    )
    cogrouped = group_by_block().cogroup(group_round_robin(frequencies, "block"))
    schema = "doc_id long, size long, fingerprint binary, grams array<long>"
    return materialize(cogrouped.applyInArrow(order_ngrams, schema), "ngram-sets")
