"""Detect short benchmark items in long documents, using only built-in Spark functions.

Containment is the fraction of an item's word shingles that appear in a document. Fixed-length
sketches would miss a short item in a long document, so the search is partitioned by size, following
Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016):

1. Items are partitioned by shingle count, in powers of two. The threshold and the partition's
   bounds determine the length of its MinHash signatures (an item's smallest hashes) and how many
   of those hashes a document must match.
2. A document's sketch holds all its hashes up to the maximum signature hash of the partitions it is
   large enough to match. The sketch grows with the document and shrinks as items get longer.
3. Sketches and signatures are joined on the hash. Candidate pairs with enough hits are verified
   against the actual shingles.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.relational import enrich_rows, lookup_join, identified_texts
from slopefit.operators.joins import (
    MAX_BROADCAST_BYTES,
    prefilter_by_keys,
    estimate_table_bytes,
)
from slopefit.sources.files import materialize

# An array has fewer than 2**31 elements, which bounds the number of size partitions.
_NUM_SIZE_PARTITIONS = 31


class SignaturePlan(NamedTuple):
    """A document is a candidate if it matches `hits` of an item's `length` smallest hashes."""

    length: int
    hits: int


def plan_signature(
    min_size: int, max_size: int, threshold: Fraction, miss_rate: float
) -> SignaturePlan:
    """Choose the shortest signature for items with `min_size` to `max_size` shingles.

    The signature is either lossless (longer than the number of shingles a matching document may
    lack) or long enough that the probability of too few hits is at most `miss_rate`. Requiring
    three hits where possible keeps common phrases from generating candidates.
    """
    min_hits = min(math.ceil(threshold * min_size), 3)
    lossless_length = max_size - math.ceil(threshold * max_size) + min_hits

    def miss_probability(k: int) -> Fraction:
        return sum(
            math.comb(k, i) * threshold**i * (1 - threshold) ** (k - i)
            for i in range(min_hits)
        )

    length = next(
        k
        for k in count(min_hits)
        if k >= lossless_length or miss_probability(k) <= miss_rate
    )
    return SignaturePlan(length, min_hits)


def _normalized_words() -> Column:
    """Tokenize `text` into lowercase words, so matching ignores case, whitespace and punctuation."""
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _shingles() -> Column:
    """Return the distinct `width`-word shingles of `words`. Requires at least `width` words."""
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    shingles = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, F.col("width")))
    )
    return F.array_distinct(shingles)


def _build_item_signatures(
    benchmark: DataFrame, n: int, min_words: int, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Compute each item's `shingles`, `width`, size `partition`, `signature` and required `hits`."""
    plans = [
        plan_signature(2**p, 2 ** (p + 1) - 1, threshold, miss_rate)
        for p in range(_NUM_SIZE_PARTITIONS)
    ]
    signature_length, min_hits = (
        F.lit(list(values))[F.col("partition")] for values in zip(*plans)
    )
    sorted_hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    items = (
        benchmark.select("item_id", _normalized_words())
        .filter(F.size("words") >= min_words)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("width", F.least(F.size("words"), F.lit(n)))
        .withColumn("shingles", _shingles())
        .withColumn("partition", F.length(F.bin(F.size("shingles"))) - 1)
        .withColumns(
            {"signature": F.slice(sorted_hashes, 1, signature_length), "hits": min_hits}
        )
    )
    return materialize(items.drop("words"), "benchmark-items")


def _build_sketches(
    texts: DataFrame, width: int, hash_limits: list[tuple[int, int]]
) -> DataFrame:
    """Return `doc_id, hash` rows up to the highest applicable `(min_size, max_hash)` limit."""
    num_shingles = F.size("words") - (width - 1)
    ceiling = F.array_max(
        F.array(
            *(
                F.when(num_shingles >= min_size, max_hash)
                for min_size, max_hash in hash_limits
            )
        )
    )
    # Hashing the words as separate arguments equals hashing their array, and supports codegen.
    shingle_hash = F.xxhash64(
        *(F.get("words", F.col("at") + offset) for offset in range(width))
    )
    return (
        texts.select("doc_id", _normalized_words())
        .withColumn("ceiling", ceiling)
        .withColumn(
            "at",
            F.explode_outer(
                F.when(num_shingles > 0, F.sequence(F.lit(0), num_shingles - 1))
            ),
        )
        .select("doc_id", "ceiling", shingle_hash.alias("hash"))
        .filter("coalesce(hash <= ceiling, false)")
        .drop("ceiling")
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `doc_id, item` pairs whose sketch and signature share enough hashes."""
    max_hashes = (
        items.groupBy("width", "partition")
        .agg(F.max(F.array_max("signature")))
        .collect()
    )
    sketches = [
        texts.select("doc_id", F.lit(0).cast("long").alias("hash")).filter(F.lit(False))
    ]
    for width, partitions in groupby(sorted(max_hashes), lambda row: row.width):
        hash_limits = [
            (math.ceil(threshold * 2**partition), max_hash)
            for _, partition, max_hash in partitions
        ]
        sketches.append(_build_sketches(texts, width, hash_limits))
    signatures = items.select(
        "item", "hits", F.posexplode("signature").alias("rank", "hash")
    )
    if estimate_table_bytes(signatures) <= MAX_BROADCAST_BYTES:
        signatures = F.broadcast(signatures)
    matches = reduce(DataFrame.union, sketches).join(signatures, "hash")
    hit_counts = matches.groupBy("doc_id", "item", "hits").agg(
        F.count_distinct("rank").alias("found")
    )
    return materialize(
        hit_counts.filter("found >= hits").select("doc_id", "item"), "candidates"
    )


def _compute_containment(
    candidates: DataFrame, texts: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute `doc_id, item_id, containment` for the candidates from their actual shingles.

    A page may quote an entire benchmark, so its text is shingled once rather than once per item.
    Its shingles are prefiltered against the benchmark, then joined with those of its candidates.
    """
    pairs = candidates.join(items, "item").withColumn("size", F.size("shingles"))
    shingle_col = F.explode("shingles").alias("shingle")
    item_shingles = pairs.select("doc_id", "item", "item_id", "size", shingle_col)

    candidate_docs = lookup_join(
        pairs.select("doc_id", "width").distinct(), texts, "doc_id"
    )
    candidate_docs = candidate_docs.select(
        "doc_id", F.xxhash64("text").alias("version"), "width", _normalized_words()
    )
    doc_shingle_col = F.explode_outer(
        F.when(F.size("words") >= F.col("width"), _shingles())
    )
    doc_shingles = candidate_docs.select(
        "doc_id", "version", doc_shingle_col.alias("shingle")
    )
    doc_shingles = prefilter_by_keys(doc_shingles, items.select(shingle_col), "shingle")

    matches = (
        doc_shingles.repartition("doc_id", "shingle")
        .distinct()
        .join(item_shingles, ["doc_id", "shingle"])
    )
    match_counts = matches.groupBy(
        "doc_id", "version", "item", "item_id", "size"
    ).count()
    return match_counts.groupBy("doc_id", "item_id").agg(
        F.expr("max(count / size) AS containment")
    )


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    min_words: int = 3,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return `doc_id, item_id, containment` for pairs with containment of at least `threshold`.

    `benchmark` has `item_id` and `text` columns. Shingles have `n` words; a shorter item is matched
    as a single phrase. Empty items and those under `min_words` words are too short to indicate
    contamination and are ignored. Containment is exact, and a pair is missed with probability at
    most `miss_rate`.

    Documents with no id or text never match. If either table has duplicate ids, each pair is
    returned once, with its maximum containment.
    """
    if n < 1 or min_words < 1 or not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise InvalidParams(
            "n and min_words must be positive, threshold and miss_rate shares"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = identified_texts(documents)
    items = _build_item_signatures(benchmark, n, min_words, exact_threshold, miss_rate)
    scored_pairs = _compute_containment(
        _find_candidates(texts, items, exact_threshold), texts, items
    )
    return scored_pairs.filter(F.col("containment") >= float(exact_threshold))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add `contaminated`, `n_items` and the maximum `containment` from `find_contained_items`.

    All input rows are preserved; clean rows get 0 for `n_items` and `containment`. Rows with the
    same id get the same result. Existing columns with these names are overwritten.
    """
    matches_by_doc = find_contained_items(documents, benchmark, **options).groupBy(
        "doc_id"
    )
    return enrich_rows(
        documents,
        matches_by_doc.agg(
            F.count("*").alias("n_items"), F.max("containment").alias("containment")
        ),
        {"doc_id": F.col("doc_id")},
        lambda match: {
            "contaminated": match.isNotNull(),
            "n_items": F.zeroifnull(match["n_items"]),
            "containment": F.zeroifnull(match["containment"]),
        },
    )
