"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Uses prefix filtering with the length, positional and suffix filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). Similar sets must share one of their rarest
n-grams, so only those are used as join keys. Documents with identical sets are deduplicated before
the join and represented by their smallest id.

A document's set holds its distinct sequences of `n` words, with A-Z lowercased. A shorter text is a
single n-gram. A text without words, or a row with a null id, has an empty set and matches nothing.
Rows that share an id are treated as one document, with the union of their sets. N-grams are
compared by 56-bit hashes: for two sets of 1,000, the probability that a collision puts the count
off by one is about 3e-11.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.components import connected_components
from slopefit.llm.ngram_order import build_ordered_sets
from slopefit.llm.relational import enrich_rows, aggregate_for_join
from slopefit.operators.joins import prefilter_by_keys
from slopefit.sources.files import materialize

_BLOCK_BYTES = 3 << 20
_PROBES_PER_SALT = 256
_PAIR_KEYS = ["left_id", "right_id"]


class SimilarPairs(NamedTuple):
    """The complete join result, without expanding exact duplicates into pairs.

    `links` has `left_id < right_id, overlap, jaccard` for the representatives of distinct sets.
    `members` has `doc_id, representative` for every document that has a link or a duplicate.
    """

    links: DataFrame
    members: DataFrame


def suffix_distance(left: np.ndarray, right: np.ndarray, depth: int = 3) -> int:
    """Return a lower bound on the size of the symmetric difference of two ascending arrays.

    Both arrays are recursively split at the middle value of `left`. On each side of the pivot,
    they differ by at least the difference in their lengths.
    """
    if depth == 0 or not len(left) or not len(right):
        return abs(len(left) - len(right))
    mid = len(left) // 2
    split = int(right.searchsorted(left[mid]))
    found = int(split < len(right) and right[split] == left[mid])
    lower_distance = suffix_distance(left[:mid], right[:split], depth - 1)
    return (
        lower_distance
        + 1
        - found
        + suffix_distance(left[mid + 1 :], right[split + found :], depth - 1)
    )


def _overlap(left: np.ndarray, right: np.ndarray, gram: int, min_overlap: int) -> int:
    """Return the overlap of two sets that share `gram`, or 0 if the suffix filter prunes them."""
    i = int(left.searchsorted(gram)) + 1
    j = int(right.searchsorted(gram)) + 1
    max_suffix_overlap = (
        len(left) - i + len(right) - j - suffix_distance(left[i:], right[j:])
    ) // 2
    if min(i, j) + max_suffix_overlap < min_overlap:
        return 0
    return len(np.intersect1d(left, right, assume_unique=True))


def _verify_batch(pairs: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    overlap_ratio = threshold / (1 + threshold)
    sizes = pairs["sizes"].to_numpy()
    min_overlaps = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
    rows = zip(
        pairs["left_grams"],
        pairs["right_grams"],
        pairs["gram"].to_numpy(),
        min_overlaps,
    )
    overlaps = np.array(
        [
            _overlap(left.values.to_numpy(), right.values.to_numpy(), *args)
            for left, right, *args in rows
        ],
        np.int64,
    )
    return pa.record_batch(
        [pairs["left_id"], pairs["right_id"], overlaps, overlaps / (sizes - overlaps)],
        ["left_id", "right_id", "overlap", "jaccard"],
    ).filter(pa.array(overlaps >= min_overlaps))


class _PrefixFilterJoin:
    """Generates and verifies candidate pairs from a corpus's ordered sets and their prefixes.

    Each prefix entry is `doc_id, size, gram, rest`, where `rest` is the number of n-grams remaining
    in the set, including this one.
    """

    def __init__(
        self, documents: DataFrame, n: int, threshold: float, block_bytes: int
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise InvalidParams("n must be at least 1 and the threshold in (0, 1]")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.sets = build_ordered_sets(documents, n, self.threshold, block_bytes)
        eligible_sets = self.sets.filter("fingerprint IS NOT NULL")
        representatives = aggregate_for_join(
            eligible_sets, ["fingerprint"], F.min("doc_id").alias("representative")
        )
        members = eligible_sets.join(representatives, "fingerprint").select(
            "doc_id", "representative"
        )
        self.members = materialize(members, "equal-sets")

        # The suffix is one n-gram shorter than the minimum overlap, ceil(threshold * size).
        numerator, denominator = self.threshold.as_integer_ratio()
        suffix_length = f"(size * {numerator} - 1) DIV {denominator}"
        prefixes = eligible_sets.selectExpr(
            "doc_id",
            "size",
            "bigint(size(grams)) AS n_grams",
            f"slice(grams, 1, greatest(size(grams) - {suffix_length}, 0)) AS prefix",
        ).join(self.members.filter("doc_id = representative"), "doc_id", "left_semi")
        entries = prefixes.select("*", F.posexplode("prefix").alias("position", "gram"))
        entries = entries.selectExpr(
            "doc_id", "size", "gram", "n_grams - position AS rest"
        )
        self.entries = materialize(entries, "prefixes")

    def _may_link(self) -> Column:
        """Build the length and positional filters for an entry and its `other_*` counterpart."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"least(size, other_size) * {denominator} >= greatest(size, other_size) * {numerator} AND "
            f"least(rest, other_rest) * {numerator + denominator} >= (size + other_size) * {numerator}"
        )

    @staticmethod
    def _once_per_pair(matches: DataFrame) -> DataFrame:
        return matches.groupBy(
            F.least("doc_id", "other_id").alias("left_id"),
            F.greatest("doc_id", "other_id").alias("right_id"),
            (F.col("size") + F.col("other_size")).alias("sizes"),
        ).agg(F.min("gram").alias("gram"))

    def candidates_with_centres(self) -> DataFrame:
        """Pair each entry with its n-gram's centre only: the set with the fewest rarer n-grams."""
        sort_key = F.struct(
            (F.col("size") - F.col("rest")).alias("rarer"), "doc_id", "size", "rest"
        )
        centres = aggregate_for_join(
            self.entries, ["gram"], F.min(sort_key).alias("centre")
        )
        centres = centres.select("gram", "centre.doc_id", "centre.size", "centre.rest")
        centres = centres.toDF("gram", "other_id", "other_size", "other_rest")
        matches = self.entries.join(centres, "gram").filter("doc_id != other_id")
        return self._once_per_pair(matches.filter(self._may_link()))

    def candidates_across(self, entries: DataFrame) -> DataFrame:
        """Return all pairs that pass the filters and whose entries differ in `component`.

        Entries with the same component, n-gram, size and position form a bucket, which a probe
        accepts or rejects as a whole. N-grams with many probes are salted to reduce skew.
        """
        gram_stats = aggregate_for_join(
            entries,
            ["gram"],
            (F.min("component") < F.max("component")).alias("mixed"),
            F.ceil(F.count("*") / _PROBES_PER_SALT).alias("salts"),
        )
        entries = materialize(
            entries.join(gram_stats.filter("mixed"), "gram"), "open-prefixes"
        )
        # The smaller set of a pair must match within a shorter prefix.
        numerator, denominator = self.threshold.as_integer_ratio()
        bucket_keys = ["gram", "other_component", "other_size", "other_rest"]
        indexed = entries.filter(
            f"rest * {numerator + denominator} >= size * {2 * numerator}"
        )
        indexed = indexed.select("gram", "component", "size", "rest", "salts", "doc_id")
        indexed = indexed.toDF(*bucket_keys, "salts", "other_id")
        buckets = indexed.select(*bucket_keys, "salts").distinct()
        buckets = buckets.selectExpr(
            *bucket_keys, "explode(sequence(0, salts - 1)) AS salt"
        )
        probes = entries.withColumn(
            "salt", F.pmod(F.xxhash64("doc_id"), F.col("salts"))
        )
        matches = probes.join(buckets, ["gram", "salt"]).filter(self._may_link())
        matches = matches.filter(
            "other_component != component AND "
            "(other_size < size OR other_size = size AND other_component < component)"
        )
        return self._once_per_pair(matches.join(indexed, bucket_keys))

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the suffix filter and meet the threshold."""
        threshold = self.threshold

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_verify_batch(batch, threshold) for batch in batches)

        pairs = candidates
        for join_key, grams_col in zip(_PAIR_KEYS, ["left_grams", "right_grams"]):
            sets = self.sets.select("doc_id", "grams").toDF(join_key, grams_col)
            pairs = pairs.join(prefilter_by_keys(sets, candidates, join_key), join_key)
        return pairs.mapInArrow(
            verify_partition,
            "left_id long, right_id long, overlap long, jaccard double",
        )


def find_similar_pairs(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> SimilarPairs:
    """Find all pairs of distinct sets with a Jaccard similarity of at least `threshold`.

    A group of g near duplicates produces up to g(g-1)/2 pairs. If only group membership is needed,
    `find_near_duplicate_groups` is much cheaper. Each task holds `block_bytes` of text at a time.
    """
    join = _PrefixFilterJoin(documents, n, threshold, block_bytes)
    candidates = join.candidates_across(
        join.entries.withColumn("component", F.col("doc_id"))
    )
    return SimilarPairs(
        join.verify(materialize(candidates, "candidates")), join.members
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add `n_shingles` (set size) and `component_id` (smallest id in the connected component).

    The groups are exactly those implied by `find_similar_pairs`. The first pass links the sets of
    each prefix n-gram to one central set, which connects a large cluster of near duplicates in
    linear time. The full join then runs only across components, and no pair is verified twice.

    Rows with a null id get a null component. Existing columns with an output's name are replaced.
    """
    join = _PrefixFilterJoin(documents, n, threshold, block_bytes)
    centre_candidates = materialize(join.candidates_with_centres(), "candidates")
    components = connected_components(
        join.verify(centre_candidates).select(*_PAIR_KEYS)
    )

    entries = join.entries.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    entries = entries.withColumn("component", F.coalesce("component", "doc_id"))
    unverified = join.candidates_across(entries).join(
        centre_candidates, _PAIR_KEYS, "left_anti"
    )
    remaining_candidates = materialize(unverified, "candidates")
    if not remaining_candidates.isEmpty():
        components = connected_components(
            join.verify(remaining_candidates).select(*_PAIR_KEYS).union(components)
        )

    groups = join.members.join(
        components, F.col("representative") == F.col("node"), "left"
    )
    groups = groups.select(
        "doc_id", F.coalesce("component", "representative").alias("component")
    )
    return enrich_rows(
        documents,
        join.sets.select("doc_id", "size").join(groups, "doc_id", "left"),
        {"doc_id": F.col("doc_id")},
        lambda matched: {
            "n_shingles": F.coalesce(matched["size"], F.lit(0)),
            "component_id": F.coalesce(matched["component"], "doc_id"),
        },
    )
