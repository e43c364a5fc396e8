"""Near-duplicate detection for embeddings using LSH, cosine similarity and connected components.

Each LSH table hashes a vector to the signs of its random hyperplane projections (Charikar, 2002).
Large buckets are split into tiles to distribute their work across the cluster, and a pair is
counted only in the first table in which it collides.

The tables store short sketches of additional sign bits instead of the vectors. A full vector is
joined only to tiles where its sketch has a candidate match, and a matrix product then gives exact
cosine similarities. Tiles emit a link count and a spanning edge per vector, never all pairs.

A large cluster of near duplicates would still need a quadratic number of tiles. However, by the
triangle inequality, vectors within half the threshold angle of a centroid form a clique. Their
links are counted in bulk, and they are compared only with vectors outside the clique.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from slopefit.errors import InvalidParams
from slopefit.functions.hashing import DEFAULT_SEED
from slopefit.llm.components import connected_components
from slopefit.llm.relational import (
    enrich_rows,
    lookup_join,
    aggregate_after_join,
    aggregate_for_join,
)
from slopefit.sources.files import materialize

# Comparing a vector with this many others costs about as much as shuffling it once more.
_BUCKET_ROWS = 256
_BUCKET_KEYS = ["table", "width", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]

_SKETCH_BITS = 192
_ROUNDING_TOLERANCE = 1e-12

# Fraction of the miss rate budget allocated to the sketches; the rest goes to the LSH tables.
_SKETCH_MISS_FRACTION = 0.1


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose `(tables, bits per table)` to keep buckets small and meet `miss_rate` at `threshold`."""
    num_bits = min(max(math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_ROWS)), 4), 31)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return (
        max(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), 2),
        num_bits,
    )


def sketch_tolerance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance a pair at `threshold` exceeds with probability <= `miss_rate`."""
    n = _SKETCH_BITS
    flip_prob = math.acos(threshold) / math.pi
    probabilities = (
        math.comb(n, k) * flip_prob**k * (1 - flip_prob) ** (n - k)
        for k in range(n, 0, -1)
    )
    return sum(tail_prob > miss_rate for tail_prob in accumulate(probabilities))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = values.reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _fingerprint(vector: pa.ListScalar) -> bytes | None:
    """Hash the vector, or return None if it is null, empty, zero or non-finite."""
    values = (
        vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.empty(0)
    )
    return (
        xxh3_128_digest(values) if values.any() and np.isfinite(values).all() else None
    )


def _compute_signatures(
    vectors: pa.Array, num_tables: int, num_bits: int, seed: int
) -> pa.Array:
    """Compute each vector's hash `codes`, one per table, and its `sketch`."""
    dims = vectors.value_lengths().to_numpy()
    signs = np.empty((len(vectors), _SKETCH_BITS + num_tables * num_bits), bool)
    for dim in np.unique(dims):
        hyperplanes = np.random.default_rng(seed).standard_normal((dim, signs.shape[1]))
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(indices, math.ceil(len(indices) / 1000)):
            signs[rows] = _matrix(vectors.take(rows)) @ hyperplanes > 0
    codes = signs[:, _SKETCH_BITS:].reshape(-1, num_tables, num_bits) @ (
        1 << np.arange(num_bits, dtype="i4")
    )
    sketches = map(bytes, np.packbits(signs[:, :_SKETCH_BITS], axis=1))
    fields = pa.array(list(codes), pa.list_(pa.int32())), pa.array(
        sketches, pa.binary()
    )
    return pa.StructArray.from_arrays(fields, ["codes", "sketch"])


def _find_tile_pairs(
    tile: pa.Table, vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs with cosine similarity of at least `min_cosine`.

    A tile compares chunk `low` of its bucket with chunk `high`, which may be the same chunk. Pairs
    that share a clique or collided in an earlier table are already counted and are skipped.
    """
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    rows, columns = (
        np.flatnonzero(tile["chunk"].to_numpy() == chunk) for chunk in (low, high)
    )
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        >= min_cosine
    )
    row_idx, col_idx = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    src, dst = rows[row_idx], columns[col_idx]
    codes = (
        tile["earlier_codes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), table)
    )
    for group_ids in [tile["clique"].to_numpy(), *codes.T]:
        is_new = group_ids[src] != group_ids[dst]
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _prefilter_tile(tile: pa.Table, tolerance: int) -> pa.Table:
    """Keep rows whose sketch is within Hamming distance `tolerance` of another in the tile."""
    packed = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
    signs = np.unpackbits(packed).reshape(len(tile), -1) - np.float32(0.5)
    pairs = _find_tile_pairs(tile, signs, 1 - (2 * tolerance + 1) / _SKETCH_BITS)
    return tile.drop_columns("sketch").take(
        np.flatnonzero(np.bincount(np.concatenate(pairs)))
    )


def _local_components(src: np.ndarray, dst: np.ndarray, num_rows: int) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and smallest reachable id within the tile."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = _find_tile_pairs(
        tile, _matrix(tile["vector"].combine_chunks()), threshold
    )
    degrees = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(ids))
    roots = ids[_local_components(src, dst, len(ids))]
    result = pa.table(
        {"vec_id": ids, "n_links": degrees.astype(np.int64), "root": roots}
    )
    return result.filter(pa.array(degrees > 0))


def _build_signatures(
    distinct_vectors: DataFrame, num_tables: int, num_bits: int, seed: int
) -> DataFrame:
    """Return `vec_id, width, codes, sketch` for each vector."""

    @F.arrow_udf("codes array<int>, sketch binary")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return _compute_signatures(vectors, num_tables, num_bits, seed)

    hashed = distinct_vectors.select(
        "vec_id", F.size("vector").alias("width"), hash_vectors("vector").alias("of")
    )
    return materialize(hashed.select("vec_id", "width", "of.*"), "signs")


def _explode_buckets(signatures: DataFrame) -> DataFrame:
    """Explode signatures into one bucket entry per vector and LSH table."""
    entries = signatures.select("*", F.posexplode("codes").alias("table", "code"))
    return entries.withColumn("earlier_codes", F.slice("codes", 1, F.col("table")))


def _find_oversized_buckets(signatures: DataFrame, tile_rows: int) -> DataFrame:
    """Return the ids in buckets that are too large for one tile, with the bucket's `size`."""
    entries = _explode_buckets(signatures).select(*_BUCKET_KEYS, "vec_id")
    sizes = aggregate_for_join(entries, _BUCKET_KEYS, F.count("*").alias("size"))
    large_buckets = materialize(
        sizes.filter(F.col("size") > tile_rows), "large-buckets"
    )
    return materialize(entries.join(large_buckets, _BUCKET_KEYS), "crowded-vectors")


def _assign_leaders(distinct_vectors: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return `vec_id, copies, unit, leader` for the L2-normalized vectors in oversized buckets.

    A vector's leader is the member of its oversized buckets with the largest total bucket size.
    """

    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        rows = (_matrix(vectors[i : i + 1])[0] for i in range(len(vectors)))
        return pa.array(
            [row / np.linalg.norm(row) for row in rows], pa.list_(pa.float64())
        )

    weights = oversized.join(
        oversized.groupBy("vec_id").agg(F.sum("size").alias("fellows")), "vec_id"
    )
    leaders = aggregate_for_join(
        weights, _BUCKET_KEYS, F.max(F.struct("fellows", "vec_id")).alias("best")
    )
    by_vector = oversized.join(leaders, _BUCKET_KEYS).groupBy("vec_id")
    assigned = lookup_join(
        by_vector.agg(F.max("best")["vec_id"].alias("leader")),
        distinct_vectors,
        "vec_id",
    )
    normalized = assigned.select(
        "vec_id", "copies", normalize("vector").alias("unit"), "leader"
    )
    return materialize(normalized, "followers")


def _find_cliques(followers: DataFrame, threshold: float) -> DataFrame:
    """Return `vec_id, n_links, clique` for vectors close to their group's centroid.

    The centroid averages the vectors similar to the leader. A clique's id is its smallest `vec_id`.
    """

    def filter_similar(centers: DataFrame, min_cosine: float) -> DataFrame:
        dot_product = F.expr(
            "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (s, x) -> s + x)"
        )
        norm = F.expr("sqrt(aggregate(centre, 0D, (s, x) -> s + x * x))")
        joined = followers.join(centers.toDF("leader", "centre"), "leader")
        return joined.filter(dot_product > min_cosine * norm)

    near_leader = filter_similar(followers.select("vec_id", "unit"), threshold)
    values = near_leader.select("leader", F.posexplode("unit").alias("axis", "value"))
    sums = aggregate_after_join(
        values, ["leader", "axis"], F.sum("value").alias("total")
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("axis", "total")))
    centroids = aggregate_for_join(sums, ["leader"], sorted_sums["total"])
    members = filter_similar(
        centroids, math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    )
    members = materialize(
        members.select("vec_id", "copies", "leader"), "clique-members"
    )
    clique_aggs = F.min("vec_id").alias("clique"), F.sum("copies").alias("total")
    cliques = members.join(
        aggregate_for_join(members, ["leader"], *clique_aggs), "leader"
    )
    return cliques.selectExpr("vec_id", "total - copies AS n_links", "clique")


def _assign_tiles(
    signatures: DataFrame, oversized: DataFrame, cliques: DataFrame, tile_rows: int
) -> DataFrame:
    """Replicate each bucket entry to every tile that involves its chunk.

    The first `loose` chunks of an oversized bucket are compared with all chunks. The remaining
    `bound` chunks hold its largest clique and are not compared with each other.
    """

    def with_clique(df: DataFrame) -> DataFrame:
        joined = df.join(cliques.drop("n_links"), "vec_id", "left")
        return joined.withColumn("clique", F.coalesce("clique", "vec_id"))

    clique_sizes = (
        with_clique(oversized).groupBy(*_BUCKET_KEYS, "size", "clique").count()
    )
    layouts = aggregate_for_join(
        clique_sizes,
        _BUCKET_KEYS,
        F.max(F.struct("count", "clique"))["clique"].alias("largest"),
        F.ceil((F.max("size") - F.max("count")) / tile_rows).alias("loose"),
        F.ceil(F.max("count") / tile_rows).alias("bound"),
    )
    entries = _explode_buckets(with_clique(signatures)).join(
        materialize(layouts, "layouts"), _BUCKET_KEYS, "left"
    )
    entries = entries.fillna({"loose": 1, "bound": 0}).filter("loose > 0")
    loose_chunks = F.col("loose")
    clique_chunks = F.col("bound")
    id_hash = F.xxhash64("vec_id")
    in_clique = F.col("clique") == F.col("largest")
    chunk = F.when(in_clique, loose_chunks + F.pmod(id_hash, clique_chunks)).otherwise(
        F.pmod(id_hash, loose_chunks)
    )
    num_partners = F.when(in_clique, loose_chunks).otherwise(
        loose_chunks + clique_chunks
    )
    return (
        entries.withColumn("chunk", chunk)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .select(*_TILE_KEYS, "vec_id", "chunk", "clique", "earlier_codes", "sketch")
    )


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    miss_rate: float,
    tile_rows: int,
    seed: int,
) -> DataFrame:
    """Return `vec_id, n_links, root` for every tile and clique in which a vector has links."""
    num_tables, num_bits = choose_lsh_params(
        distinct_vectors.count(), threshold, (1 - _SKETCH_MISS_FRACTION) * miss_rate
    )
    tolerance = sketch_tolerance(threshold, _SKETCH_MISS_FRACTION * miss_rate)

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, tolerance)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    signatures = _build_signatures(distinct_vectors, num_tables, num_bits, seed)
    oversized = _find_oversized_buckets(signatures, tile_rows)
    cliques = _find_cliques(_assign_leaders(distinct_vectors, oversized), threshold)
    tiles = _assign_tiles(signatures, oversized, cliques, tile_rows)
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        prefilter, tiles.drop("sketch").schema
    )
    with_vectors = lookup_join(
        materialize(candidates, "candidates"),
        distinct_vectors.drop("fingerprint"),
        "vec_id",
    )
    links = with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        verify, "vec_id long, n_links long, root long"
    )
    return materialize(links.union(cliques), "links")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    column: str = "embedding",
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile_rows: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Link rows, keyed by `vec_id`, whose float64 cosine similarity is at least `threshold`.

    Adds `n_links` (number of direct neighbors), `component_id` (smallest id in the connected
    component) and `kept` (whether that is the row's own id). No pair below the threshold is linked.
    A pair at the threshold is missed with probability at most `miss_rate`, and closer pairs far
    less often. Identical and very close vectors take linear work. A looser cluster of g vectors
    takes O(g^2) comparisons, in tiles of about `tile_rows` by `tile_rows`.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked, nor
    are vectors of different dimensions. Rows with the same id are deduplicated to their maximum
    vector and get the same result. A row with a null id has no links or component, and is kept.
    Existing columns with the same names as the outputs are overwritten.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1 and tile_rows > 0):
        raise InvalidParams(
            "threshold and miss_rate must be in (0, 1), and tile_rows positive"
        )

    @F.arrow_udf("binary")
    def fingerprint(vectors: pa.Array) -> pa.Array:
        return pa.array(map(_fingerprint, vectors), pa.binary())

    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col(column).alias("vector")
    ).dropna()
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    rows = materialize(
        rows.withColumn("fingerprint", fingerprint("vector")), "vectors"
    ).dropna()
    distinct_vectors = rows.groupBy("fingerprint").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_vectors = materialize(distinct_vectors, "distinct-vectors")

    links = _find_links(distinct_vectors, threshold, miss_rate, tile_rows, seed)
    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    by_fingerprint = distinct_vectors.join(degrees, "vec_id", "left").join(
        components, "vec_id", "left"
    )
    by_fingerprint = by_fingerprint.selectExpr(
        "fingerprint",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, vec_id) AS component",
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], "vec_id")
        return {
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(F.col("vec_id")),
        }

    lookup = rows.select("vec_id", "fingerprint").join(by_fingerprint, "fingerprint")
    return enrich_rows(
        vectors, lookup, {"vec_id": F.col("vec_id")}, build_output_columns
    )
