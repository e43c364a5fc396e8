"""Resample a corpus to target token shares using only built-in Spark functions.

Documents are aggregated into cells, one per combination of the target columns (such as source,
language and topic). Iterative proportional fitting, or raking (Deming and Stephan, 1940), then
rescales the cells to each column's targets in turn until convergence. This gives the mix closest to
the corpus in KL divergence. Cells are never collected, so there may be millions of sources.
"""

import json
import math
import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.functions.hashing import DEFAULT_SEED, seeded_hash
from slopefit.llm.relational import enrich_rows, aggregate_for_join
from slopefit.llm.words import split_words
from slopefit.sources.files import materialize

# Weights by value, or an exponent applied to the observed shares (1 is unchanged, 0 is uniform).
Target = Mapping[str | None, float] | float

# If more than this fraction of the error remains after a sweep, the targets are deemed infeasible.
_STALL_RATIO = 0.999


class RakingResult(NamedTuple):
    """The fitted `cells` and `gap`, the largest difference between a value's share and its target.

    `cells` has `cell` (the target columns' values as an array of strings), `tokens` and `share`.
    """

    cells: DataFrame
    gap: float
    sweeps: int


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, approximating a token count without a tokenizer."""
    return F.size(split_words(text)).cast("long")


def vocabulary_topic(text: Column | str, num_topics: int = 8) -> Column:
    """Assign a rough topic to unlabelled text: the MinHash of its long words modulo `num_topics`.

    Two texts share a topic with probability at least the Jaccard similarity of their vocabularies.
    Texts with no word of six or more letters get topic 0, as a rare topic of their own would be
    oversampled.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{6,}"), 0)
    min_hash = F.array_min(F.transform(words, lambda word: F.xxhash64(word)))
    return F.pmod(F.zeroifnull(min_hash), num_topics)


def _validate_targets(targets: Mapping[str, Target]) -> None:
    if not targets:
        raise InvalidParams("at least one column needs a target")
    for name, target in targets.items():
        values = target.values() if isinstance(target, Mapping) else [target]
        if not all(0 <= value < math.inf for value in values):
            raise InvalidParams(
                f"the target of {name!r} must be finite and not negative"
            )


def _axis_join_key(axis: int) -> Column:
    """Return a cell's value on `axis`, wrapped in an array to make a null-safe join key."""
    return F.slice("cell", axis + 1, 1)


def _marginal_totals(cells: DataFrame, axis: int, column: str) -> DataFrame:
    keyed_cells = cells.withColumn("value", _axis_join_key(axis))
    return aggregate_for_join(keyed_cells, ["value"], F.sum(column).alias("total"))


def _join_marginal(cells: DataFrame, axis: int, marginal: DataFrame) -> DataFrame:
    return (
        cells.withColumn("value", _axis_join_key(axis))
        .join(marginal, "value")
        .drop("value")
    )


def _weight_table(spark: SparkSession, target: Mapping[str | None, float]) -> DataFrame:
    rows = [
        {"value": [value], "total": weight}
        for value, weight in target.items()
        if weight > 0
    ]
    schema = "array<struct<value array<string>, total double>>"
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


def _with_target_shares(cells: DataFrame, targets: list[Target]) -> DataFrame:
    """Drop cells excluded by a target and add `goals`, the target share on each axis."""
    weight_tables = {}
    for axis, target in enumerate(targets):
        if isinstance(target, Mapping):
            weight_tables[axis] = _weight_table(cells.sparkSession, target)
            cells = _join_marginal(cells, axis, weight_tables[axis]).drop("total")
    result = cells.withColumn("goals", F.array().cast("array<double>"))
    for axis, target in enumerate(targets):
        observed_totals = _marginal_totals(cells, axis, "tokens")
        if axis in weight_tables:
            weights = weight_tables[axis].join(observed_totals, "value", "left_semi")
        else:
            weights = observed_totals.withColumn("total", F.pow("total", float(target)))
        target_share = F.col("total") / (weights.agg(F.sum("total")).first()[0] or 1.0)
        result = _join_marginal(result, axis, weights)
        result = result.withColumn("goals", F.array_append("goals", target_share)).drop(
            "total"
        )
    return materialize(
        result.withColumn("share", F.col("tokens").cast("double")), "cells"
    )


def _max_marginal_error(cells: DataFrame) -> float:
    values = cells.select("share", "goals", F.posexplode("cell").alias("axis", "value"))
    gaps = values.groupBy("axis", "value").agg(
        F.expr("abs(sum(share) - max(goals[axis])) AS gap")
    )
    return gaps.agg(F.max("gap")).first()[0] or 0.0


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    tolerance: float = 1e-5,
    max_sweeps: int = 30,
) -> RakingResult:
    """Fit shares to `cell, tokens` rows, where the values in `cell` follow the order of `targets`.

    Values missing from a mapping get no share. Targets are normalized to sum to 1 over the
    remaining values. If empty cells make the targets infeasible, fitting ends with a warning once
    it stops improving or after `max_sweeps`. The last column's targets are then met, and `gap` is
    the largest error among the others.
    """
    _validate_targets(targets)
    if max_sweeps < 1:
        raise InvalidParams("max_sweeps must be at least 1")
    cells = _with_target_shares(cells.filter("tokens > 0"), list(targets.values()))
    gap = math.inf
    for sweep in range(1, max_sweeps + 1):
        for axis in range(len(targets)):
            scaled_share = F.col("share") * F.col("goals")[axis] / F.col("total")
            cells = _join_marginal(cells, axis, _marginal_totals(cells, axis, "share"))
            cells = materialize(
                cells.withColumn("share", scaled_share).drop("total"), "cells"
            )
        previous_gap = gap
        gap = _max_marginal_error(cells)
        if gap <= tolerance or gap > _STALL_RATIO * previous_gap:
            break
    if gap > tolerance:
        warnings.warn(
            f"a target is missed by {gap:.2g} after {sweep} sweeps", stacklevel=2
        )
    return RakingResult(cells.select("cell", "tokens", "share"), gap, sweep)


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
    **rake_options: float,
) -> DataFrame:
    """Sample documents so that the expected shares of `tokens_col` meet each column's `targets`.

    The sample has `fraction` of the corpus's tokens, by default as many as possible without
    repeating a document. Returns every row with `rate` (expected copies), `probability` (of at
    least one copy), `copies` (sampled by hashing `doc_id`; 0 if not selected) and `target_gap`
    (see `rake`, which receives `rake_options`).

    Values are compared as strings, and null is treated as a regular value. Rows with a null or
    non-positive token count get rate 0. Duplicate rows each count, and rows with the same id, or a
    null id, share one random draw. Existing columns with an output column's name are overwritten.
    """
    _validate_targets(targets)
    if fraction is not None and not 0 < fraction < math.inf:
        raise InvalidParams("fraction must be positive")
    cell = F.array(*(F.col(name).cast("string") for name in targets))
    counts = documents.select(
        cell.alias("cell"), F.col(tokens_col).alias("tokens")
    ).filter("tokens > 0")
    cells = materialize(
        counts.groupBy("cell").agg(F.sum("tokens").alias("tokens")), "cells"
    )
    raking = rake(cells, targets, **rake_options)

    share_per_token = F.col("share") / F.col("tokens")
    if fraction is None:
        cell_rate = share_per_token / (
            raking.cells.agg(F.max(share_per_token)).first()[0] or 1.0
        )
    else:
        cell_rate = share_per_token * (
            fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
        )
    uniform_draw = F.shiftrightunsigned(seeded_hash("doc_id", seed=seed), 11) / float(
        2**53
    )

    def build_columns(match: Column) -> dict[str, Column]:
        rate = F.zeroifnull(F.when(F.col(tokens_col) > 0, match["rate"]))
        return {
            "rate": rate,
            "probability": F.least(rate, F.lit(1.0)),
            "copies": F.ceil(rate - uniform_draw),
            "target_gap": F.lit(raking.gap),
        }

    rates = raking.cells.select("cell", cell_rate.alias("rate"))
    return enrich_rows(documents, rates, {"cell": cell}, build_columns)
