"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.relational import enrich_rows, aggregate_after_join, text_key
from slopefit.sources.files import materialize

# An estimate within this many standard errors of the threshold is replaced by an exact count.
_ERROR_MARGIN_SIGMAS = 6


def _line_hash(line: Column) -> Column:
    """Return the 128-bit MD5 hash of the trimmed line, or null for a blank line."""
    return F.unhex(F.md5(F.nullif(F.btrim(line, F.lit(" \t\r\f\v")), F.lit(""))))


def _hash_lines(documents: DataFrame, site_col: str) -> DataFrame:
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id",
        "text",
        text_key().alias("text_key"),
        F.col(site_col).cast("string").alias("site"),
    )
    lines = texts.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )
    hashed = lines.withColumn("line_hash", _line_hash(F.col("line"))).drop(
        "text", "line"
    )
    return materialize(hashed, "lines").filter("line_hash IS NOT NULL")


def _find_frequent_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    if min_sites < 2 or not 4 <= precision <= 21:
        raise InvalidParams("min_sites must be at least 2 and precision from 4 to 21")
    margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**precision)
    # Sketches are built map-side and merged by the aggregation, so even a line that appears on
    # every page shuffles only one sketch per task.
    site_counts = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("n_sites"),
        F.min("doc_id").alias("first_doc"),
    )
    site_counts = materialize(
        site_counts.filter(F.col("n_sites") >= min_sites - margin), "line-spread"
    )
    site_counts = site_counts.withColumn(
        "exact", F.col("n_sites") <= min_sites + margin
    )
    borderline_lines = lines.join(
        site_counts.filter("exact").drop("n_sites"), "line_hash"
    )
    n_sites = F.count_distinct("site").alias("n_sites")
    exact_counts = aggregate_after_join(
        borderline_lines, ["line_hash", "first_doc", "exact"], n_sites
    )
    return site_counts.filter("NOT exact").unionByName(
        exact_counts.filter(F.col("n_sites") >= min_sites)
    )


def find_boilerplate_lines(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    precision: int = 12,
) -> DataFrame:
    """Return `line_hash, n_sites, first_doc, exact` for lines found on at least `min_sites` sites.

    Distinct sites are estimated with HyperLogLog sketches of 2**precision registers, then counted
    exactly where the estimate is near the threshold. `line_hash` is the MD5 of the trimmed line.
    """
    return _find_frequent_lines(_hash_lines(documents, site_col), min_sites, precision)


def remove_boilerplate_lines(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    precision: int = 12,
    keep_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from `text`; add `n_lines` (the original count) and `n_removed`.

    Boilerplate is detected as in `find_boilerplate_lines`. Lines are split on line feeds and
    trimmed for comparison. With `keep_first`, a line is kept in the document with the smallest id,
    so one copy of a syndicated article is retained.

    All rows are returned, even if their text becomes empty. Blank lines are kept, as are lines
    found on only a few sites, however often they repeat. Null sites aren't counted, but their
    documents are still cleaned. Null and empty texts have zero lines and are left unchanged. Rows
    with a null id are excluded from the counts and keep their full text. Duplicate rows get the
    same result, and existing columns with an output's name are replaced.
    """
    lines = _hash_lines(documents, site_col)
    boilerplate = lines.join(
        _find_frequent_lines(lines, min_sites, precision), "line_hash"
    )
    if keep_first:
        boilerplate = boilerplate.filter("doc_id > first_doc")
    lines_to_remove = boilerplate.groupBy("doc_id", "text_key").agg(
        F.collect_set("number").alias("numbers")
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        all_lines = F.split(F.nullif("text", F.lit("")), "\n")

        def join_remaining_lines(text_lines: Column) -> Column:
            keep_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), matched["numbers"]
            )
            return F.array_join(
                F.transform(keep_indices, lambda index: text_lines[index]), "\n"
            )

        # Wrap the lines in a one-element array so the text is split once, not once per line.
        cleaned_text = F.when(
            matched.isNotNull(),
            F.transform(F.array(all_lines), join_remaining_lines)[0],
        )
        return {
            "text": F.coalesce(cleaned_text, "text"),
            "n_lines": F.zeroifnull(F.array_size(all_lines)).cast("long"),
            "n_removed": F.zeroifnull(F.array_size(matched["numbers"])).cast("long"),
        }

    join_keys = {"doc_id": F.col("doc_id"), "text_key": text_key()}
    return enrich_rows(documents, lines_to_remove, join_keys, build_output_columns)
