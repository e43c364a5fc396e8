"""Detect the licence that applies to each file in a set of repositories.

Each file's passages are matched against templates by cosine similarity of sparse TF-IDF vectors.
A file without a notice inherits from the licence file in its nearest enclosing directory.
Notices are heavily duplicated, so each distinct passage is scored once. Likewise, ancestors are
resolved once per distinct directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.errors import InvalidParams
from slopefit.llm.license_templates import Template, default_templates
from slopefit.llm.relational import enrich_rows, aggregate_for_join
from slopefit.sources.files import materialize
from slopefit.sources.tables import create_dataframe

# SPDX value for a licence that couldn't be determined.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
_COMMENT_PREFIX_PATTERN = r"(?:#|//|/\*|\*|--|;|%|<!--)"
_HEADER_END_PATTERN = rf"(?m)\*/|-->|^[ \t]*+(?!{_COMMENT_PREFIX_PATTERN}|$)"
_BLANK_LINE_PATTERN = r"\n[ \t\r#/*;%-]*\n"

# The squared sublinear term frequency, (1 + ln n)^2, is at most (4/e) * n. This is 4/e rounded up.
_MAX_SQUARED_TF_PER_OCCURRENCE = 1.472


def _candidate_passages(is_license_file: Column) -> Column:
    """Return candidate notices: paragraphs, lines, sentences, the header, a whole licence file."""
    text = F.col("text")
    passages = F.concat(
        F.array(
            F.when(is_license_file, text), F.split(text, _HEADER_END_PATTERN, 2)[0]
        ),
        *(
            F.split(text, delimiter)
            for delimiter in (_BLANK_LINE_PATTERN, "\n", r"(?<=\.)\s")
        ),
    )
    return F.array_distinct(F.array_compact(passages))


def _terms(text: Column) -> Column:
    """Tokenize text into lowercase words and version numbers, normalizing "2.0" to "2"."""
    normalized = F.regexp_replace(F.lower(text), r"(?<=\d)\.0\b", "")
    normalized = F.replace(normalized, F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _can_reach_threshold(
    threshold: float, passage: Column, vocabulary: Sequence[str]
) -> Column:
    """Build a prefilter that rejects a passage only if no template can reach the threshold.

    Cosine similarity is bounded by the fraction of the vector's norm in the template vocabulary.
    Out-of-vocabulary (OOV) terms have the maximum IDF, so term counts alone bound that fraction
    and no shuffle is needed.
    """
    # Similarities are rounded to nine decimal places before comparison.
    threshold_sq = max(threshold - 1e-9, 0) ** 2

    def has_enough_known_terms(terms: Column) -> Column:
        def passes_norm_bound(oov_terms: Column) -> Column:
            max_known_norm_sq = _MAX_SQUARED_TF_PER_OCCURRENCE * (
                F.size(terms) - F.size(oov_terms)
            )
            return (
                max_known_norm_sq * (1 - threshold_sq)
                > F.size(F.array_distinct(oov_terms)) * threshold_sq
            )

        return F.exists(
            F.array(F.filter(terms, lambda term: ~term.isin(vocabulary))),
            passes_norm_bound,
        )

    # Wrap the expression in a one-element array so Spark evaluates it once, not once per reference.
    return F.exists(F.array(_terms(passage)), has_enough_known_terms)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute sublinear term frequencies, 1 + ln(count)."""
    terms = texts.select(*keys, F.explode(_terms(F.col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], n_licenses: int
) -> DataFrame:
    """Build an inverted index of `term, idf, postings`, with IDF computed across licences."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = create_dataframe(spark, rows, "template int, license string, text string")
    terms = _term_frequencies(texts, "template", "license", "text")
    upper_term = F.upper("term")
    terms = terms.withColumn(
        "acronym", F.when(F.contains("text", upper_term), upper_term)
    )
    idfs = terms.groupBy("term").agg(
        F.log1p(n_licenses / F.count_distinct("license")).alias("idf")
    )
    weights = terms.join(idfs, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weights.groupBy("template").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm")
    )
    posting = F.struct("template", "license", "norm", "weight", "acronym")
    postings = F.collect_list(posting).alias("postings")
    index = weights.join(norms, "template").groupBy("term", "idf").agg(postings)
    return materialize(index, "license-templates")


def _match_templates(
    passages: DataFrame, index: DataFrame, n_licenses: int, threshold: float
) -> DataFrame:
    """Return each passage's best template match, if it meets the threshold.

    The output columns are `passage, similarity, evidence, license, acronym`.
    `evidence` is the length of the template vector's projection onto the passage vector.
    `acronym` is set if the two share exactly one term and it is uppercase in the template.
    """
    terms = _term_frequencies(passages, "passage").join(
        index.drop("postings"), "term", "left"
    )
    # Out-of-vocabulary terms get the maximum IDF, that of a term unique to one licence.
    terms = terms.withColumn(
        "value", F.col("tf") * F.coalesce("idf", F.log1p(F.lit(n_licenses)))
    )
    vectors = terms.groupBy("passage").agg(
        F.expr("sqrt(sum(value * value)) AS length"),
        F.expr(
            "sqrt(sum(value * value) FILTER (WHERE idf IS NOT NULL)) AS known_length"
        ),
        F.expr(
            "collect_list(struct(term, value)) FILTER (WHERE idf IS NOT NULL) AS known"
        ),
    )
    # Cosine similarity is bounded by the fraction of the vector's norm in the template vocabulary.
    candidates = vectors.filter(
        F.round(F.col("known_length") / F.col("length"), 9) >= threshold
    )
    postings = candidates.select("passage", "length", F.inline("known")).join(
        index, "term"
    )
    dot_products = (
        postings.select("passage", "length", "value", F.inline("postings"))
        .groupBy("passage", "length", "template", "license", "norm")
        .agg(
            F.expr("sum(value * weight) AS product"),
            F.expr("if(count(*) = 1, max(acronym), NULL) AS acronym"),
        )
    )
    match = F.struct(
        F.expr("round(product / length / norm, 9) AS similarity"),
        F.expr("round(product / length, 9) AS evidence"),
        "license",
        "acronym",
    )
    best_matches = aggregate_for_join(
        dot_products, ["passage"], F.max(match).alias("best")
    ).select("passage", "best.*")
    return best_matches.filter(F.col("similarity") >= threshold)


def _repo() -> Column:
    return F.coalesce(F.col("repo").cast("string"), F.lit(""))


def _directory() -> Column:
    """Return the path segments from the repository root to the file's directory."""
    segments = F.split(F.regexp_extract("path", r"(?s)^(.*)/", 1), "/")
    return F.array_remove(F.array_remove(segments, ""), ".")


def _detect_file_licenses(
    files: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Return `repo, path, is_license_file, found` for licence files and files with a notice."""
    n_licenses = len({template.license for template in templates})
    index = _build_template_index(files.sparkSession, templates, n_licenses)
    vocabulary = [row.term for row in index.select("term").collect()]
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    candidates = F.filter(
        _candidate_passages(is_license_file),
        lambda passage: _can_reach_threshold(threshold, passage, vocabulary),
    )
    passages = files.select(
        _repo().alias("repo"),
        "path",
        is_license_file.alias("is_license_file"),
        F.explode_outer(candidates).alias("text"),
    ).filter("path IS NOT NULL AND (is_license_file OR text IS NOT NULL)")
    passages = materialize(
        passages.withColumn("passage", F.xxhash64("text")), "notices"
    )
    distinct_passages = (
        passages.select("passage", "text").dropna().dropDuplicates(["passage"])
    )
    matches = _match_templates(distinct_passages, index, n_licenses, threshold)
    license_match = F.struct(
        "evidence",
        F.coalesce("license", F.lit(UNRECOGNIZED)).alias("license"),
        "similarity",
    )
    # Outside licence files, a lone acronym must be uppercase, to tell "MIT" from the German "mit".
    is_valid_match = F.expr(
        "acronym IS NULL OR is_license_file OR contains(text, acronym)"
    )
    per_file = passages.join(matches, "passage", "left").groupBy(
        "repo", "path", "is_license_file"
    )
    per_file = per_file.agg(F.max(F.when(is_valid_match, license_match)).alias("found"))
    return materialize(
        per_file.filter("is_license_file OR found.evidence > 0"), "own-licenses"
    )


def _resolve_inherited_licenses(
    files: DataFrame, detected_licenses: DataFrame
) -> DataFrame:
    """Return `repo, directory, source` with the nearest licence file in or above each directory."""
    license_files = detected_licenses.filter("is_license_file").withColumn(
        "ancestor", _directory()
    )
    source = F.max(F.struct("found", "path")).alias("source")
    directories = files.select(
        _repo().alias("repo"), _directory().alias("directory")
    ).distinct()
    ancestors = directories.selectExpr(
        "*", "explode(sequence(0, array_size(directory))) AS depth"
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    ancestor_licenses = ancestors.join(
        aggregate_for_join(license_files, ["repo", "ancestor"], source),
        ["repo", "ancestor"],
    )
    return aggregate_for_join(
        ancestor_licenses,
        ["repo", "directory"],
        F.max_by("source", "depth").alias("source"),
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licence of each `repo, path, text` row. Paths are relative and slash-separated.

    Adds these columns, replacing any with the same name:

    - `own_license` and its cosine `similarity`: each passage, anywhere in the text, is matched to
      its most similar template. The longest match that meets `threshold` is selected, so a licence
      takes precedence over an "All rights reserved" above it. Outside licence files, a match on a
      single acronym requires it to be uppercase.
    - `inherited_license` and `license_path`, from the nearest file named like LICENSE or COPYING.
      If a directory has several, the longest match is selected. A licence file with no match or no
      text yields `UNRECOGNIZED` and still overrides those in parent directories.
    - `license`: `own_license`, falling back to `inherited_license`, or null if neither is set.

    Ties are broken by the greatest identifier and path. A null `repo` is treated as a regular
    repository. Rows with a null path get nulls, and rows with the same repository and path get the
    same result.
    """
    templates = default_templates() if templates is None else templates
    if not templates or not 0 < threshold <= 1:
        raise InvalidParams("there must be templates, and a threshold in (0, 1]")
    detected_licenses = _detect_file_licenses(files, templates, threshold)
    scanned = enrich_rows(
        files,
        detected_licenses,
        {"repo": _repo(), "path": F.col("path")},
        lambda matched: {
            "own_license": matched["found"]["license"],
            "similarity": matched["found"]["similarity"],
        },
    )
    return enrich_rows(
        scanned,
        _resolve_inherited_licenses(files, detected_licenses),
        {"repo": _repo(), "directory": _directory()},
        lambda matched: {
            "inherited_license": matched["source"]["found"]["license"],
            "license_path": matched["source"]["path"],
            "license": F.coalesce("own_license", matched["source"]["found"]["license"]),
        },
    )
