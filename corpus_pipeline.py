"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` Parquet tables. All stages except the
last return their input columns, regardless of column names. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopefit.llm.decontamination import find_contained_items
from slopefit.llm.jaccard_join import find_near_duplicate_groups
from slopefit.llm.jobs import sample_balanced_mix, score_quality
from slopefit.llm.line_dedup import remove_boilerplate_lines
from slopefit.llm.relational import enrich_rows
from slopefit.sources.files import materialize
from slopefit.sources.tables import read_table


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack pass-through columns into a `rest` struct so operator outputs can't overwrite them."""
    input_cols = ["doc_id", "text", "source"]
    passthrough_cols = [
        F.col(f"`{name}`") for name in docs.columns if name not in input_cols
    ]
    return docs.select(*input_cols, F.struct(*passthrough_cols).alias("rest"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    flattened_df = packed_df.select("doc_id", "text", "source", "rest.*")
    return flattened_df.select(*(f"`{name}`" for name in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier, dropping null and blank texts.

    If none of the documents are labeled, only null and blank texts are dropped. Identical texts
    get the same prediction.
    """
    scored_df = score_quality(_pack_columns(docs), read_table(spark, sf_dir, "labels"))
    return _unpack_columns(scored_df.filter("predicted = 1"), docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that occur in ten or more sources, and update `n_chars`.

    Each such line is kept only in its first document. A document is dropped only if line removal
    leaves it blank, so null texts are retained.
    """
    cleaned_df = remove_boilerplate_lines(_pack_columns(docs), keep_first=True)
    filtered_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return _unpack_columns(filtered_df, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles. If several
    rows share the smallest id, one is kept. Texts without words match nothing and are retained.
    Rows with a null id belong to no group and are dropped.
    """
    groups_df = find_near_duplicate_groups(_pack_columns(docs), n=5, threshold=0.8)
    id_window = Window.partitionBy("doc_id").orderBy(
        "text", "source", F.col("rest").cast("string")
    )
    ranked_df = groups_df.filter("doc_id = component_id").withColumn(
        "copy", F.row_number().over(id_window)
    )
    return _unpack_columns(ranked_df.filter("copy = 1"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each id whose text contains a benchmark item. Keep null texts and ids."""
    contaminated_df = find_contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return _unpack_columns(
        _pack_columns(docs).join(contaminated_df, "doc_id", "left_anti"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mix, returning each document once with its repeat count in `copies`.

    Also sets `topic`, `n_tokens` and `probability`. Rows without words or an id are never sampled,
    and rows that share an id are sampled together.
    """
    output_cols = ["copies", "topic", "n_tokens", "probability"]
    samples_by_id = sample_balanced_mix(docs).filter("copies > 0").groupBy("doc_id")
    mixed_df = enrich_rows(
        docs,
        samples_by_id.agg(F.max(F.struct(*output_cols)).alias("draw")),
        {"doc_id": F.col("doc_id")},
        lambda sample: {name: sample["draw"][name] for name in output_cols},
    )
    return mixed_df.filter("copies > 0")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
