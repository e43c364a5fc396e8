"""Jobs that run the operators on full tables with production settings.

Each job takes `(spark, data_dir)`, where `data_dir` contains the tables as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.llm.decontamination import flag_contaminated
from slopefit.llm.embedding_dedup import find_near_duplicate_vectors
from slopefit.llm.html_extraction import extract_main_text
from slopefit.llm.jaccard_join import find_near_duplicate_groups
from slopefit.llm.licenses import scan_licenses
from slopefit.llm.line_dedup import remove_boilerplate_lines
from slopefit.llm.mixing import mix_documents, vocabulary_topic, word_count
from slopefit.llm.quality import fit_quality_model
from slopefit.llm.substring_dedup import remove_repeated_substrings
from slopefit.llm.warc import parse_records, resolve_revisits
from slopefit.llm.words import split_words
from slopefit.sources.files import materialize
from slopefit.sources.tables import read_table

# Exponents applied to the observed token proportions. Smaller values give a more uniform mix.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
MIX_FRACTION = 0.5


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality model on the labels that aren't held out, and score all documents."""
    return fit_quality_model(documents, labels.filter(~is_held_out())).transform(
        documents
    )


def sample_balanced_mix(documents: DataFrame) -> DataFrame:
    """Sample half of the corpus by word count, rebalanced across sources, languages and topics.

    Adds `n_tokens`, `topic` and the columns from `mix_documents`, and drops `text`.
    """
    token_counts = documents.select(
        "doc_id",
        "source",
        "lang",
        vocabulary_topic("text").alias("topic"),
        word_count("text").alias("n_tokens"),
    )
    return mix_documents(
        materialize(token_counts, "token-counts"), MIX_TARGETS, fraction=MIX_FRACTION
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and copy count in a balanced mix."""
    return sample_balanced_mix(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 50-word spans; return word counts and a hash of the kept words."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=50
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect file-level and inherited licences for each `repo, path, text` row in `files`."""
    return scan_licenses(read_table(spark, data_dir, "files")).drop("text")


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw `record` column of the `crawl` table and resolve its not-modified revisits."""
    return resolve_revisits(parse_records(read_table(spark, data_dir, "crawl")))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's 5-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    flagged = flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on 3-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, along with its holdout flag."""
    scored = score_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95, component and `kept` flag."""
    groups = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")
