"""Training data preparation: feature assembly, validation and mini-batch assignment."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions.hashing import DEFAULT_SEED, hash_bucket
from slopefit.functions.vectors import Features, feature_array
from slopefit.ml.features import FeatureAssembler
from slopefit.plans.inputs import FEATURES, SPARSE_WIDTH, WIDE_WIDTH
from slopefit.sources.tables import read_table


def count_validation_results(
    df: DataFrame, id_col: str, num_features: int
) -> DataFrame:
    """Count rows and distinct IDs by the first estimator validation check they fail, if any."""
    status = Features.of(df).verdict(num_features, "label").alias("verdict")
    counts = F.count("*").alias("n_rows"), F.count_distinct(id_col).alias("n_ids")
    return df.groupBy(status).agg(*counts)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each observation's features into an ML vector and return it as an array."""
    observations = read_table(spark, data_dir, "observations")
    assembled = FeatureAssembler(inputCols=FEATURES).transform(observations)
    as_array = F.when(F.isnotnull("features"), vector_to_array(F.col("features")))
    return assembled.select("obs_id", as_array.alias("features"))


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each of the three training tables by validation status."""
    observations = read_table(spark, data_dir, "observations").select(
        "*", feature_array(FEATURES)
    )
    counts = {
        "observations": count_validation_results(observations, "obs_id", len(FEATURES))
    }
    for name, num_features in {
        "wide_samples": WIDE_WIDTH,
        "sparse_samples": SPARSE_WIDTH,
    }.items():
        counts[name] = count_validation_results(
            read_table(spark, data_dir, name), "sample_id", num_features
        )
    reports = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in counts.items()
    )
    return reduce(DataFrame.unionByName, reports)


def minibatch_assign(
    spark: SparkSession, data_dir: str, num_batches: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the mini-batch that the estimator assigns to each observation by hashing its ID."""
    batch = hash_bucket("obs_id", num_batches, seed).alias("batch")
    return read_table(spark, data_dir, "observations").select("obs_id", batch)
