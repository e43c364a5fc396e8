"""Run one corpus job on a folder of Parquet tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slopefit.llm import jobs
from slopefit.session import build_session
from slopefit.sources.files import SharedPath

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_decontamination,
        jobs.embedding_near_dedup,
        jobs.html_extraction,
        jobs.license_scan,
        jobs.line_dedup,
        jobs.ngram_jaccard_join,
        jobs.quality_classifier,
        jobs.source_mixing,
        jobs.substring_dedup,
        jobs.warc_revisits,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, failing fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m slopefit.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if SharedPath(spark, options.output).exists():
        parser.error(f"{options.output} already exists")
    JOBS[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
