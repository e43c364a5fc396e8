"""Tests for running corpus jobs from the CLI. All pages, files and records are synthetic."""

import pytest

from slopefit.llm.__main__ import main
from slopefit.sources.tables import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.test_warc import make_warc_record


def test_job_writes_output_and_rejects_existing_directory(spark, tmp_path, capsys):
    pages_df = create_dataframe(
        spark, [(1, None, "<p>Some text")], "page_id long, url string, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    args = ["html_extraction", str(tmp_path), f"{tmp_path}/articles"]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    assert "already exists" in capsys.readouterr().err
    assert_same_rows(spark.read.parquet(args[-1]), [(1, None, "Some text", 9)])


def test_license_scan_runs_on_files_table(spark, tmp_path):
    rows = [("r", "LICENSE", "Ask us first."), ("r", "src/a.py", "pass")]
    files_df = create_dataframe(spark, rows, "repo string, path string, text string")
    files_df.write.parquet(f"{tmp_path}/files.parquet")
    main(["license_scan", str(tmp_path), f"{tmp_path}/found"])
    result_df = spark.read.parquet(f"{tmp_path}/found").select(
        "path", "license", "license_path"
    )
    assert_same_rows(
        result_df, [(path, "NOASSERTION", "LICENSE") for _, path, _ in rows]
    )


def test_warc_revisits_resolves_payloads_from_crawl_table(spark, tmp_path):
    crawl_df = create_dataframe(
        spark,
        [(make_warc_record("old", 0),), (make_warc_record("new", 1, 304),)],
        "record binary",
    )
    crawl_df.write.parquet(f"{tmp_path}/crawl.parquet")
    main(["warc_revisits", str(tmp_path), f"{tmp_path}/found"])
    result_df = spark.read.parquet(f"{tmp_path}/found").select("record_id", "payload")
    assert_same_rows(result_df, [("new", b"old")])
