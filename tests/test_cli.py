from datetime import date

import pytest

from starloom import cli
from starloom.plans.build import warehouse_build


def test_options_match_job_signature():
    options = cli.build_parser().parse_args(
        ["warehouse_build", "--source-dir", "in", "--load-date", "2020-02-03"]
    )
    assert (options.job, options.source_dir, options.load_date) == (
        warehouse_build,
        "in",
        date(2020, 2, 3),
    )
    assert (options.warehouse_dir, options.source_format) == (None, "parquet")


@pytest.mark.parametrize(
    "arguments",
    [["monthly_revenue"], ["top_cities_by_revenue", "--source-dir=in", "--grain=item"]],
)
def test_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job in help_text for job in cli.jobs())


def test_writes_result_to_output_path(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    cli.main(
        [
            "dearest_items",
            "--source-dir",
            small_dir,
            "--count",
            "3",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_profiles_arbitrary_tables(spark, tmp_path):
    spark.sql("select 5 as score, string(null) as comment").write.parquet(
        str(tmp_path / "reviews.parquet")
    )
    options = cli.build_parser().parse_args(
        ["profile_sources", "--source-dir", str(tmp_path), "--tables", "reviews"]
    )
    profile_df = options.job(spark, options.source_dir, options.tables).select(
        "column_name", "null_count"
    )
    assert dict(profile_df.collect()) == {"score": 0, "comment": 1}
