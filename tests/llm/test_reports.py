"""Tests that reports match their reference SQL and run from the command line."""

import duckdb
import pyarrow as pa
import pytest

from starloom import cli
from starloom.llm import plain_sql
from starloom.llm.__main__ import JOBS
from starloom.llm.decontamination import contamination_report
from starloom.llm.quality_rules import rule_verdicts
from tests.llm.made_up import collect_sorted_by_id


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (rule_verdicts, plain_sql.RULE_VERDICTS),
        (contamination_report, plain_sql.CONTAMINATED_DOCUMENTS),
    ],
    ids=["rules", "contamination"],
)
def test_report_matches_reference_sql(spark, medium_dir, report, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"create view {table} as from read_parquet('{medium_dir}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(sql)).sort_by("doc_id").to_pylist()
    assert collect_sorted_by_id(report(spark, medium_dir)) == expected


def test_report_runs_from_cli(spark, corpus_of, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    arguments = [
        "token_report",
        "--corpus-dir",
        corpus_of(["the end"]),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(arguments, {job.__name__: job for job in JOBS})
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(0, 2, 2, 0)]
