"""Tests for the CLI, run in-process on the test Spark session."""

from functools import partial

import pytest

from filingpulse import cli, queries
from filingpulse.sources.lake import Lake
from tests import feed_by_hand
from tests.support import run_concurrently, values

UNTIL_CAUGHT_UP_FLAG = "--until-caught-up"
STREAMS = ("bronze", "windows", "summary", "companies", "replies", "bursts", "intake")
MODELS = ("sentiment", "fallback", "events", "distress")
SCRIPTS = [
    ["admit-records", "validate-records", "rebuild-company-names"],
    [
        "refresh-months --load-id first",
        "rebuild-gold --sentiment replies",
        "refresh-dashboard",
    ],
    ["upsert-gold", "rebuild-signal-history", "signals-at 2026-05-01T12:00"],
    [f"stream-{job} {UNTIL_CAUGHT_UP_FLAG}" for job in ("relay", "scores", "alerts")],
    [
        f"stream-feed {UNTIL_CAUGHT_UP_FLAG}",
        "compact-periods",
        "compact-bronze",
        "rebuild-silver",
    ],
    [
        f"stream-gold {UNTIL_CAUGHT_UP_FLAG} --max-files 1",
        "merge-answers",
        "relabel-gold",
        "publish-views",
    ],
    [
        f"stream-dedup {UNTIL_CAUGHT_UP_FLAG}",
        f"stream-dedup {UNTIL_CAUGHT_UP_FLAG} --horizon-hours 1.5",
    ],
    *([f"stream-{job} {UNTIL_CAUGHT_UP_FLAG}"] for job in STREAMS),
    *([f"learn-{job} --cutoff 2020-01-01"] for job in MODELS),
]


def test_end_to_end_from_feed_ingestion_to_sql_output(
    spark, lake, sample_dir, tmp_path, capsys
):
    path_args = ["--root", lake.root, "--inputs", sample_dir]
    cli.main(["ingest-feed", *path_args])
    cli.main(["full-refresh", *path_args])
    statement = "SELECT filing_id, trading_signal FROM vw_filing_intelligence"
    cli.main(
        ["sql", statement, "--root", lake.root, "--output", str(tmp_path / "answer")]
    )

    signals = feed_by_hand.signals(sample_dir)
    expected = sorted((row["filing_id"], row["trading_signal"]) for row in signals)
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == expected
    assert f"gold_rows={len(expected)}" in capsys.readouterr().out


def test_every_job_runs_from_cli(spark, awkward_dir, tmp_path):
    def run_script(index, session):
        root = Lake(session, str(tmp_path / str(index))).root
        for command in SCRIPTS[index]:
            cli.main(
                [*command.split(), "--root", root, "--inputs", awkward_dir], session
            )

    for future in run_concurrently(
        spark, {n: partial(run_script, n) for n in range(len(SCRIPTS))}
    ).values():
        future.result()


def test_runs_query_by_name(spark, sample_dir, capsys):
    cli.main(["query", "top_event_types", "--inputs", sample_dir])
    assert "EARNINGS_RELEASE" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--inputs", sample_dir])


def test_rejects_invalid_option_values(spark, lake, capsys):
    with pytest.raises(SystemExit, match="no input folder"):
        cli.main(["rebuild-gold", "--root", lake.root, "--inputs", lake.path("typo")])
    with pytest.raises(SystemExit):
        cli.main(["rebuild-gold", "--root", lake.root, "--sentiment", "lexcon"])
    assert "'lexcon' is not" in capsys.readouterr().err


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in queries.get_queries_by_name().values())
