import csv

import pytest

from playmart.cli import main
from playmart.plans import metrics_sql
from tests.support import at, database, day, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return main([str(argument) for argument in arguments])


def test_end_to_end_pipeline_exports_metric_as_csv(data_root, tmp_path):
    extracts_dir = data_root / "sf0.001"
    source_dir, warehouse_dir, report_dir, export_dir = (
        tmp_path / name for name in ("source", "warehouse", "report", "export")
    )
    assert run("build-source", extracts_dir, source_dir) == 0
    assert (
        run(
            "load",
            source_dir,
            warehouse_dir,
            "--run-at",
            "2025-06-15T10:00",
            "--keys",
            "trust",
        )
        == 0
    )
    assert (
        run("warehouse-report", warehouse_dir, report_dir, "--as-of", "2025-06-15") == 0
    )
    assert (
        run(
            "show",
            report_dir,
            "top_genres_last_quarter",
            "--output",
            export_dir,
            "--format",
            "csv",
        )
        == 0
    )

    (part_file,) = export_dir.glob("*.csv")
    expected = (
        database(extracts_dir)
        .execute(metrics_sql.DW_TOP_GENRES_LAST_QUARTER)
        .fetchall()
    )
    exported_rows = csv.DictReader(part_file.read_text(encoding="utf-8").splitlines())
    assert [
        (row["genre_name"], int(row["play_count"])) for row in exported_rows
    ] == expected


def test_nightly_commands_keep_source_and_warehouse_plays_in_sync(
    spark, tmp_path, capsys
):
    signup_date = day("2025-06-01")
    now = at("2025-06-16 12:00")
    extracts_dir = write_inputs(
        tmp_path / "extracts",
        song=[(1, "Intro", None, None)],
        listener_edits=[(1, now, False, 7, "Newcomer", None, signup_date)],
        play_feed=[(1, 7, 1, now, now)],
    )
    source_dir = tmp_path / "source"
    warehouse_dir = tmp_path / "warehouse"
    dashboard_dir = tmp_path / "dashboard"
    reconciliation_sql = """SELECT concat(listener_id, ' on ', full_date) FROM play_history
        JOIN dim_date ON full_date = play_date JOIN fact_play_history ON play_date_key = date_key"""
    for command in (
        ("build-source", extracts_dir, source_dir),
        ("ingest-plays", f"{extracts_dir}/play_feed.parquet", source_dir),
        ("apply-edits", extracts_dir, source_dir),
        ("retry-quarantine", source_dir),
        ("load", source_dir, warehouse_dir, "--ignore-case"),
        ("compact", source_dir),
        ("compact", warehouse_dir, "--buckets", 2),
        ("refresh-dashboard", warehouse_dir, dashboard_dir),
        ("show", dashboard_dir, "top_song_timeline"),
        (
            "publish",
            source_dir,
            warehouse_dir,
            "--names",
            "nightly_source",
            "nightly_star",
        ),
        ("check", source_dir, warehouse_dir, "--collation", "UNICODE_CI_AI"),
        ("sql", reconciliation_sql, source_dir, warehouse_dir),
        (
            "sql",
            "SELECT concat('in ', month) FROM nightly.monthly_plays",
            "--database",
            "nightly",
            dashboard_dir,
        ),
    ):
        assert run(*command) == 0
    stdout = capsys.readouterr().out
    assert "7 on 2025-06-16" in stdout and "|Intro" in stdout and "in 2025-06" in stdout
    assert spark.table("nightly_star.fact_play_history").count() == 1


def test_run_command_prints_plan_result(tmp_path, capsys):
    extracts_dir = write_inputs(tmp_path, song=[(1, "Needs an artist", None, None)])
    assert run("run", extracts_dir, "src_incomplete_songs") == 0
    assert "Needs an artist" in capsys.readouterr().out


def test_invalid_input_logs_reason_and_exits_nonzero(tmp_path, caplog):
    extracts_dir = write_inputs(tmp_path / "extracts", genre=[(1, "Folk"), (1, "Soul")])
    assert run("load", extracts_dir, tmp_path / "warehouse") == 1
    assert "1 in genre" in caplog.text
    assert run("show", tmp_path / "warehouse", "dim_genre") == 1
    assert run("load", tmp_path / "nowhere", tmp_path / "warehouse") == 1
