"""End-to-end CLI tests covering the store lifecycle. The feed lines are synthetic."""

import os
from pathlib import Path

import pytest

from changeflow import cli
from changeflow.catalog import PLANS
from changeflow.schemas import DELIVERY_SCHEMA
from tests.samples import REFERENCE_TIME, make_data_line
from tests.support import write_parquet_files, rows


@pytest.fixture
def run(spark, monkeypatch, capsys, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    caplog.set_level("INFO", "changeflow")

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_store_lifecycle_from_setup_to_flush(spark, run, tmp_path):
    store, restored_store, capture_dir, export_dir, output_dir = (
        tmp_path / name for name in "abcde"
    )
    as_of_args = ("--as-of", REFERENCE_TIME.isoformat())
    capture_dir.mkdir()
    lines = [
        make_data_line("a"),
        make_data_line("a"),
        make_data_line("b", user="o'hara"),
        "data: {",
    ]
    (capture_dir / "1.txt").write_text("\n".join(lines))
    os.utime(capture_dir / "1.txt", (REFERENCE_TIME.timestamp(),) * 2)

    assert run("setup", store) == "created\n"
    ingest_summary = run("ingest", store, capture_dir, "--drain", *as_of_args)
    assert "|table|stored|total|2.0|" in ingest_summary
    assert "|5m|counter|events:total|3.0|" in ingest_summary
    assert "invalid_json" in run("quarantine", store)
    statement = "SELECT id FROM raw_events WHERE user = ?"
    assert "|b|" in run("sql", store, statement, "--values", "o'hara")
    top_user = run("analyze", "top_users_today", store, *as_of_args, "--limit", 1)
    assert "|ann|1|" in top_user and "hara" not in top_user

    run("export", store, export_dir)
    run("run", "top_wikis_today", export_dir, *as_of_args, "--save", tmp_path / "top")
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [("en", 2)]

    run("restore", restored_store, export_dir)
    run("rebuild-counters", restored_store)
    charts_df, live_df = map(
        spark.read.parquet,
        run("dashboard", restored_store, output_dir, *as_of_args).splitlines(),
    )
    assert ("top_wikis", "en", "events", 2) in rows(charts_df)
    assert ("cards", "events_5m", 2) in rows(live_df)
    report = run(
        "realtime-report", restored_store, output_dir, *as_of_args, "--scopes", "all"
    )
    assert (
        "|all|counter|events:total|2.0|" in report
        and "|all|top_user|ann|2.0|" in report
    )
    assert "|all|2|0|0|-1|" in run("audit", restored_store, output_dir)
    prune_output = run("prune", restored_store)
    flush_output = run("flush", store)
    assert prune_output.startswith("deleted2events\nnospacewasfreed")
    assert f"{restored_store}/tables/events/" in prune_output
    assert (
        "events:2rowsbefore,0after" in flush_output
        and f"{store}/tables/events/" in flush_output
    )
    assert f"{store}/tables/events/" in run("unused", store)


def test_follow_resumes_with_new_files(run, tmp_path):
    for expected_total in (1, 2):
        delivery = {"type": "edit", "user": "ann", "received_at": REFERENCE_TIME}
        source_dir = write_parquet_files(
            tmp_path / "source", [[delivery]], DELIVERY_SCHEMA
        )
        assert f"|ann|{expected_total}|" in run(
            "follow", "total_board", tmp_path / "b", source_dir, "--drain"
        )


@pytest.mark.parametrize(
    ("kind", "name"),
    [("plans", "spike_score"), ("analyses", "avg_size"), ("streams", "page_state")],
)
def test_list_shows_description_for_every_entry(run, kind, name):
    descriptions = dict(line.split(":", 1) for line in run("list", kind).splitlines())
    assert name in descriptions and all(descriptions.values())


def test_readme_mentions_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in readme] == []


def test_as_of_is_rejected_when_plan_does_not_support_it(run, tmp_path):
    with pytest.raises(SystemExit, match="as_of"):
        run("run", "event_count", tmp_path, "--as-of", REFERENCE_TIME.isoformat())
