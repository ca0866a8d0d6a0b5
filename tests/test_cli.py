"""Tests for the command-line interface."""

import pytest

from landfall import cli
from tests.support.rows import alert, at, make_request
from tests.support.stored import read_stored_values
from tests.support.tables import add_file


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "attendance_daily_end_to_end" in capsys.readouterr().out


def test_passes_options_to_job(spark, data, tmp_path):
    rows = [
        {"id": day, "ingestion_timestamp": at(9), "occurred_at": at(day)}
        for day in (3, 4, 5)
    ]
    add_file(data, "network_alerts", rows)
    output_path = str(tmp_path / "result")
    now = "2025-12-06T01:00:00+01:00"
    cli.main(
        [
            "recent_alerts",
            str(data),
            "--now",
            now,
            "--days",
            "2",
            "--output",
            output_path,
        ]
    )
    assert sorted(row.id for row in spark.read.parquet(output_path).collect()) == [4, 5]


def test_loads_secrets_from_file(data, work, tmp_path):
    # This is a dummy secret used only for testing.
    (tmp_path / "secrets").write_text("made-up\n")
    requests = [
        make_request(1, alert()),
        make_request(2, alert(sharedSecret="made-up")),
    ]
    add_file(data, "webhook_requests", requests)
    options = ["--work-dir", str(work), "--secrets-file", str(tmp_path / "secrets")]
    cli.main(["alert_secret_check_stream", str(data), *options])
    assert read_stored_values(work / "authenticated_alerts", "request_id") == ["r2"]
