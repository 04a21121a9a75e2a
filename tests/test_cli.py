"""Tests for the command-line interface."""

import json

import pytest

from pitchlake.cli import TOKEN_KEY_ENV_VAR, main
from pitchlake.plans.catalogue import discover_queries
from tests.support import at, write_input_tables, rows, table
from tests.tracking_files import TEAMS, key


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_ingest_fails_on_missing_landing_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "ingest",
                "--landing",
                str(tmp_path / "absent"),
                "--warehouse",
                str(tmp_path),
            ]
        )
    assert "there is no folder" in capsys.readouterr().err


def test_token_key_is_read_from_environment(spark, data_dir, tmp_path, monkeypatch):
    # Dummy key that differs from the one used for the sample tokens.
    monkeypatch.setenv(TOKEN_KEY_ENV_VAR, "x" * 32)
    main(
        ["run", "audit_tokens", "--data", data_dir, "--save", str(tmp_path / "result")]
    )
    reasons = spark.read.parquet(str(tmp_path / "result")).select("reason").distinct()
    assert rows(reasons) == [("missing_field",), ("undecodable",)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing"], "there is no query"),
        (
            ["batting_lines", "--set", "season=2024"],
            "unexpected keyword argument 'season'",
        ),
        (["land_vendor_files", "--set", "run_date=soon"], "Invalid isoformat"),
        (["audit_tokens", "--set", "key=x"], TOKEN_KEY_ENV_VAR),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, data_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", data_dir])
    assert complaint in capsys.readouterr().err


def test_token_key_is_required(spark, data_dir, capsys, monkeypatch):
    monkeypatch.delenv(TOKEN_KEY_ENV_VAR)
    with pytest.raises(SystemExit):
        main(["run", "audit_tokens", "--data", data_dir])
    assert TOKEN_KEY_ENV_VAR in capsys.readouterr().err


def test_feeds_command_publishes_landed_json(spark, tmp_path):
    landing_file = (
        tmp_path / "landing" / "standings" / "season=2024" / "2024-06" / "today.json"
    )
    landing_file.parent.mkdir(parents=True)
    landing_file.write_text('{"first": "Oaks"}')
    main(
        [
            "feeds",
            "--landing",
            str(tmp_path / "landing"),
            "--site",
            str(tmp_path / "site"),
        ]
    )
    document = json.loads(
        (tmp_path / "site" / "standings" / "2024-standings.json").read_text()
    )
    assert (document["first"], document["year"]) == ("Oaks", "2024")


def test_metrics_command_writes_a_single_run(spark, tmp_path):
    folder = write_input_tables(tmp_path, widget_launches=[(1, 1, at("2024-06-01"))])
    main(
        [
            "metrics",
            "--data",
            folder,
            "--site",
            f"{folder}/site",
            "--as-of",
            "2024-06-02",
        ]
    )
    metrics_df = spark.read.parquet(f"{folder}/site/widget_metrics")
    assert rows(metrics_df, "total_launches", "run_at") == [(1, at("2024-06-02"))] * 4
