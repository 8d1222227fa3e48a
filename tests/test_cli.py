"""Test the command-line interface."""

import json
from functools import partial

import pytest
from tillwatch import cli
from tillwatch.cli import main
from tillwatch.queries.inputs import read_table
from tillwatch.schema import TABLES
from tillwatch.session import run_concurrently

# Commands in a scenario run in order and may use earlier outputs. "<" marks an input path and ">" an output path.
CLI_SCENARIOS = [
    [
        "run <payments >run --rounds 1 --feature-set base",
        "score <run/features <run/training/model >scores",
        "stream-score <run/features <run/training/model >shadow",
        "explain <run/features <run/training/model >reasons --reasons 2",
        "refit <run/features <run/training/model >refitted --steps 1",
        "mine <run/features >mined --rounds 1 --share 0.3",
    ],
    [
        "train-live <payments <analyst_reviews <merchants >live --rounds 1",
        "stream-decide <payment_feed <live >decided",
    ],
    [
        "build-features <payments >features --feature-set base",
        "rank-features <features >ranked",
        "train <features >trained --rounds 1 --max-rows 500",
        "retrain-monthly <features >monthly --rounds 1",
        "fill-features <features >filled",
        "select-model <features >selected --depths 1,2 --rounds 1 --cutoff 2024-08-01",
        "train-deciding <features >deciding --rounds 1 --cutoff 2024-08-01 --confidence 0.5",
    ],
    ["promote <payments <payment_lines <analyst_reviews <score_log >store --rounds 1"],
    [
        "stream-velocity <payment_feed >velocity --close",
        "stream-admit <payment_feed >admitted",
        "stream-bursts >admitted",
        "stream-links >admitted --min-partners 2",
        "stream-alerts >admitted --close",
        "stream-bursts >admitted --close",
        "stream-links >admitted --min-partners 2 --close",
        "stream-keyed-velocity >admitted --close",
        "stream-land <payment_feed <merchants >landed",
    ],
    [
        "stream-monitor <score_log >daily",
        "stream-rate-changes <score_log >changes --learning-days 7 --close",
        "stream-drift <score_log <score_log >drift --close",
        "stream-feedback <score_log <analyst_reviews >feedback --salts 2 --disorder-hours 72",
        "stream-watchlist <analyst_reviews <payments >watched",
    ],
    [
        "import-exports <listing >imported",
        "validate <imported/payments",
        "import-unknown <payments >detected",
        "ingest <payment_lines >ingested",
        "merge-deliveries <payments <payment_lines >merged",
        "compact >merged --before 2100-01-01",
        "export <payments >exported",
        "accept <payments >accepted",
        "link-features <accepted >linked",
        "bursts <payments >bursts --gap-minutes 5",
    ],
    [
        "merge-labels <payments <analyst_reviews >labelled",
        "compact-table >labelled",
        "repair-history <payments <analyst_reviews >history",
        "compact-table >history --kind history",
        "append-month <payments 2024-06 >appended",
        "merge-profiles <payments 2024-06 >profiles",
    ],
    [
        "optimize <score_log >optimized",
        "impact <score_log <optimized/predictions",
        "uncertainty <score_log --resamples 50",
        "clustered-uncertainty <score_log <payments",
        "backtest <score_log --confidences 0.5,0.8",
        "judge-shadow <score_log <shadow_log",
        "attribute <payments >attributed --since 2024-08-01",
        "route <score_log >routed",
        "fit-calibration <score_log >mapping",
        "calibrate <score_log <mapping >calibrated",
        "find-rings <payments >rings",
    ],
]


def test_rejects_unknown_feature_set(capsys):
    with pytest.raises(SystemExit):
        main(["build-features", "in", "out", "--feature-set", "deluxe"])
    assert "invalid choice" in capsys.readouterr().err


def test_all_commands_run_and_write_expected_outputs(spark, small_dir, tmp_path):
    for name in TABLES:
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / name))
    (tmp_path / "listing").write_text(
        json.dumps([{"path": str(tmp_path / "payments")}])
    )

    def run_scenario(scenario):
        for command in scenario:
            main(
                [
                    str(tmp_path / arg[1:]) if arg[0] in "<>" else arg
                    for arg in command.split()
                ]
            )
            for output in (arg[1:] for arg in command.split() if arg[0] == ">"):
                assert any((tmp_path / output).rglob("part-*")), command

    assert {
        command.split()[0] for scenario in CLI_SCENARIOS for command in scenario
    } == set(cli._COMMANDS)
    run_concurrently(
        spark, *(partial(run_scenario, scenario) for scenario in CLI_SCENARIOS), limit=6
    )
