"""Tests for the command-line interface."""

import json
import subprocess
import sys
from pathlib import Path

import delaycast
from delaycast.cli import main
from delaycast.sources.published import read_published
from tests.support import assert_same_rows, append_table_file, read_table_rows


def run_cli_and_collect(spark, tmp_path, *args):
    assert main([*map(str, args), "--output", f"{tmp_path}/out"]) == 0
    return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))


def test_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "follower_pagerank: " in capsys.readouterr().out
    assert run_cli_and_collect(spark, tmp_path, "query", "distance_import", odd_dir)
    assert json.loads(capsys.readouterr().out)["invalid_rows"] > 0


def test_failures_print_error_and_return_exit_code_one(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["train", str(tmp_path)]) == 1
    assert main(["bootstrap", str(tmp_path)]) == 1
    assert (
        main(["score", f"{odd_dir}/flights.parquet", str(tmp_path), f"{tmp_path}/out"])
        == 1
    )
    assert "no saved model" in capsys.readouterr().err


def test_scores_are_identical_across_processes(spark, odd_dir, tmp_path):
    append_table_file(tmp_path, "flights", read_table_rows(odd_dir, "flights"))
    assert main(["train", str(tmp_path)]) == 0
    score_args = ["score", f"{tmp_path}/flights.parquet", f"{tmp_path}/model"]
    assert main([*score_args, f"{tmp_path}/here"]) == 0
    command = [sys.executable, "-m", "delaycast", *score_args, f"{tmp_path}/there"]
    subprocess.run(
        command, cwd=Path(delaycast.__file__).parents[1], check=True, timeout=300
    )
    assert_same_rows(
        *(
            read_published(spark, f"{tmp_path}/{run}/scored")
            for run in ("here", "there")
        )
    )


def test_bootstrap_rerun_processes_only_new_requests(spark, odd_dir, tmp_path):
    for table_name in ("flight_lines", "route_distances"):
        append_table_file(tmp_path, table_name, read_table_rows(odd_dir, table_name))
    messages = read_table_rows(odd_dir, "prediction_requests")
    for batch in (messages[:150], messages[150:]):
        append_table_file(tmp_path, "prediction_requests", batch)
        assert main(["bootstrap", str(tmp_path)]) == 0
    responses_df = spark.read.json(f"{tmp_path}/predictor/responses/batch-*").select(
        "message_id"
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/predictor/quarantine/batch-*"
    ).select("message_id")
    assert sorted(
        row[0] for row in responses_df.union(quarantined_df).collect()
    ) == list(range(len(messages)))


def test_load_history_from_directory(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "2025-01-02,C0,1,QXH,AAA,5,3,250\nnot a flight\n"
    )
    assert main(["load-history", f"{tmp_path}/in", f"{tmp_path}/history"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "job": "load_history",
        "accepted": 1,
        "rejected": 1,
    }


def test_daily_delays_from_csv(spark, tmp_path):
    lines = [
        "Dest,arr_delay,DepDelay,FlightDate",
        "AAA,4,2,2024-01-02",
        "BBB,NA,4,2024-01-02",
    ]
    (tmp_path / "flights.csv").write_text("\n".join(lines))
    (daily_row,) = run_cli_and_collect(
        spark, tmp_path, "daily-delays", tmp_path / "flights.csv", "AAA", "--csv"
    )
    assert daily_row[1:] == (2, 3.0, 4.0, 1, 2.0, 4.0)


def test_word_count_from_text_files(spark, tmp_path):
    (tmp_path / "text").write_text("a  b\na\n")
    assert run_cli_and_collect(spark, tmp_path, "word-count", tmp_path / "text") == [
        ("", 1),
        ("a", 2),
        ("b", 1),
    ]


def test_log_stats_from_log_files(spark, tmp_path):
    # Synthetic log line.
    (tmp_path / "log").write_text(
        '10.0.0.1 - bo [01/Mar/2024:00:00:00 +0000] "GET /" 200 7 "-" "x"\n' * 2
    )
    assert run_cli_and_collect(spark, tmp_path, "log-stats", tmp_path / "log") == [
        ("10.0.0.1", "bo", "GET /", 2, 14)
    ]


def test_pagerank_from_edge_list(spark, tmp_path):
    (tmp_path / "edges").write_text("1 2\n")
    ranks = run_cli_and_collect(
        spark, tmp_path, "pagerank", tmp_path / "edges", "--text", "--iterations", 1
    )
    assert ranks == [(1, 0.15), (2, 1.0)]


def test_intake_reads_imported_distances(spark, odd_dir, tmp_path):
    distances_path = f"{tmp_path}/distances"
    assert (
        main(["import-distances", f"{odd_dir}/route_distances.parquet", distances_path])
        == 0
    )
    assert (
        main(
            [
                "intake",
                f"{odd_dir}/prediction_requests.parquet",
                distances_path,
                str(tmp_path),
            ]
        )
        == 0
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}/b*")
        for name in ("requests", "quarantine")
    )
    assert valid_df.count() + quarantined_df.count() == len(
        read_table_rows(odd_dir, "prediction_requests")
    )
    assert quarantined_df.filter("payload = '[]'").first().status == "malformed"


def test_merge_corrections_creates_table_only_once(spark, odd_dir, tmp_path, capsys):
    command = ["merge-corrections", f"{odd_dir}/flight_updates.parquet", str(tmp_path)]
    rewritten_months = []
    for _ in range(2):
        assert (
            main(
                [
                    *command,
                    "--name",
                    "merged",
                    "--flights",
                    f"{odd_dir}/flights.parquet",
                ]
            )
            == 0
        )
        rewritten_months.append(json.loads(capsys.readouterr().out)["rewritten_months"])
    assert rewritten_months[0] and not rewritten_months[1]


def test_stream_word_counts_without_exclusions(spark, tmp_path):
    append_table_file(tmp_path, "reviews", [{"body": "a b a"}])
    paths = [f"{tmp_path}/{name}" for name in ("reviews.parquet", "recovery", "out")]
    assert main(["stream-word-counts", *paths, "--exclude", ""]) == 0
    assert dict(spark.read.parquet(f"{tmp_path}/out/counts/b*").collect()) == {
        "a": 2,
        "b": 1,
    }
