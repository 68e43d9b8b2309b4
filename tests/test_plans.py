"""Test shared storage, versioned publishing, session settings and physical query plans."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from delaycast.graph.adjacency import adjacency
from delaycast.plans import storage
from delaycast.plans.execution import map_concurrently, session_settings
from delaycast.plans.lineage import materialize, repartition_deterministically
from delaycast.reports import queries as reports
from delaycast.sources.published import publish_table, read_published
from delaycast.sources.tables import read_table
from delaycast.text import queries as text


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert Path(storage.new_folder(spark, "job")).parent == checkpoint_dir


def test_persistent_output_can_use_separate_root(spark, tmp_path):
    with session_settings(spark, {storage.OUTPUT_SETTING: str(tmp_path)}):
        assert Path(storage.new_folder(spark, "model")).parent == tmp_path
        assert Path(storage.create_scratch_folder(spark)).parent != tmp_path


def test_partition_count_scales_with_row_count(spark):
    repartitioned_dfs = (
        repartition_deterministically(spark.range(1), count, "id")
        for count in (10**6, 10**7)
    )
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [20, 200]


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(spark)


def test_publish_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first_version_df = publish_table(spark.range(1), str(tmp_path))
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish_table(spark.range(3).selectExpr("1 div id AS id"), str(tmp_path))
    assert (first_version_df.count(), read_published(spark, str(tmp_path)).count()) == (
        1,
        2,
    )
    assert (tmp_path / "notes.txt").exists()


def test_session_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with pytest.raises(InterruptedError), session_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [9, 1, 5]
    ) == [9, 1, 5]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_top_flights_use_column_pruning_pushdown_and_partial_limit(
    spark, odd_dir, plan_of
):
    plan = plan_of(reports.worst_flights_per_origin(spark, odd_dir))
    assert "ReadSchema: struct<flight_id:bigint,origin:string,arr_delay:double>" in plan
    assert "LessThan(arr_delay,Infinity)" in plan
    assert "row_number(), 5, Partial" in plan


def test_hashed_text_features_shuffle_once(spark, odd_dir, plan_of):
    assert (
        plan_of(text.review_hashed_features(spark, odd_dir)).count("hashpartitioning")
        == 1
    )


def test_high_degree_vertex_is_split_into_bounded_shards(spark, as_if_large):
    star_edges_df = spark.range(1, 401).selectExpr(
        "0L AS src", "id AS dst", "1D AS weight"
    )
    with adjacency(star_edges_df) as graph:
        assert graph.shards.agg(F.max(F.size("_links"))).first()[0] < 20
        totals_df = graph.exchange(graph.vertices, total=F.sum("weight"))
        assert totals_df.filter("total = 1").count() == 400


def test_graph_shards_are_unpersisted_on_exit(spark, odd_dir):
    with adjacency(read_table(spark, odd_dir, "followers")) as graph:
        assert graph.shards.storageLevel.useMemory
    assert not graph.shards.storageLevel.useMemory


def test_graph_does_not_modify_session_settings(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    with adjacency(
        session.range(9).selectExpr("id AS src", "id + 1 AS dst", "1D AS weight")
    ):
        assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_additional_graph_iteration_adds_one_shuffle(spark, plan_of):
    chain_edges_df = spark.range(9).selectExpr(
        "id AS src", "id + 1 AS dst", "1D AS weight"
    )
    with adjacency(chain_edges_df) as graph:
        # Spark only knows a cached DataFrame's partitioning after it is materialized.
        graph.shards.count()
        step1_df = graph.exchange(graph.vertices, first=F.sum("weight"))
        step2_df = graph.exchange(step1_df, second=expr("sum(weight * first)"))
        # Deduplicate by plan ID: the shuffle that partitioned the edges is printed for every read.
        shuffle_ids = [
            set(re.findall(r"plan_id=(\d+)", plan_of(df)))
            for df in (step1_df, step2_df)
        ]
        assert len(shuffle_ids[1]) == len(shuffle_ids[0]) + 1, plan_of(step2_df).split(
            "\n\n"
        )[0]
