"""Shared pytest fixtures for the Spark session and test data directories."""

import logging

import pytest

from delaycast.graph.adjacency import SHARD_EDGES_CONF_KEY
from delaycast.plans.sizing import BROADCAST_LIMIT_SETTING
from delaycast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_dir

# Force small test tables through the code paths used for large data.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    SHARD_EDGES_CONF_KEY: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a daylight saving time zone to catch time-zone-dependent results."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide sample tables with default settings, then edge-case tables with ``LARGE_DATA_CONF``."""
    if request.param == "sample":
        return request.getfixturevalue("sample")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def reported(caplog):
    """Return a function that lists the metrics a given job has logged during the test."""
    caplog.set_level(logging.INFO, "delaycast.report")
    return lambda job: [
        r.figures for r in caplog.records if getattr(r, "job", None) == job
    ]
