"""Shared fixtures for the Spark session and test data."""

import os
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources import files
from tests.odd_rows import generate_edge_case_tables
from tests.support import SimulatedCrash, write_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Far from UTC, so that a job that depends on the session time zone fails its test.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Spread even small datasets over several shuffle partitions to mimic large tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark):
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a function that appends rows to a test's input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "in", **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Raise `SimulatedCrash` just before or just after the nth commit from now is written."""
    create_text = files.create_text

    def inject_crash(nth, after=False):
        commit_counter = count(1)

        def commit(*args):
            should_crash = next(commit_counter) == nth
            if after or not should_crash:
                create_text(*args)
            if should_crash:
                raise SimulatedCrash

        monkeypatch.setattr(files, "create_text", commit)

    return inject_crash
