import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reshelve import build_session
from reshelve.cli import JOBS
from reshelve.operators import joins
from tests.odd_delivery import write_fuzzed_delivery
from tests.support import assert_scalable, session_settings

# Together, these jobs cover most operators.
SAMPLE_JOBS = [
    "full_migration",
    "loan_precheck",
    "metarecord_grouping",
    "near_title_matches",
    "stream_cutover_activity",
]
JVM_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]

hypothesis.settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--delivery",
        action="append",
        help="check the jobs on this folder under TEST_DATA_DIR, or on 'distorted-<seed>', instead of the usual two",
    )
    parser.addoption(
        "--all-jobs",
        action="store_true",
        help="try every job on empty tables and as if they were large",
    )


def pytest_generate_tests(metafunc):
    if "delivery" in metafunc.fixturenames:
        delivery_names = metafunc.config.getoption("--delivery", None) or [
            "sf0.01",
            "distorted-1",
        ]
        metafunc.parametrize("delivery", delivery_names, indirect=True, scope="session")
    if "job_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "job_name",
            (
                sorted(JOBS)
                if metafunc.config.getoption("--all-jobs", None)
                else SAMPLE_JOBS
            ),
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use four cores and retry failed tasks once to mimic a cluster.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Hadoop spawns a process for every local file it creates, so skip checksum and _SUCCESS files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Return the path to the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def delivery(request, data_root, tiny, tmp_path_factory) -> str:
    """Return the path to a job input dataset: an unmodified sample, or one fuzzed with nulls and edge-case values."""
    if not request.param.startswith("distorted-"):
        return str(data_root / request.param)
    return write_fuzzed_delivery(
        tiny, tmp_path_factory.mktemp(request.param), seed=request.param
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths: disable auto-broadcast and partition coalescing, and salt repeated join keys."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def computed(monkeypatch) -> list[DataFrame]:
    """Record the DataFrames written or collected during a test. Each entry is one pass over its source tables."""
    computed_dfs = []
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: computed_dfs.append(df) or original_write(df)),
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: computed_dfs.append(df) or original_collect(df)
    )
    return computed_dfs


@pytest.fixture
def checked_writes(monkeypatch):
    """Assert that every table or file write has a scalable query plan, since most jobs do their work in writes."""
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: assert_scalable(df) or original_write(df)),
    )
