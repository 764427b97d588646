"""Shared fixtures for the Spark session, input table directories and a trained model."""

import os

import pytest

from postpulse.learning.corpus import Corpus
from postpulse.plans.training import TrainingJob
from postpulse.session import build_session
from tests import awkward_tables
from tests.support import make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a non-UTC time zone, to expose any time zone dependence."""
    options = {
        "spark.driver.memory": "4g",
        # Test jobs are too short for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of handwritten edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model_folder(spark, tmp_path_factory):
    """A saved model that classifies "good" as positive and "bad" as negative."""
    lines = enumerate(
        ["row,label,origin,text", *["1,1,web,so good", "1,0,web,so bad"] * 20]
    )
    corpus = Corpus(
        make_df(spark, "line_id bigint, csv_line string", lines), stop_words=["so"]
    )
    folder = tmp_path_factory.mktemp("training")
    TrainingJob(str(folder / "examples"), str(folder / "model")).fit(corpus)
    return str(folder / "model")
