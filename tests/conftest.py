"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from pathlib import Path

import pytest

from tests.landing import LandingZone
from tests.market import write_market_data
from tests.odd_rows import write_with_edge_cases
from tickertone.session import build_session
from tickertone.sources.dataset import Dataset
from tickertone.sources.files import HadoopFileSystem


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Hundreds of tiny jobs run faster when the JVM uses only the C1 JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    # This time zone has DST and a half-hour offset, which exposes any time zone dependence.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def folder(data_root, tmp_path_factory) -> str:
    """Return a directory containing the sf0.001 tables plus handcrafted edge-case rows."""
    return write_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def market_folder(tmp_path_factory) -> str:
    """Write a small synthetic market dataset where posts about the target predict its price."""
    return write_market_data(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="session")
def data(spark, folder) -> Dataset:
    return Dataset(spark, folder)


@pytest.fixture
def landing(spark, folder, tmp_path) -> LandingZone:
    return LandingZone(spark, folder, tmp_path)


@pytest.fixture
def despite_stops(monkeypatch):
    """Inject one mid-write failure per table and retry the job until it succeeds."""

    def run_with_retries(job, max_attempts: int = 12):
        original_move = HadoopFileSystem.move
        interrupted_tables = set()

        def move_then_fail(fs, source, target):
            original_move(fs, source, target)
            match = re.search(
                "^(.*)/_(staged|replaced)/", f"{source}\n{target}", re.MULTILINE
            )
            if (
                match
                and match[1] not in interrupted_tables
                and not target.endswith("_READY")
            ):
                interrupted_tables.add(match[1])
                raise InterruptedError("staged stop")

        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystem, "move", move_then_fail)
            for _ in range(max_attempts):
                try:
                    result = job()
                except Exception as error:
                    if "staged stop" not in str(error):
                        raise
                else:
                    assert interrupted_tables, "the job wrote nothing"
                    return result
        raise AssertionError("the job never got through")

    return run_with_retries
