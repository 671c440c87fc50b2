"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import get_shared_data_dir
from tests.unruly_site import write_edge_case_tables
from threadlake.runtime.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("unruly_site")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["unruly", "sf0.01"])
def data_dir(request: pytest.FixtureRequest, unruly_dir: str) -> str:
    """Parametrize a test over the generated edge-case dataset and the shared dataset."""
    return (
        unruly_dir if request.param == "unruly" else get_shared_data_dir(request.param)
    )
