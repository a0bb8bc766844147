"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from ridemeter.session import BROADCAST_ROWS, CHUNK_ROWS, overriding
from tests import made_up

# Thresholds low enough to force small tables through the large-table code paths.
LOW_ROW_LIMITS = {CHUNK_ROWS.key: 7, BROADCAST_ROWS.key: 3}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with a fractional-hour UTC offset exposes any use of local time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory):
    """Return ride table directories by dataset: the realistic sample and two synthetic edge-case datasets."""
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_rows()
        ),
        "bare": made_up.write_tables(
            tmp_path_factory.mktemp("bare"), **made_up.make_minimal_rows()
        ),
    }


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, table_folders):
    """Parametrize a test over the dataset directories that have no empty tables."""
    return table_folders[request.param]


@pytest.fixture(params=[{}, LOW_ROW_LIMITS], ids=["small", "huge"])
def either_route(request, spark):
    """Run a test on both the small-table and large-table code paths."""
    with overriding(spark, request.param):
        yield
