"""Python worker configuration for the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from ridemeter.session import runs_on_one_machine

# Spark's default allows Arrow batches of up to 64 MB, and the JVM and Python worker hold several copies.
MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets a limit.

    In local mode, also add this library to the workers' ``PYTHONPATH``. Clusters get it via ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if runs_on_one_machine(spark) and root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*python_paths, root]))
