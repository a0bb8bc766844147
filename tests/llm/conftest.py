"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from ridemeter.llm.bpe import default_tokenizer_path
from ridemeter.session import overriding

# Use small Arrow batches so that groups span multiple batches even in small tables.
SMALL_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


@pytest.fixture(scope="module")
def spark(spark):
    with overriding(spark, SMALL_TASK_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())
