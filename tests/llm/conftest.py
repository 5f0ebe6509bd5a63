"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest

from ladle.llm.frequencies import BLOCK_BYTES_SETTING
from ladle.session import session_settings


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture
def many_blocks(spark):
    """Simulate a large corpus with small blocks, small Arrow batches and no auto-broadcast."""
    settings = {
        BLOCK_BYTES_SETTING: "4000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
