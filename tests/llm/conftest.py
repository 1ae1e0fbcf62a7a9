import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_documents(sample_folder):
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
