import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillsight.llm.tokenizing import DEFAULT_VOCABULARY, Encoder


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="session", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def codec(request) -> tuple[Tokenizer, Encoder]:
    """Return a reference Hugging Face tokenizer and a tillsight encoder built from the same definition."""
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(definition), Encoder(definition)


@pytest.fixture(scope="session")
def corpus(medium_dir) -> list[dict]:
    return (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
