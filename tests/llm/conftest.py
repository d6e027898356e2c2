import random

import pytest

from tests.llm.corpus import ParquetTableFactory
from usage_ledger.llm.byte_bpe import load_tokenizer


@pytest.fixture
def stored(spark, tmp_path):
    return ParquetTableFactory(spark, tmp_path)


@pytest.fixture
def generator():
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
