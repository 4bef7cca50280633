from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from penstock.llm.queries import load_standard_vocabulary
from penstock.llm.tokens import Vocabulary
from penstock.schemas import LONG, TEXT, schema_of
from penstock.session import create_small_df
from tests.llm.corpora import Doc

DOCUMENTS = schema_of(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[[Sequence[Doc]], DataFrame]:
    return lambda docs: create_small_df(spark, docs, DOCUMENTS)


@pytest.fixture(scope="session")
def sample_docs(sample_folder: str) -> list[Doc]:
    table = pq.read_table(f"{sample_folder}/documents.parquet", columns=DOCUMENTS.names)
    return [Doc(**row) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)
