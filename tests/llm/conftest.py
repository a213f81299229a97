from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from riskloom.llm.vocabulary import TokenizerFile
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file(spark: SparkSession) -> TokenizerFile:
    return TokenizerFile.read(spark)


@pytest.fixture(scope="session")
def library(tokenizer_file: TokenizerFile) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_file.content.value)
