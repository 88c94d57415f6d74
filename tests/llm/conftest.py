import pytest
from pyspark.sql import DataFrame

from seatcast.llm import recipe
from seatcast.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return recipe.load_tokenizer(spark)
