import os

import pytest

from claimcast.llm.tokenizer import Tokenizer
from tests.llm import made_up


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def odd_documents(spark):
    return made_up.with_colliding_columns(
        made_up.make_documents_df(spark, made_up.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return made_up.make_documents_df(spark, [])
