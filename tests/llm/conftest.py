import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, read_table_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus(source):
    return read_table_rows(source, "documents", "doc_id", "text")
