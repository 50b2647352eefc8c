import pytest

from tests.llm.samples import documents


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
