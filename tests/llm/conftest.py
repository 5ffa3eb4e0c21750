import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request) -> None:
    """Run a test with both the broadcast (small lookup) and shuffle (large lookup) plans."""
    if request.param == "shuffled":
        request.getfixturevalue("large_scale_plans")
