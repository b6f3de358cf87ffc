import pytest
from pyspark.sql.functions import col, length, when

from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with empty and very long texts, duplicates, nulls in every column and extra columns."""
    columns_with_nulls = {
        name: when(length("text") % divisor != 0, col(name))
        for divisor, name in enumerate(("lang", "source", "n_chars"), 2)
    }
    return with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS).withColumns(columns_with_nulls)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
