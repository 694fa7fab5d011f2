"""Fixture for a corpus directory of edge-case documents."""

import pytest

from tests.llm.support import documents, edge_case_documents


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    docs = documents(spark, edge_case_documents()).selectExpr(
        "*", "CASE WHEN doc_id > 3 THEN 'web' END AS source"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
