"""Fixtures for a Spark session tuned for tiny corpora and for the smallest generated corpus."""

import pytest

from queuelens.llm.tables import read_table


@pytest.fixture(scope="package")
def session(spark):
    llm_session = spark.newSession()
    llm_session.conf.set("spark.sql.shuffle.partitions", "2")
    # Use small Arrow batches so that groups span batch boundaries, as they do in large inputs.
    llm_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return llm_session


@pytest.fixture(scope="package")
def generated_texts(session, small_tables):
    return dict(
        read_table(session, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
