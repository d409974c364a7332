import pytest

from searchscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "llm-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns that operators also use
    as names of their own."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, lang, source, "x", "y") for i, text, lang, source in
             ((*r, None, None)[:4] for r in rows)],
            "doc_id long, text string, lang string, source string, `row` string, size string")
    return make
