"""Wall-clock results do not depend on the session's time zone."""

from __future__ import annotations

import pytest

from searchscope.plans import cursor, history, jobs, profile
from tests.compare import assert_matches_sql


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,query", [
    (profile, "user_profiles"), (profile, "search_time_features"),
    (cursor, "rows_since_strict"), (cursor, "newest_first"),
    (history, "validate_searches"), (jobs, "export_incremental"),
])
def test_same_rows_in_another_zone(pacific, odd, module, query):
    df = getattr(module, query)(pacific, odd)
    assert_matches_sql(df, odd, getattr(module, f"{query.upper()}_SQL"))
