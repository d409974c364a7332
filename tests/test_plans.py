"""Plan shape: pushed filters, one log scan, JVM-only expressions."""

from __future__ import annotations

from searchscope.operators.profile import user_profiles
from searchscope.plans import cursor, profile


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf001):
    plan = _plan(cursor.rows_since_strict(spark, sf001))
    assert "PushedFilters: [IsNotNull(createdat), GreaterThan(createdat," in plan


def test_profile_scans_the_log_once_without_python(spark, sf001):
    executed = _plan(user_profiles(*profile._inputs(spark, sf001)))
    assert executed.count("search_log.parquet") == 1
    assert "Python" not in executed and "ArrowEval" not in executed


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(profile.active_days(spark, sf001))
    assert "ReadSchema: struct<userid:string,createdat:timestamp_ntz>" in plan


def _queries():
    import importlib
    import inspect
    for name in ("profile", "activity", "cursor", "history", "accounts", "catalog", "sketches"):
        module = importlib.import_module(f"searchscope.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not attr.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]):
                yield attr, fn


def test_no_query_plans_a_cross_or_nested_loop_join(spark, sf0001):
    for name, fn in _queries():
        plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan, name
        assert "NestedLoopJoin" not in plan, name
