"""The command line lists and runs queries."""

from __future__ import annotations

from searchscope.__main__ import main, registry
from searchscope.session import work_dir


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert len(registry()) >= 70
    assert "user_profiles " in out and "co_searched_keywords " in out


def test_run_writes_the_result(spark, sf0001):
    out = work_dir(spark, "t-cli")
    assert main(["run", "active_days", "--root", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == \
        registry()["active_days"](spark, sf0001).count()
