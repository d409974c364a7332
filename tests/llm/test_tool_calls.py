"""Linked tool calls.  Calls, results and schemas are made up for the test."""

import json

from searchscope.llm.tool_calls import canonical, link_tool_calls

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "number"}, "b": {"type": "array",
                                                                "items": {"type": "integer"}}}}}


def test_links_levels_and_faults(spark):
    calls = [(1, 0, "c0", "add", '{"b": [1, 2], "a": 1.0}', None),
             (1, 2, "c1", "add", '{"a": 2}', "c0"), (1, 4, "c2", "add", '{"a": "x"}', "c1"),
             (1, 5, "c3", "add", '{"a": 1, "b": [1, "y"]}', "c2"), (1, 6, "c4", "add", "{", "gone"),
             (2, 0, "r1", "add", '{"a": 1}', "r2"), (2, 1, "r2", "add", '{"a": 1}', "r1"),
             (2, 2, "r3", "add", '{"a": 1}', "r2"), (3, 0, "u", "sub", "{}", None),
             (3, 1, "w", "add", '{"a": 1e999}', None), (3, 2, None, "add", '{"a": 1}', None),
             (3, 3, "n", "add", '{"a": 1}', None), (4, 0, "c0", "add", '{"a": 9}', None)]
    calls += [(9, i, f"k{i}", "add", '{"a": 1}', f"k{i - 1}" if i else None) for i in range(70)]
    results = [(1, 1, "c0", "3"), (1, 3, "c0", "again"), (1, 3, "c1", None), (1, 9, "lost", "?"),
               (3, 9, None, "no id"), (2, 3, "r1", "é")]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, "
                                     "arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        SCHEMAS).collect()
    rows = {r.call_id: r for r in found
            if r.call_id and r.conv_id != 4 and r.status != "repeated_id"}
    assert {k: r.status for k, r in rows.items() if k[0] != "k"} == {
        "c0": "ok", "c1": "ok", "c2": "bad_arguments", "c3": "bad_arguments", "c4": "bad_json",
        "r1": "circular", "r2": "circular", "r3": "circular", "u": "unknown_tool",
        "w": "bad_json", "n": "no_result", "lost": "no_call"}
    assert rows["c0"].message == '{"arguments":{"a":1,"b":[1,2]},"id":"c0","result":"3","tool":"add"}'
    assert json.loads(rows["c3"].message)["problem"] == "arguments.b[1]: not of type integer"
    assert [rows[f"k{i}"].level for i in range(70)] == list(range(70))
    assert [rows[c].level for c in ("c0", "c1", "c2", "c3", "c4", "r1")] == [0, 1, 2, 3, 0, None]
    assert sorted(r.status for r in found if r.call_id is None) == ["no_call", "no_result"]
    assert [(r.status, r.message) for r in found if r.conv_id == 4] == [
        ("no_result", '{"arguments":{"a":9},"id":"c0","tool":"add"}')]
    assert [r.message for r in found if r.status == "repeated_id"] == ['{"id":"c0","result":"again"}']
    assert len(found) == len(calls) + len(["c0 again", "lost", "no id"])


def test_conversations_share_ids_and_repeats_stay(spark):
    calls = [(conv, turn, "call_1", "add", f'{{"a": {a}}}', None)
             for conv, turn, a in ((1, 0, 1), (2, 0, 2), (None, 0, 3), (2, 4, 4), (2, 4, 4))]
    calls += [(2, 6, "call_2", "add", '{"a": 5}', "call_1"),
              (3, 0, "call_2", "add", '{"a": 6}', "call_1")]
    results = [(2, 1, "call_1", "two"), (None, 1, "call_1", "three"), (2, 5, "call_1", "four"),
               (3, 1, "call_1", "five")]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, "
                                     "arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        SCHEMAS).collect()
    rows = [(r.conv_id, r.turn, r.call_id, r.level, r.status, json.loads(r.message).get("result"))
            for r in found]
    assert sorted(rows, key=str) == sorted([
        (1, 0, "call_1", 0, "no_result", None), (2, 0, "call_1", 0, "ok", "two"),
        (None, 0, "call_1", 0, "ok", "three"), (2, 4, "call_1", None, "repeated_id", None),
        (2, 4, "call_1", None, "repeated_id", None),
        (2, 5, "call_1", None, "repeated_id", "four"), (2, 6, "call_2", 1, "no_result", None),
        (3, 0, "call_2", 0, "no_result", None), (3, 1, "call_1", None, "no_call", "five")], key=str)


def test_canonical_json():
    assert canonical({"b": 1.0, "a": [{"z": None, "é": 0.5}]}) == '{"a":[{"z":null,"é":0.5}],"b":1}'
