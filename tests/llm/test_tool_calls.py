"""Tool-call linking on made-up calls."""

import json

import pytest

from tarmac.llm.tool_calls import link_tool_calls, problem_with

CALLS = "conv_id long, turn long, call_id string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string, name string"
SCHEMAS = {"add": {"a": "integer", "b": "number?"}, "say": {"text": "string"}}


@pytest.fixture(scope="module")
def linked(spark):
    calls = [(1, 5, "x", "say", '{"text": {"$result": "y"}}'), (1, 6, "y", "add", '{"b": 2.5, "a": 1}'),
             (1, 7, "z", "say", '{"text": {"$result": "x"}}'), (1, 9, "y", "say", "{}"), (2, 1, "x", "none", None),
             (2, 2, "p", "say", '{"text": {"$result": "q"}}'), (2, 3, "q", "say", '{"text": {"$result": "p"}}'),
             (2, 4, "bad", "say", "{text"), (2, 5, "gone", "say", '{"text": {"$result": "nowhere"}}'),
             (2, 6, None, "say", "{}")]
    results = [(1, 8, "y", "3.5", ""), (1, 10, "y", "later", ""), (1, 9, "x", None, ""), (2, 7, "lost", "é", ""),
               (None, 1, "x", "", "")]
    return link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()


def test_order_and_status(linked):
    assert [(r.conv_id, r.call_id, r.depth, r.status) for r in linked] == [
        (1, "y", 0, "linked"), (1, "x", 1, "linked"), (1, "z", 2, "unanswered"),
        (2, "x", 0, "unanswered"), (2, "bad", 0, "unanswered"), (2, "gone", 0, "unanswered"),
        (2, "p", None, "cyclic"), (2, "q", None, "cyclic"), (2, "lost", None, "orphan")]


def test_messages_and_problems(linked):
    by = {(r.conv_id, r.call_id): r for r in linked}
    assert by[1, "y"].message == '{"arguments":{"a":1,"b":2.5},"id":"y","name":"add","result":"3.5"}'
    assert by[2, "lost"].message == '{"id":"lost","result":"é"}'
    assert {k: r.problem for k, r in by.items() if r.problem} == {
        (2, "x"): "unknown tool", (2, "bad"): "arguments are no JSON"}
    assert all(json.loads(r.message)["id"] == r.call_id for r in linked)


@pytest.mark.parametrize(("arguments", "problem"), [
    ({"a": 1}, None), ({}, "a is missing"), ({"a": True}, "a is no integer"), ({"a": 1, "b": "x"}, "b is no number"),
    ({"a": 1, "c": 2}, "c is unknown"), ([], "arguments are no object")])
def test_schema_check(arguments, problem):
    assert problem_with(arguments, SCHEMAS["add"]) == problem


@pytest.mark.parametrize(("value", "problem"), [
    ({"to": ["a"], "when": {"hour": 3}}, None), ({"to": ["a", 1], "when": {"hour": 3}}, "to[1] is no string"),
    ({"to": [], "when": {"hour": "3"}}, "when.hour is no integer"), ({"to": [], "when": {}}, "when.hour is missing"),
    ({"to": [], "when": {"$result": "x"}, "tone": "low"}, None), ({"to": [], "when": 1}, "when is no object"),
    ({"to": [], "when": {"hour": 3}, "tone": "odd"}, "tone is none of the allowed values")])
def test_nested_schema(value, problem):
    assert problem_with(value, {"to": ["string"], "when": {"hour": "integer"}, "tone?": ("low", "high")}) == problem


def test_values_that_json_cannot_hold(spark):
    """Made-up calls with half an emoji, as left by cutting a text, and numbers that are none."""
    texts = ['{"text": "x\\ud83d"}', '{"text": NaN}', '{"text": 1e999}', "[" * 100_000]
    calls = spark.createDataFrame([(1, i, str(i), "say", t) for i, t in enumerate(texts)], CALLS)
    rows = link_tool_calls(calls, spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert json.loads(rows[0].message)["arguments"] == {"text": "x\ufffd"} and rows[0].problem is None
    assert [r.problem for r in rows[1:]] == ["arguments are no JSON"] * 3
    assert [json.loads(r.message)["arguments"] for r in rows[1:]] == texts[1:]


def test_empty_tables(spark):
    none = spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS)
    assert link_tool_calls(*none, SCHEMAS).count() == 0
