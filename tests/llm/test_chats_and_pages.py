"""Tool calls, page texts and the pipeline on made-up chats, pages and documents."""

from __future__ import annotations

import json
import tempfile

import corpus_pipeline
from skyfold.llm.main_text import main_text
from skyfold.llm.tool_calls import formatted_chats

MESSAGES = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, needs array<string>, called string"
TOOLS = "tool string, parameters array<struct<name string, type string, required boolean>>"


def test_calls_are_linked_ordered_and_checked(spark):
    def call(turn, name, arguments, needs=(), tool="add"):
        return (1, turn, "assistant", None, name, tool, arguments, list(needs), None)

    rows = [
        (1, 0, "user", 'say "hi"', None, None, None, None, None),
        call(1, "late", '{"b": 2, "a": 1}', ["early"]), call(2, "early", '{"a": 1.5}'), (1, 3, "tool", "3", "early", None, None, None, None),
        call(4, "twin", '{"a": 1, "c": null}'), call(4, "twin", '{"a": "1"}'), call(5, "x", "no json", ["y"]), call(5, "y", '{"a": 1}', ["x"], "none"),
        (1, 6, "tool", "lost", "nobody", None, None, None, None), (None, None, None, None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, MESSAGES)
    tools = spark.createDataFrame([("add", [("a", "integer", True), ("b", "number", False)])], TOOLS)
    out = formatted_chats(messages, tools).collect()
    assert len(out) == len(rows)
    by_id = {r["call_id"]: r for r in out if r["role"] == "assistant" and r["call_id"] != "twin"}
    late, early = by_id["late"], by_id["early"]
    assert late["json"] == '{"arguments":{"a":1,"b":2},"id":"late","role":"assistant","tool":"add"}'
    assert (late["linked"], early["linked"], late["faults"], early["faults"]) == (False, True, [], ["not integer a"])
    assert (late["at_turn"], late["at_level"]) > (3, 1) > (early["at_turn"], early["at_level"])
    assert by_id["x"]["faults"] == ["no JSON object", "waits for itself"] and by_id["y"]["faults"] == ["unknown tool", "waits for itself"]
    twins = [r["faults"] for r in out if r["call_id"] == "twin"]
    assert sorted(twins) == [["not integer a", "repeated id"], ["unknown c", "repeated id"]]
    assert [r["linked"] for r in out if r["call_id"] == "nobody"] == [False]
    assert json.loads(next(r["json"] for r in out if r["role"] == "user")) == {"role": "user", "text": 'say "hi"'}
    assert formatted_chats(messages.limit(0), tools.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<article><h1>Bread &amp; butter</h1><p>The first   paragraph has many words about bread,
 and it goes on for a while so that it reads like text.</p><script>var x = "<p>no</p>";</script>
<p>The second paragraph costs &euro;5 and is also long enough to be read as part of an article.</p></article>
<aside class="sidebar"><a href="/x">Related story</a></aside><footer><p>Copyright, all rights reserved</p></footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "a"), (2, None, "b"), (3, "", "c"), (4, "<<<>&#xFFFFFFFF;", "d"), (5, "<div>" * 3000, "e")], "page_id long, html string, text string")
    found = {r["page_id"]: r["t"] for r in pages.select("page_id", main_text(pages).alias("t")).collect()}
    assert found[1] == (
        "Bread & butter\nThe first paragraph has many words about bread, and it goes on for a while so that it reads like text.\n"
        "The second paragraph costs €5 and is also long enough to be read as part of an article."
    )
    assert found[2] == found[3] == found[5] == "" and found[4] is not None


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir=spark.conf.get("spark.checkpoint.dir"))
    text = "A plain sentence number {0} tells of river {0} and of the long road {1} that leads to village {2} beyond the hills."
    rows = [(k, text.format(k, 7 * k, 11 * k), "en", "web") for k in range(60)]
    rows += [(100, rows[3][1], "en", "web"), (101, None, "en", "web"), (102, "12 34", "en", None), (103, "short", None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == set(range(60))
