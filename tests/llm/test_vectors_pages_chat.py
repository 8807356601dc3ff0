"""Operators on embeddings, web pages and conversations over small rows that include odd ones."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import chat, embedding_dedup, main_text, nearest

VECTORS = "vec_id long, embedding array<double>, v string, id string"


def vectors(n=600, width=24):
    random = np.random.default_rng(1)
    x = random.standard_normal((n, width))
    x[300:420] = x[300] + 0.05 * random.standard_normal((120, width))
    x[500:505] = x[10]
    x[510] *= 40
    return x


def table(spark, x):
    odd = [(1000, None), (1001, [0.0] * x.shape[1]), (1002, [float("nan")] + [1.0] * (x.shape[1] - 1)), (1003, [None] * x.shape[1]), (None, x[0].tolist()), (1004, [])]
    return spark.createDataFrame([(i, v.tolist(), "a", None) for i, v in enumerate(x)] + [(*o, None, None) for o in odd], VECTORS).repartition(4)


def test_linked_vectors(spark):
    x = vectors()
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(table(spark, x)).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    label = np.arange(len(x))
    while (new := np.where(linked, label[None, :], len(x)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(1000, 1005))
    assert embedding_dedup.link_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("n", [1_000_000, 2_400_000, 10_000_000])
def test_links_of_large_tables_meet(n):
    blocks, words, threshold, codes = embedding_dedup.plan_filters(n, 64, 0.95)
    pairs = embedding_dedup.pairs_at(0.95, 1500, 64, seed=5)
    a, b = (set(zip(*(x.tolist() for x in embedding_dedup.passed_filters(p, blocks, words, threshold, codes)))) for p in pairs)
    assert len({row for row, _ in a & b}) >= 0.999 * 1500
    assert 0.8 < len(a) / (1500 * codes * embedding_dedup.FILTERS_PER_CODE) < 1.2


@pytest.mark.parametrize("width, least", [(1, 0.95), (2, 0.95), (24, 0.3)])
def test_links_of_narrow_vectors_and_low_cosines(spark, width, least):
    x = np.random.default_rng(2).standard_normal((300, width))
    got = {r.vec_id: r.n_links for r in embedding_dedup.link_vectors(table(spark, x), least=least).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    wanted = (units @ units.T >= least).sum(axis=1) - 1
    assert abs(sum(got[i] for i in range(300)) - wanted.sum()) <= 0.001 * wanted.sum()


def test_nearest_vectors(spark):
    x = vectors()
    got = nearest.nearest_vectors(table(spark, x), F.col("vec_id") % 20 == 0, k=20).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    wanted = {(q, int(i)) for q in range(0, len(x), 20) for i in np.argsort(-scores[q], kind="stable")[:20]}
    assert len(got) == 20 * 30 and len(found & wanted) >= 0.9 * len(wanted)
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in got)
    few = spark.createDataFrame([(0, [1.0, 0.0], "", ""), (1, [0.5, 0.5], "", ""), (2, [0.5, -0.5], "", "")], VECTORS)
    assert [(r.rank, r.vec_id) for r in nearest.nearest_vectors(few, F.col("vec_id") == 0).collect()] == [(1, 1), (2, 2)]
    assert nearest.nearest_vectors(few.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("n, width, block", [(300, 64, 16_384), (4_000, 64, 16_384), (4_000, 8, 500)])
def test_recall_does_not_depend_on_the_size(spark, monkeypatch, n, width, block):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", block)
    x = np.random.default_rng(4).standard_normal((n, width))
    got = nearest.nearest_vectors(table(spark, x), F.col("vec_id") % 50 == 0, k=20).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    wanted = {(q, int(i)) for q in range(0, n, 50) for i in np.argsort(-scores[q], kind="stable")[:20]}
    assert len({(r.query_id, r.vec_id) for r in got} & wanted) >= 0.95 * len(wanted)


def page(i):
    body = "".join(f"<p>Sentence {i} {k} of the story says that {'many words ' * (3 + k)}follow &amp; end.</p>" for k in range(4))
    return f'<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad">Buy this now.</div><article><h1>Story {i}</h1>{body}</article><footer>&copy; site {i}</footer></body></html>'


def test_main_text(spark):
    rows = [(i, page(i), "x") for i in range(80)]
    other = '<body><div id="menu"><a href="/">Home</a></div><div class="content"><h2>Other</h2><p>This site has its own layout, and a paragraph that is long enough to read.</p><p>It goes   on\nhere.</p></div><div class="comments"><p>I am a reader and I do not agree with what is said.</p></div></body>'
    odd = [(100, None, "x"), (101, "", "x"), (102, other, "x"), (103, "<<<>&bad; <p", "x")]
    pages = spark.createDataFrame(rows + odd, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.main_text(pages, main_text.fit_main_text(pages)).collect()}
    for i in range(80):
        assert got[i] == "\n\n".join([f"Story {i}"] + [f"Sentence {i} {k} of the story says that {'many words ' * (3 + k)}follow & end." for k in range(4)])
    assert got[100] == got[101] == "" and isinstance(got[103], str)
    assert got[102] == "Other\n\nThis site has its own layout, and a paragraph that is long enough to read.\n\nIt goes on here."
    assert main_text.main_text(pages.limit(0), main_text.fit_main_text(pages.limit(0))).count() == 0


MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul>'
LAYOUTS = {
    "article": '<nav>{menu}</nav><article><h1>{0}</h1>{1}</article><footer>Site 2024</footer>',
    "classes": '<div class="navbar">{menu}</div><div class="entry-content"><h2>{0}</h2>{1}</div><div class="footer">Site 2024</div>',
    "main with sidebar": '<header>{menu}</header><main><h1>{0}</h1>{1}</main><aside class="sidebar"><h3>Related</h3>{menu}</aside>',
    "nested": '<div id="wrapper"><div id="menu">{menu}</div><div><div class="post"><section><h1>{0}</h1>{1}</section></div></div></div><footer><p>Site 2024</p></footer>',
    "comments": '<nav>{menu}</nav><section class="story"><h1>{0}</h1>{1}</section><section class="comments"><p>I do not agree with any of this.</p></section>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_code_tables_and_lists_are_main_text(spark, layout):
    first, last = "The function below adds two numbers, and the table after it lists what it returns.", "That is all that there is to say about it, and readers can try it on their own."
    body = f"<p>{first}</p><pre><code>x = 1\n  y = f(x)</code></pre><table><tr><th>In</th><th>Out</th></tr><tr><td>one</td><td>2</td></tr></table><ul><li>It is short.</li><li>It is fast.</li></ul><blockquote><p>Simple things last longer.</p></blockquote><p>{last}</p>"
    rows = [(i, page(i)) for i in range(80)] + [(100, f"<html><body>{LAYOUTS[layout].format('Adding numbers', body, menu=MENU)}</body></html>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = main_text.main_text(pages.filter("page_id = 100"), main_text.fit_main_text(pages)).first().text
    assert got.split("\n\n") == ["Adding numbers", first, "x = 1 y = f(x)", "In", "Out", "one", "2", "It is short.", "It is fast.", "Simple things last longer.", last]


@pytest.mark.parametrize("tag, kept", [
    ('<svg viewBox="0 0 1 1"/>', True), ("<svg/>", True), ("<object data='x>y'>", True), ("<select>", True), ("<SVG><title>t</title></SVG>", True),
    ("<script>", False), ("<style>", False), ("<!-- ", False),
])
def test_what_hides_the_rest_of_a_page(tag, kept):
    runs = [n.text for n in main_text.parse(f"<p>before</p>{tag}<p>after</p>") if n.tag == "#text"]
    assert runs == ["before", "after"][: 1 + kept]
    closed = [n.text for n in main_text.parse("<p>a<svg><text>b</text></svg>c</p><svg/><object><p>d</p></object><p>e</p>") if n.tag == "#text"]
    assert closed == ["ac", "e"]


def test_share_of_very_many_pages_is_not_zero():
    for pages in (300, 10**6, 10**9, 10**12):
        assert (main_text.hash_bound(300 / pages) + 2**63) / 2**64 * pages == pytest.approx(300)


def test_chat_with_tool_calls(spark):
    # Made-up calls: b needs a; x and y need each other; d has broken arguments.
    schemas = spark.createDataFrame([("add", "a", "number", True), ("add", "b", "number", True), ("find", "text", "string", True)], "tool string, parameter string, type string, required boolean")
    calls = [(1, 1, "a", "find", '{"text": "q",  "more": {"z": 1, "c": [1, 2]}}'), (1, 1, "b", "add", '{"b": "$a", "a": 1.5}'), (1, 3, "d", "find", "{broken"), (2, 0, "x", "add", '{"a": 1, "b": "$y"}'), (2, 0, "y", "add", '{"b": "$x"}'), (1, 1, "a", "find", '{"text": "q",  "more": {"z": 1, "c": [1, 2]}}'), (None, 1, "n", None, None), (3, 1, "o", None, None)]
    results = [(1, 2, "a", 'says "yes"'), (1, 2, "b", None), (1, 2, "lost", "x")]
    messages = spark.createDataFrame([(1, 0, "user", "hi\nthere"), (4, 0, None, None), (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    called = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    answered = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    got = chat.format_chat(messages, called, answered, schemas).collect()
    parsed = [(r, json.loads(r.message)) for r in got]
    by_call = {m["tool_calls"][0]["id"]: (r, m["tool_calls"][0]["function"]["arguments"]) for r, m in parsed if "tool_calls" in m}
    assert by_call["a"][0].level == 0 and by_call["b"][0].level == 1 and by_call["b"][0].problems == []
    assert '{"more":{"c":[1,2],"z":1},"text":"q"}' in by_call["a"][0].message and by_call["a"][0].problems == ["unknown argument: more"]
    assert by_call["d"][1] == {"raw": "{broken"} and "arguments are no JSON object" in by_call["d"][0].problems
    assert "circular reference" in by_call["x"][0].problems and "missing argument: a" in by_call["y"][0].problems
    assert {m["tool_call_id"]: r.problems for r, m in parsed if r.role == "tool"}["lost"] == ["result without call"]
    assert sum(1 for r in got if r.part == 0) == 2 and len(by_call) == 6
    assert chat.format_chat(messages.limit(0), called.limit(0), answered.limit(0), schemas).count() == 0


def test_levels_of_long_chains_and_circles_take_few_rounds(spark, monkeypatch):
    # Made-up calls: a chain, a call that skips ahead in it, circles of three and of calls with two needs each.
    needs = {f"c{i}": [f"c{i - 1}"] for i in range(1, 200)} | {"c0": ["gone"], "skip": ["c5", "c150", "c7"], "last": ["skip", "c199"]}
    needs |= {"x": ["y"], "y": ["z"], "z": ["x"], "behind": ["x", "c3"], "p": ["q", "r"], "q": ["p", "r"], "r": ["p", "q"], "self": ["self"]}
    calls = spark.createDataFrame([(1, c, json.dumps({str(i): f"${n}" for i, n in enumerate(ns)})) for c, ns in needs.items()], "conv_id long, call_id string, arguments string")
    rounds, cut = [], chat.cut_lineage
    monkeypatch.setattr(chat, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    found = {r.call_id: r.level for r in chat.call_levels(calls).collect()}
    circular = dict.fromkeys(["x", "y", "z", "behind", "p", "q", "r", "self"])
    assert found == {f"c{i}": i for i in range(200)} | {"skip": 151, "last": 200} | circular
    assert len(rounds) <= 15


def test_levels_equal_longest_paths(spark):
    # Made-up calls that each need up to three of the former ones.
    draw = np.random.default_rng(5)
    needs = {(conv, i): set(draw.integers(0, i, draw.integers(0, 4)).tolist()) if i else set() for conv in range(6) for i in range(40)}
    level = {}
    for conv, i in needs:
        level[conv, str(i)] = max((level[conv, str(n)] + 1 for n in needs[conv, i]), default=0)
    rows = [(conv, str(i), json.dumps([f"${n}" for n in ns])) for (conv, i), ns in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, arguments string")
    assert {(r.conv_id, r.call_id): r.level for r in chat.call_levels(calls).collect()} == level


def test_no_table_of_vectors_is_broadcast(spark):
    x = np.random.default_rng(8).standard_normal((50, 8))
    plan = embedding_dedup.link_vectors(table(spark, x))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
