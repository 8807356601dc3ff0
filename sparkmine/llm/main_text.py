"""The main text of web pages, by boosted trees over the nodes of the page tree.

Every block element and every run of text is a node.  Boosted regression trees
judge from its text density, links, place, siblings and attribute words whether
it holds main text.  The nodes are then decided together: a node without main
text has none below it, and the labelling with the highest total likelihood
under that rule is taken, so an ancestor and its descendants never contradict
each other.

The trees learn from pages of the table whose article is marked.  Their parts
are laid out anew in many ways, with menus, notices, adverts, forms and reader
comments around them, so that the model does not depend on one site's layout.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import prepare_text_session

# Pages that the trees are fitted on at most, and layouts made of each.
SAMPLE_PAGES, LAYOUTS = 300, 3
TREES, DEPTH, BINS = 40, 4, 32

# A self-closing tag is empty; comments and elements of plain text that are never closed run on to the end of the page.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?:script|style|textarea|title|template|noscript|iframe|svg|object|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
# Elements that are left out with all they hold, if they are closed.
_LEFT_OUT = {t: re.compile(rf"</{t}\s*>", re.I) for t in "template noscript iframe svg object select".split()}
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ALONE = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_HOLDERS = frozenset("body html div section article main aside nav footer header ul ol dl table td th form blockquote figure".split())
_KINDS = {t: i for i, group in enumerate(("#text", "p", "h1 h2 h3 h4 h5 h6", "li dt dd", "ul ol dl", "div section", "article main", "nav menu", "aside", "footer", "header", "form button fieldset", "table tr td th tbody thead", "blockquote pre figure figcaption", "html body")) for t in group.split()}
# Attribute words that tend to mark main text, and those that mark everything else.
MAIN_WORDS = frozenset("article content main post entry story body text maintext articlebody page".split())
OTHER_WORDS = frozenset("ad ads advert advertisement banner breadcrumb comment comments cookie consent copyright discussion footer form header hidden login menu meta nav navbar navigation newsletter notice pagination popup promo promoted recommended related reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())


@dataclass
class _Node:
    tag: str
    parent: int
    depth: int
    main_word: int = 0
    other_word: int = 0
    text: str = ""
    linked: int = 0
    chars: int = 0
    children: list[int] = field(default_factory=list)
    truth: bool = False


def parse(page: str | None) -> list[_Node]:
    """The nodes of a page in page order, parents first; text runs have the tag ``#text``."""
    nodes, stack, inline = [_Node("html", -1, 0)], [0], []
    text: list[str] = []
    linked = 0

    def end_run() -> None:
        nonlocal linked
        run = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if run:
            top = stack[-1]
            nodes[top].children.append(len(nodes))
            nodes.append(_Node("#text", top, nodes[top].depth + 1, text=run, linked=min(linked, len(run)), chars=len(run)))
        linked = 0

    at, page, unclosed = 0, page or "", set()
    while m := _TOKEN.search(page, at):
        if m.start() > at:
            piece = page[at: m.start()]
            text.append(piece)
            if "a" in inline:
                linked += len(piece)
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in _LEFT_OUT:
            if not m[2] and tag not in unclosed:
                if end := _LEFT_OUT[tag].search(page, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
            continue
        if tag in _INLINE:
            if tag == "a":
                inline[:] = [] if m[2] else ["a"]
            continue
        if tag == "br":
            text.append(" ")
            continue
        end_run()
        inline.clear()
        if tag in _VOID:
            continue
        if m[2]:
            open_tags = [nodes[i].tag for i in stack]
            if tag in open_tags[1:]:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
            continue
        if tag in ("html", "head"):
            continue
        if tag in _ALONE:
            closed = _ALONE[tag].split()
            for k in range(len(stack) - 1, 0, -1):
                open_tag = nodes[stack[k]].tag
                if open_tag in closed:
                    del stack[k:]
                    break
                if open_tag in _HOLDERS:
                    break
        elif tag in _HOLDERS or tag in ("h1", "h2", "h3", "h4", "h5", "h6", "pre"):
            if nodes[stack[-1]].tag == "p":
                stack.pop()
        node = _Node(tag, stack[-1], nodes[stack[-1]].depth + 1)
        if m[4]:
            words = {w for a in _ATTRIBUTE.findall(m[4]) for w in _WORD.findall("".join(a).lower())}
            node.main_word, node.other_word = len(words & MAIN_WORDS), len(words & OTHER_WORDS)
            node.truth = "data-truth" in m[4]
        nodes[stack[-1]].children.append(len(nodes))
        stack.append(len(nodes))
        nodes.append(node)
    if at < len(page):
        text.append(page[at:])
    end_run()
    return nodes


def features(nodes: list[_Node]) -> np.ndarray:
    """What the trees see of each node."""
    blocks = [int(n.tag == "#text") for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        n = nodes[i]
        up = nodes[n.parent]
        up.chars += n.chars
        up.linked += n.linked
        blocks[n.parent] += blocks[i]
    total, out = max(1, nodes[0].chars), []
    seen = 0
    above = [(0, 0, 0)] * len(nodes)
    places = {c: k for n in nodes for k, c in enumerate(n.children)}
    for i, n in enumerate(nodes):
        kind = _KINDS.get(n.tag, 15)
        up = nodes[n.parent] if i else n
        main, other, marked = above[n.parent] if i else (0, 0, 0)
        marked = marked or (1 if kind == 6 else 2 if kind in (7, 8, 9, 10, 11) else 0)
        above[i] = (main + n.main_word, other + n.other_word, marked)
        place, many = places.get(i, 0), max(1, len(up.children))
        out.append((kind, _KINDS.get(up.tag, 15), n.depth, log1p(n.chars), n.linked / max(1, n.chars), n.chars / max(1, blocks[i]), n.chars / total, n.chars / max(1, up.chars), place / many, many, above[i][0], above[i][1], marked, seen / total, up.linked / max(1, up.chars), log1p(up.chars)))
        if n.tag == "#text":
            seen += n.chars
    return np.array(out, dtype=float)


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: the feature and limit of every inner node, and the leaves' values."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of main text."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            total += value[at - (2**DEPTH - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rate: float = 0.2) -> Trees:
    """Gradient boosting on the logistic loss with binned features."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    total, trees = np.full(len(x), base), ([], [], [])
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        at = np.zeros(len(x), dtype=np.int64)
        feature, limit = np.zeros(2**DEPTH - 1, dtype=np.int64), np.full(2**DEPTH - 1, np.inf)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-6)
            move = np.zeros((n, 2), dtype=np.int64) - 1
            for f in range(x.shape[1]):
                cell = (at - first) * BINS + binned[:, f]
                g = np.bincount(cell, slope, n * BINS).reshape(n, BINS).cumsum(axis=1)
                h = np.bincount(cell, weight, n * BINS).reshape(n, BINS).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[:, len(edges[f]):] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(n), top] > best
                best[better], move[better] = gain[np.arange(n), top][better], np.stack([np.full(n, f), top], axis=1)[better]
            for k, (f, b) in enumerate(move):
                if f >= 0:
                    feature[first + k], limit[first + k] = f, edges[f][b]
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > limit[at])
        leaf = at - (2**DEPTH - 1)
        value = rate * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, weight, 2**DEPTH) + 1)
        total += value[leaf]
        for store, part in zip(trees, (feature, limit, value)):
            store.append(part)
    return Trees(*map(np.array, trees), base)


def decide(nodes: list[_Node], odds: list[float]) -> list[str]:
    """The text runs kept by the likeliest labelling in which nothing is kept below a node without main text."""
    with_main = np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))
    keep, drop = with_main.tolist(), (with_main - odds).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    chosen = [True] * len(nodes)
    for i in range(1, len(nodes)):
        chosen[i] = chosen[nodes[i].parent] and keep[i] > drop[i]
    return [n.text for n, c in zip(nodes, chosen) if c and n.tag == "#text"]


def _layouts(pages: list[str]) -> list[str]:
    """Pages made of the parts of real ones, laid out in varied ways; the main part has the attribute data-truth."""
    random, parts = np.random.default_rng(3), []
    for page in pages:
        nodes = parse(page)
        inside = [False] * len(nodes)
        for i, n in enumerate(nodes[1:], 1):
            inside[i] = inside[n.parent] or n.tag in ("article", "main")
        runs = [(html.escape(n.text), nodes[n.parent].tag, inside[i]) for i, n in enumerate(nodes) if n.tag == "#text"]
        if any(r[2] for r in runs):
            parts.append(([(t, tag) for t, tag, inner in runs if inner], [t for t, _, inner in runs if not inner] or ["Menu"]))
    if not parts:
        return []
    pick = lambda *choices: choices[random.integers(len(choices))]

    def links(words: list[str]) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{w}</a></li>' for w in words) + "</ul>"

    def other(words: list[str]) -> list[str]:
        """Blocks that are no main text; some hold whole sentences of another page."""
        said = [t for t, _ in parts[random.integers(len(parts))][0]]
        some = lambda n: [said[random.integers(len(said))][:400] for _ in range(random.integers(1, n + 1))]
        line = words[random.integers(len(words))]
        comments = "".join(f'<{(t := pick("div", "li", "article"))} class="{pick("comment", "reply", "comment-body")}"><p>{c}</p></{t}>' for c in some(5))
        return [
            pick(f"<nav>{links(words)}</nav>", f'<div class="{pick("menu", "navbar", "nav-main")}">{links(words)}</div>', f"<header>{links(words)}</header>", links(words)),
            f'<div class="{pick("ad", "ads", "banner", "sponsored", "promo")}">{pick(line, *some(1))}</div>',
            f'<div {pick("class", "id")}="{pick("cookie-notice", "cookie-consent", "notice", "popup")}"><p>{pick(line, *some(1))}</p></div>',
            pick(f"<aside>{''.join(f'<p>{c}</p>' for c in some(3))}</aside>", f'<div class="{pick("sidebar", "widget", "related")}"><h3>{line}</h3>{links(words)}<p>{some(1)[0]}</p></div>'),
            f'<form class="{pick("search", "newsletter", "login", "x")}"><p>{line}</p><button>{line}</button></form>',
            f'<{(t := pick("section", "div"))} {pick("class", "id")}="{pick("comments", "discussion", "comment-list")}"><h3>{line}</h3>{comments}</{t}>',
            pick(f"<footer>{line}</footer>", f'<footer><p>{line}</p>{links(words)}</footer>', f'<div class="{pick("footer", "copyright")}"><p>{line}</p></div>'),
        ]

    def article(main: list[tuple[str, str]]) -> str:
        """The blocks of an article under their own tags, some of them set as code, tables, lists, quotes or figures."""
        out = []
        for text, tag in main:
            bits = text.split()
            some = lambda n: " ".join(bits[(at := random.integers(len(bits))): at + random.integers(1, n + 1)])
            block = f"<{tag}>{text}</{tag}>" if tag not in _HOLDERS else f"<p>{text}</p>"
            out.append(f"<ul>{block}</ul>" if tag == "li" else block)
            if random.random() < 0.35:
                rows = ["".join(f"<td>{some(4)}</td>" for _ in range(random.integers(1, 5))) for _ in range(random.integers(1, 6))]
                items = "".join(f"<li>{some(12)}</li>" for _ in range(random.integers(1, 6)))
                out.append(pick(
                    f"<pre>{some(40)}</pre>", f"<pre><code>{some(5)}</code></pre>", f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>",
                    f"<table><tbody><tr>{rows[0].replace('td>', 'th>')}</tr><tr>{'</tr><tr>'.join(rows)}</tr></tbody></table>",
                    f"<ul>{items}</ul>", f"<ol>{items}</ol>", f"<blockquote><p>{some(20)}</p></blockquote>", f"<blockquote>{some(20)}</blockquote>",
                    f"<figure><figcaption>{some(12)}</figcaption></figure>", f"<dl><dt>{some(3)}</dt><dd>{some(12)}</dd></dl>",
                ))
        return "".join(out)

    out = []
    for main, words in parts:
        for _ in range(LAYOUTS):
            around = [b for b in other(words) if random.random() < 0.6]
            cut = random.integers(len(around) + 1) if around else 0
            tag, name = pick("article", "main", "div", "section", "div"), pick("", "content", "post", "entry-content", "x1", "article-body", "story", "col")
            body = article(main)
            if random.random() < 0.3:  # blocks without main text inside the article
                inner = other(words)
                body = body.replace("</p>", "</p>" + inner[random.integers(1, 5)], 1)
            text = f'<{tag} data-truth class="{name}">{body}</{tag}>'
            page = "".join(around[:cut]) + text + "".join(around[cut:])
            out.append(f"<html><body>{pick(page, f'<div class=wrapper>{page}</div>', f'<div><div>{page}</div></div>')}</body></html>")
    return out


def _truth(nodes: list[_Node]) -> np.ndarray:
    """Which nodes hold main text, for pages with a marked main part."""
    inside, holds = [False] * len(nodes), np.zeros(len(nodes))
    for i, n in enumerate(nodes[1:], 1):
        inside[i] = n.truth or (inside[n.parent] and not n.other_word and n.tag not in ("form", "aside", "nav", "footer"))
        holds[i] = inside[i] and n.tag == "#text"
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] = max(holds[nodes[i].parent], holds[i])
    return holds


def hash_bound(share: float) -> int:
    """The 64-bit hash that this share of all hashes does not exceed."""
    return min(2**63 - 1, int(share * 2**64) - 2**63)


def fit_main_text(pages: DataFrame, page: str = "html") -> Trees:
    """Trees fitted on at most about ``SAMPLE_PAGES`` pages with an article or main element, chosen by a hash; repeated pages count once.

    If the table has no such page, the model keeps all text outside menus,
    footers and the like.
    """
    marked = pages.select(F.col(page).alias("page")).filter(F.col("page").rlike("(?i)<(article|main)[ >]"))
    marked = marked.withColumn("hash", F.xxhash64("page"))
    share = SAMPLE_PAGES / max(1, marked.select("hash").distinct().count())
    chosen = marked.filter(F.col("hash") <= F.lit(hash_bound(min(1.0, share)))).dropDuplicates(["hash"]).collect()
    trees = [parse(p) for p in _layouts(sorted(r["page"] for r in chosen))]
    if not trees:
        trees = [parse('<div data-truth><p>text</p></div><nav><a href="#">menu</a></nav>')]
    return fit_trees(np.vstack([features(t) for t in trees]), np.concatenate([_truth(t) for t in trees]))


def main_text(pages: DataFrame, trees: Trees, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``page`` as ``name``: blocks in page order, joined by an empty line.

    Character references are decoded and white space within a block becomes one
    space.  Code, cells of tables and items of lists are blocks like any other.
    NULL and empty pages, and pages without main text, give "".  Every row is
    kept, repeated ones too; a column already called ``name`` is replaced.
    """
    prepare_text_session(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        out, values = [], texts.tolist()
        for i in range(0, len(values), 64):
            parsed = [parse(v) for v in values[i: i + 64]]
            odds = trees.score(np.vstack([features(nodes) for nodes in parsed]))
            cuts = np.cumsum([len(nodes) for nodes in parsed])[:-1]
            out += ["\n\n".join(decide(nodes, o)) for nodes, o in zip(parsed, np.split(odds, cuts))]
        return pd.Series(out, dtype=object)

    return pages.withColumn(name, extract(page))
