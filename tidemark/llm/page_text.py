"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page is read as a small tree in which
neighbouring siblings of one kind are one node, and the trees of a host are aligned
by simple tree matching into one tree. For a sample of pages it keeps which blocks of
text stood at which node: a block that many different pages have at the same node is
template, the others are content. Pages that share most of their text count once, so that
an article under many addresses stays content. The trees of different tasks merge in the same way, so no
task sees all pages of a host. Elements that HTML or their class marks as no part of an
article (menus, comments, adverts) are left out too, unless they hold the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import limit_text_batches
from tidemark.sources.tables import read_table

#: Elements whose text is not shown as text.
HIDDEN = {"script", "style", "noscript", "template", "button", "select", "iframe", "svg", "head", "dialog", "object"}
#: Elements around an article, and words with which the class or id of such elements begins.
ASIDE = {"nav", "footer", "aside", "form", "menu"}
AROUND = re.compile(r"(?:^|\s)(?:(?:site|page|top|bottom|global|left|right|user|reader)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
                    r"|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|share"
                    r"|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])", re.I)
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "del", "label"}
#: An element that opens ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
                   r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Different pages of a host that are kept to find its template, those with the smallest hashes.
KEPT_PAGES = 64
#: Parts that the pages of a host are dealt into to meet its template.
HOST_PARTS = 32
#: A block is template if so many of these pages, and this share of them, have it at the same node.
TEMPLATE_PAGES, TEMPLATE_SHARE = 2, 1 / 3
#: Pages are copies of each other if they share more than this share of their text; a template never takes more of a page.
COPIED = 0.8
#: An element with more than this share of a page's text is no mere surrounding.
MOST = 0.5
HEADING = re.compile(r"h[1-6](?:\.|$)")


@dataclass
class Tree:
    """Nodes by number, each after its parent: label and parent; and the blocks of some pages.

    ``pages`` has, by the hash of a page's text, the blocks on it: (node, hash of the text, its length).
    """

    labels: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    pages: dict[int, list[tuple[int, int, int]]] = field(default_factory=dict)

    def children(self) -> list[list[int]]:
        found: list[list[int]] = [[] for _ in self.labels]
        for node, parent in enumerate(self.parents[1:], 1):
            found[parent].append(node)
        return found

    def add(self, label: str, parent: int) -> int:
        self.labels.append(label)
        self.parents.append(parent)
        return len(self.labels) - 1

    def different_pages(self) -> list[dict[tuple[int, int], int]]:
        """The blocks of each page, without pages that share most of their text with an earlier one."""
        found: list[dict[tuple[int, int], int]] = []
        for _, blocks in sorted(self.pages.items()):
            page = {(node, text): length for node, text, length in blocks}
            size = sum(page.values())
            if all(sum(n for block, n in page.items() if block in other) <= COPIED * max(size, sum(other.values())) for other in found):
                found.append(page)
        return found

    def template(self) -> Tree:
        """The tree with the blocks that different pages have in common, as those of a single page."""
        pages = self.different_pages()
        counts = Counter(block for page in pages for block in page)
        constant = [(node, text, 0) for (node, text), n in counts.items() if n >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(pages))]
        return Tree(self.labels, self.parents, {0: constant}).pruned()

    def pruned(self) -> Tree:
        """The tree without nodes that lead to no block."""
        used = {0}
        for node in {node for blocks in self.pages.values() for node, *_ in blocks}:
            while node not in used:
                used.add(node)
                node = self.parents[node]
        to = {node: i for i, node in enumerate(sorted(used))}
        return Tree([self.labels[n] for n in to], [to.get(self.parents[n], -1) for n in to],
                    {page: [(to[node], *rest) for node, *rest in blocks] for page, blocks in self.pages.items()})


def matched(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of nodes of ``b`` and ``a`` that keeps labels, parents and order."""
    kids_a, kids_b = a.children(), b.children()
    pairs = [(0, 0)]  # of equal nodes below equal nodes; each after the pair of their parents
    for x, y in pairs:
        pairs += [(p, q) for p in kids_a[x] for q in kids_b[y] if a.labels[p] == b.labels[q]]
    size: dict[tuple[int, int], int] = {}
    below: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for x, y in reversed(pairs):
        left, right = kids_a[x], kids_b[y]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, p in enumerate(left):
            for j, q in enumerate(right):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size.get((p, q), 0))
        size[x, y], chosen, i, j = 1 + best[-1][-1], [], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((left[i], right[j]))
        below[x, y] = chosen
    found, waiting = {0: 0}, [(0, 0)]
    while waiting:
        for p, q in below[waiting.pop()]:
            found[q] = p
            waiting.append((p, q))
    return found


def merge(into: Tree, tree: Tree) -> None:
    """Align ``tree`` with ``into``, and add its pages and the nodes that are new."""
    pages = {page: blocks for page, blocks in tree.pages.items() if page not in into.pages}
    kept = sorted([*into.pages, *pages])[:KEPT_PAGES]
    pages = {page: pages[page] for page in kept if page in pages}
    if not pages:
        return
    tree = Tree(tree.labels, tree.parents, pages).pruned()
    to = matched(into, tree)
    for node in range(len(tree.labels)):
        if node not in to:
            to[node] = into.add(tree.labels[node], to[tree.parents[node]])
    into.pages |= {page: [(to[node], *rest) for node, *rest in blocks] for page, blocks in tree.pages.items()}
    into.pages = {page: into.pages[page] for page in kept}


@dataclass
class Block:
    """A stretch of text between block elements: its node, whether an article holds it, and the surroundings it is in."""

    node: int
    inside: bool
    around: tuple[int, ...]
    text: str


def read_page(html: str) -> tuple[Tree, list[Block]]:
    """A page's tree, and the blocks of its text in order, without those in elements around the article."""
    tree = Tree()
    last: list[tuple[str, int]] = [("", 0)]  # for each node its last child, which the next one joins if it has the same label
    blocks: list[Block] = []
    parts: list[str] = []
    holds_article: list[bool] = []  # for each surrounding element
    stack: list[tuple[str, int, bool, bool, tuple[int, ...]]] = [("", 0, True, False, ())]  # element, node, shown, in the article, surroundings
    at = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append(Block(stack[-1][1], stack[-1][3], stack[-1][4], text))

    def say(text: str) -> None:
        if stack[-1][2] and text:
            parts.append(unescape(text) if "&" in text else text)

    for token in TOKEN.finditer(html):
        say(html[at:token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            say(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if any(element not in INLINE for element, *_ in stack[depth:]):
                    end_block()
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, set() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] not in INLINE and stack[i][0] not in ends:
                break
        _, node, shown, inside, around = stack[-1]
        name = " ".join(m.strip("\"'") for m in NAMED.findall(token[4])) if "=" in token[4] else ""
        if tag not in INLINE:
            label = f"{tag}.{re.sub(r'[0-9]+', '', name)}" if name else tag
            if last[node][0] != label:
                last[node] = label, tree.add(label, node)
                last.append(("", 0))
            node = last[node][1]
        inside = inside or tag in MAIN
        if tag in MAIN or tag == "h1":
            for i in around:
                holds_article[i] = True
        marked = name != "" and tag not in MAIN | {"body", "html"} and AROUND.search(name) is not None
        if tag in INLINE:
            shown = shown and not marked
        elif marked or tag in ASIDE or (tag == "header" and not inside):
            around = (*around, len(holds_article))
            holds_article.append(tag == "form")
        stack.append((tag, node, shown and tag not in HIDDEN, inside, around))
    say(html[at:])
    end_block()
    sizes = Counter()
    for block in blocks:
        sizes.update(dict.fromkeys(block.around, len(block.text)))
    total = sum(len(b.text) for b in blocks)
    left_out = {i for i, holds in enumerate(holds_article) if not (holds and sizes[i] > MOST * total)}
    return tree, [b for b in blocks if left_out.isdisjoint(b.around)]


def _hash(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def with_texts(tree: Tree, blocks: list[Block]) -> Tree:
    """The tree with its blocks as those of one page."""
    if blocks:
        tree.pages = {_hash("\n".join(b.text for b in blocks)): [(b.node, _hash(b.text), len(b.text)) for b in blocks]}
    return tree


def main_text(html: str, template: Tree | None) -> str:
    """The article of a page: its blocks' text, joined by line breaks.

    An article keeps its headings and what stands beside its varying text, and a template never takes nearly
    all of a page. An element marked as article
    counts only if it holds most of the text, as teasers of other articles are marked alike.
    """
    tree, blocks = read_page(html)
    if sum(len(b.text) for b in blocks if b.inside) > MOST * sum(len(b.text) for b in blocks):
        blocks = [b for b in blocks if b.inside]
    if template is not None and any(template.pages.values()):
        to = matched(template, tree)
        constant = {(node, text) for found in template.pages.values() for node, text, _ in found}
        varied = [b for b in blocks if (to.get(b.node), _hash(b.text)) not in constant]
        if sum(len(b.text) for b in varied) >= (1 - COPIED) * sum(len(b.text) for b in blocks):
            kept, nodes = {id(b) for b in varied}, {b.node for b in varied}
            blocks = [b for b in blocks if id(b) in kept or (
                b.inside and (b.node in nodes or HEADING.match(tree.labels[b.node])))]
    return "\n".join(b.text for b in blocks)


def host(url: Column) -> Column:
    """The host of an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _stored(tree: Tree) -> str:
    return json.dumps([tree.labels, tree.parents, [*tree.pages.items()]])


def _read(stored: str) -> Tree:
    labels, parents, pages = json.loads(stored)
    return Tree(labels, parents, {page: [tuple(b) for b in blocks] for page, blocks in pages})


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) induced from all rows of ``pages`` (host, html)."""
    def induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees: dict[str, Tree] = {}
        for batch in batches:
            for name, html in zip(batch["host"], batch["html"]):
                merge(trees.setdefault(name, Tree()), with_texts(*read_page(html or "")))
        yield pd.DataFrame({"host": list(trees), "template": [_stored(t) for t in trees.values()]}, dtype=object)

    def join(rows: pd.DataFrame, last: bool = False) -> pd.DataFrame:
        tree = Tree()
        for stored in rows["template"]:
            merge(tree, _read(stored))
        return pd.DataFrame({"host": rows["host"][:1], "template": [_stored(tree.template() if last else tree)]})

    schema = "host string, template string"
    parts = pages.select("host", "html").mapInPandas(induce, schema).withColumn("task", F.spark_partition_id() % 64)
    some = parts.groupBy("host", "task").applyInPandas(lambda rows: join(rows), schema)
    return some.groupBy("host").applyInPandas(lambda rows: join(rows, last=True), schema)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages``, which is read twice.

    A null page has an empty text, as has one without an article. Pages without an address share a template.
    """
    limit_text_batches(pages)
    placed = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Tree] = {}
        for batch in batches:
            texts = []
            for html, stored in zip(batch["html"], batch["template"]):
                if stored not in known:
                    known = {} if len(known) > 1000 else known
                    known[stored] = _read(stored)
                texts.append(main_text(html or "", known[stored]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    # A host may have a third of all pages, so its template is sent to several parts of them.
    parts = F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))
    templates = host_templates(placed).withColumn("part", F.explode(parts))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    joined = placed.join(templates, ["host", "part"]).select("page_id", "url", "html", "template")
    return joined.mapInPandas(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page: page_id, url, text, n_chars."""
    return extracted(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
