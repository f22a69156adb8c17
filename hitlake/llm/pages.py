"""Main text of web pages: boosted trees judge the nodes of a page, and a decoder makes their judgements agree."""

from __future__ import annotations

import html
import re
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.text import hash_share, read_table

SAMPLE_PAGES = 3000
TREES, DEPTH = 15, 4
HIDDEN = 0.5
BUCKETS = 24

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<([/!?]?)([a-z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^>"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that a new one of the same group ends.
SIBLINGS = {name: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for name in group}

# Words in tag names, classes, ids and roles by which authors mark what a part of a page is.
MAIN_WORDS = set("article main content post entry story body text".split())
OTHER_WORDS = set(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies copyright disclaimer"
    " discussion footer form gdpr header login masthead menu nav navbar navigation newsletter notice notification pager pagination popup promo"
    " related reply replies respond select share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


class Node(NamedTuple):
    """A block of a page. ``texts`` are (place in the page, text) of what stands in it but in no block inside it."""

    parent: int
    depth: int
    words: list[str]
    texts: list[tuple[int, str]]
    links: list[int]


def parse(page: str) -> list[Node]:
    """The blocks of a page in order, each after its parent. Broken markup is closed where the next tag implies it."""
    nodes = [Node(-1, 0, [], [], [])]
    stack, names, end, in_link = [0], [""], 0, False

    def text(until: int) -> None:
        if until > end:
            piece = page[end:until]
            nodes[stack[-1]].texts.append((end, piece))
            if in_link:
                nodes[stack[-1]].links.append(len(piece))

    for match in _MARKUP.finditer(page):
        text(match.start())
        end = match.end()
        name = (match[3] or "").lower()
        if name == "a":
            in_link = not match[2]
        if name == "br" or name in EMPTY and name not in INLINE:
            nodes[stack[-1]].texts.append((match.start(), " "))
        if not name or name in INLINE or name in EMPTY or match[2] in ("!", "?"):
            continue
        if match[2]:
            if name in names:
                while names.pop() != name:
                    stack.pop()
                stack.pop()
            continue
        if names[-1] == "p" or names[-1] in SIBLINGS.get(name, ()):
            names.pop()
            stack.pop()
        marks = " ".join(a or b or c for a, b, c in _NAMES.findall(match[4])) if match[4] else ""
        nodes.append(Node(stack[-1], len(stack), [name, *_TOKEN.findall(marks.lower())], [], []))
        stack.append(len(nodes) - 1)
        names.append(name)
    text(len(page))
    return nodes


def marked(nodes: list[Node]) -> list[int]:
    """What the author's words say of each node: 1 main text, -1 something else, 0 nothing. Children inherit it.

    Within the main text, only other things stay apart; a header there is the article's own.
    """
    marks = [0]
    for node in nodes[1:]:
        above, words = marks[node.parent], set(node.words[:1] if node.words[0] in ("body", "html") else node.words)
        other = words & OTHER_WORDS - ({"header"} if above > 0 else set())
        main = words & MAIN_WORDS and node.words[0] != "body"
        marks.append(-1 if above < 0 or other else 1 if above > 0 or main else 0)
    return marks


def hoisted(nodes: list[Node], kept: np.ndarray) -> list[Node]:
    """A page of the kept nodes only, as if nothing else were around them: each hangs from its nearest kept ancestor or the root."""
    at, page = {0: 0}, [nodes[0]._replace(texts=[], links=[])]
    for k, node in enumerate(nodes[1:], 1):
        above = at[node.parent]
        at[k] = len(page) if kept[k] else above
        if kept[k]:
            page.append(node._replace(parent=above, depth=page[above].depth + 1))
    return page


def features(nodes: list[Node], marks: list[int]) -> np.ndarray:
    """Numbers about each node: text and links in its subtree, depth, place among its siblings, and words of its tags.

    Depth counts from the page's outermost text, so wrappers around the whole page change nothing.
    """
    n = len(nodes)
    parent = np.array([node.parent for node in nodes])
    own = np.array([sum(len(t) for _, t in node.texts) for node in nodes], float)
    size, links, inside = own.copy(), np.array([sum(node.links) for node in nodes], float), np.ones(n)
    for k in range(n - 1, 0, -1):
        for column in (size, links, inside):
            column[parent[k]] += column[k]
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)[up]
    table = np.zeros((n, 9 + BUCKETS))
    table[:, 0] = np.log1p(own)
    table[:, 1] = np.log1p(size)
    table[:, 2] = np.log1p(size / inside)
    table[:, 3] = links / np.maximum(size, 1)
    depth = np.array([node.depth for node in nodes])
    table[:, 4] = depth - depth[own > 0].min(initial=depth.max())
    table[:, 5] = siblings
    table[:, 6] = size / np.maximum(size[up], 1)
    table[:, 7] = size[up] / np.maximum(size[0], 1)
    table[:, 8] = marks
    for k, node in enumerate(nodes):
        for word in node.words:
            table[k, 9 + sum(word.encode()) % BUCKETS] = 1
    return table


class Tree(NamedTuple):
    """A regression tree in arrays: inner nodes have the feature and threshold of their split, leaves lead to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, table: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(table), int), np.arange(len(table))
        for _ in range(DEPTH):
            at = np.where(table[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.value[at]


def _read_tree(root, weight: float) -> Tree:
    rows = []

    def visit(node) -> int:
        k = len(rows)
        rows.append([0, 0.0, k, k, weight * node.prediction()])
        if node.subtreeDepth():
            rows[k][:4] = node.split().featureIndex(), node.split().threshold(), visit(node.leftChild()), visit(node.rightChild())
        return k

    visit(root)
    return Tree(*(np.array(column) for column in zip(*rows)))


def learn(pages: DataFrame, most: int = SAMPLE_PAGES) -> list[Tree]:
    """Boosted trees that tell nodes of the main text from others, from about ``most`` pages at most.

    The examples are nodes that their author marked, by elements like ``article`` or ``nav`` or by telling class names. For
    half of them the marks and names are hidden, so the trees also learn what unmarked parts look like. Each page also
    serves as two simpler ones: its marked parts without wrappers, and its main text alone. No trees if the pages don't have
    marked nodes of both kinds.
    """
    share = most / max(1, pages.count())

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, labels = [], []
            for page_id, page in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
                whole = parse(page or "")
                known = np.array(marked(whole))
                chance = np.random.default_rng(abs(page_id or 0))
                for kept in (np.ones(len(whole), bool), known != 0, known > 0):
                    nodes, marks = hoisted(whole, kept) if not kept.all() else whole, np.append(known[:1], known[1:][kept[1:]])
                    table = features(nodes, marks.tolist())
                    table[chance.random(len(nodes)) < HIDDEN, 8:] = 0
                    used = (marks != 0) & (table[:, 1] > 0)
                    tables += list(table[used])
                    labels += (marks[used] > 0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(tables, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["table", "label"])

    sample = pages.where(hash_share("page_id") < share).select("page_id", "html").mapInArrow(examples, "table array<double>, label double")
    rows = sample.select(array_to_vector("table").alias("features"), "label").cache()
    try:
        if rows.agg(F.countDistinct("label")).first()[0] < 2:
            return []
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=0, stepSize=0.3).fit(rows.coalesce(4))
        return [_read_tree(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    finally:
        rows.unpersist()


def decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Whether each node belongs to the main text: the likeliest choice in which nothing inside a dropped node is kept.

    Each node's log-odds weigh as much as the text that it has of its own. Going up, every subtree compares dropping
    all of it with keeping its root and the best choice below.
    """
    weights = odds * [1 + sum(len(t) for _, t in node.texts) for node in nodes]
    keep, drop = np.maximum(weights, 0), np.maximum(-weights, 0)
    keep_all, drop_all = keep.copy(), drop.copy()
    for k in range(len(nodes) - 1, 0, -1):
        parent = nodes[k].parent
        keep_all[parent] += max(keep_all[k], drop_all[k])
        drop_all[parent] += drop_all[k]
    chosen = [True]
    for k, node in enumerate(nodes[1:], 1):
        chosen.append(chosen[node.parent] and keep_all[k] > drop_all[k])
    return [c and w > 0 for c, w in zip(chosen, weights)]


def main_text(nodes: list[Node], kept: list[bool]) -> str:
    """The kept blocks' text in page order, with character references decoded and single spaces."""
    pieces = sorted((place, k, text) for k, node in enumerate(nodes) if kept[k] for place, text in node.texts)
    blocks, last = [], None
    for _, k, text in pieces:
        if k != last:
            blocks.append([])
            last = k
        blocks[-1].append(text)
    return " ".join(" ".join(html.unescape("".join(block)).split()) for block in blocks if "".join(block).strip())


def extract(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page. Null html gives an empty text.

    Without trees, the words by which authors mark parts of a page decide, and elsewhere text that is mostly links goes.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(page or "") for page in batch.column("html").to_pylist()]
            marks = [marked(nodes) for nodes in parsed]
            table = np.concatenate([features(nodes, m) for nodes, m in zip(parsed, marks)]) if parsed else np.zeros((0, 9 + BUCKETS))
            odds = sum((2 * tree.predict(table) for tree in trees), np.zeros(len(table))) if trees else np.where(table[:, 8], table[:, 8], 0.5 - table[:, 3])
            texts, start = [], 0
            for nodes in parsed:
                texts.append(main_text(nodes, decode(nodes, odds[start : start + len(nodes)])))
                start += len(nodes)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages")
    return extract(pages, learn(pages))
