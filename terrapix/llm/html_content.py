"""Extracting the main text of web pages with a tree-structured graphical model.

Every block element of a page is a node that either belongs to the article or
not. A node's own evidence is its tag, the words in its class, id and role,
and the length, links and punctuation of its text. Potentials between parents
and children carry evidence along the tree: one pass of messages from the
leaves up and one back down give each node's exact marginal probability. The
weights are fitted to labelled pages by their likelihood under the same
messages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapix.operators.arrow import map_in_arrow

MAX_LABELLED_PAGES = 2_000  # read for training, drawn at random from larger tables
LABEL = "data-label"  # attribute of labelled pages: "main" or "other", for an element and all within it
TOLERANCE = 1e-4  # of the mean gradient, at which training ends
SAFETY_STEPS = 10_000
PAGES_AT_ONCE = 200

# Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_SPACES = frozenset("br td th option img input".split())  # only part words
_UNSEEN = frozenset("script style noscript template textarea title svg math iframe object select button audio video canvas".split())
_RAW = frozenset("script style noscript textarea title iframe".split())  # hold text up to their own end tag
_EMPTY = frozenset("hr".split())
_token = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|[^>])*+)>|<[!?/][^>]*>""", re.DOTALL)
_attribute = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""")
_block_start = re.compile(rf"<(?:{'|'.join(sorted(_BLOCKS))})\b", re.IGNORECASE)
_name_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element, or the text right inside it."""

    tag: str
    parent: int
    label: int = 0
    features: list[str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    stops: int = 0


def _after_unseen(source: str, at: int, tag: str) -> int:
    """Where the page goes on after the element ``tag`` that begins before ``at``.

    One that lacks its end tag ends at the next block.
    """
    found = re.compile(rf"<(/{'' if tag in _RAW else '?'}){tag}\b[^>]*>", re.IGNORECASE).search(source, at)
    if found and found[1]:
        return found.end()
    block = None if tag in _RAW else _block_start.search(source, at)
    return block.start() if block else len(source)


def parse_page(source: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts in page order with their node.

    Broken markup is taken as browsers do where it matters here: end tags
    that match nothing are ignored, open elements end with their parent, and
    a new paragraph or list item ends the one before it.
    """
    nodes, texts = [Node("page", -1)], []
    stack, run, in_link, at = [0], [], False, 0

    def end_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            node = nodes[stack[-1]]
            node.chars += len(text)
            node.stops += text.count(".") + text.count(",")
            texts.append((stack[-1], text))

    def add(text: str) -> None:
        if text:
            run.append(text)
            if in_link:
                nodes[stack[-1]].linked += len(text)

    while (found := _token.search(source, at)) is not None:
        add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in _UNSEEN:
            if not closing and not found[3].endswith("/"):
                at = _after_unseen(source, at, tag)
        elif tag == "a":
            in_link = not closing
        elif tag in _SPACES:
            run.append(" ")
        elif tag in _BLOCKS:
            end_run()
            in_link = False
            opened = [nodes[n].tag for n in stack]
            if closing:
                if tag in opened:
                    del stack[len(opened) - 1 - opened[::-1].index(tag) :]
                continue
            if opened[-1] == "p" or opened[-1] == tag == "li":
                stack.pop()
            node = Node(tag, stack[-1], nodes[stack[-1]].label, [f"tag {tag}"])
            for name, *values in _attribute.findall(found[3]):
                value = "".join(values)
                if name == LABEL:
                    node.label = int(value == "main")
                elif name in ("class", "id", "role"):
                    for word in _name_word.findall(value):
                        node.features += [f"name {word.lower()}", f"begins {word.lower()[:4]}"]
            nodes.append(node)
            if tag not in _EMPTY:
                stack.append(len(nodes) - 1)
    add(source[at:])
    end_run()
    for node in nodes:
        length = min(node.chars, 1000).bit_length()
        node.features += [f"length {length}", f"stops {min(node.stops, 3)}", f"links {4 * min(node.linked, node.chars) // (node.chars or 1)}"]
    return nodes, texts


class Forest:
    """The elements of many pages, for messages along all trees at once."""

    def __init__(self, pages: list[list[Node]], number: dict[str, int]) -> None:
        parents, depths, owners, used, first = [], [], [], [], 0
        for nodes in pages:
            for i, node in enumerate(nodes):
                parents.append(first + node.parent if i else -1)
                depths.append(depths[parents[-1]] + 1 if i else 0)
                known = [number[f] for f in node.features if f in number]
                owners += [first + i] * len(known)
                used += known
            first += len(nodes)
        self.n, self.parents = first, np.array(parents, np.int64)
        self.owners, self.used = np.array(owners, np.int64), np.array(used, np.int64)
        levels = np.argsort(depths, kind="stable")
        self.levels = np.split(levels, np.cumsum(np.bincount(depths))[:-1]) if first else []

    def messages(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds that each node belongs to the article, by sum-product.

        Also the log odds of each node from its own subtree, and of its parent
        from all the rest. The last two weights count where a child and its
        parent both belong to the article, and where neither does.
        """
        *single, both, neither = weights
        below = np.bincount(self.owners, np.asarray(single)[self.used], self.n)
        upward, above = np.zeros(self.n), np.zeros(self.n)
        for level in self.levels[:0:-1]:
            upward[level] = np.logaddexp(0, both + below[level]) - np.logaddexp(neither, below[level])
            below += np.bincount(self.parents[level], upward[level], self.n)
        odds = below.copy()
        for level in self.levels[1:]:
            above[level] = odds[self.parents[level]] - upward[level]
            odds[level] += np.logaddexp(0, both + above[level]) - np.logaddexp(neither, above[level])
        return odds, below, above


@dataclass
class ContentModel:
    """The known features and their weights, with those of the links at the end."""

    number: dict[str, int]
    weights: np.ndarray

    def main_texts(self, sources: list[str | None]) -> list[str]:
        """Each page's article: its blocks joined by line breaks; empty for null, or where there is none."""
        parsed = [parse_page(source or "") for source in sources]
        odds = Forest([nodes for nodes, _ in parsed], self.number).messages(self.weights)[0].tolist()
        texts, first = [], 0
        for nodes, blocks in parsed:
            texts.append("\n".join(text for node, text in blocks if odds[first + node] > 0))
            first += len(nodes)
        return texts


def fit(pages: list[str], ridge: float = 1e-5) -> ContentModel:
    """The model under which the labels of ``pages`` are most likely, with a small penalty on large weights."""
    parsed = [parse_page(page)[0] for page in pages]
    number = {name: i for i, name in enumerate(sorted({f for nodes in parsed for node in nodes for f in node.features}))}
    forest = Forest(parsed, number)
    labels = np.array([node.label for nodes in parsed for node in nodes], float)
    children = np.flatnonzero(forest.parents >= 0)
    ends = labels[children] + labels[forest.parents[children]]
    weights = np.zeros(len(number) + 2)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, SAFETY_STEPS + 1):
        odds, below, above = forest.messages(weights)
        # The probability of both ends of a link, against what the labels say.
        one = weights[-2] + above[children] + below[children]
        every = np.logaddexp(np.logaddexp(one, weights[-1]), np.logaddexp(above[children], below[children]))
        links = [np.sum((ends == 2) - np.exp(one - every)), np.sum((ends == 0) - np.exp(weights[-1] - every))]
        misses = labels - 0.5 * (1 + np.tanh(odds / 2))
        gradient = np.append(np.bincount(forest.used, misses[forest.owners], len(number)), links) / max(forest.n, 1) - ridge * weights
        if np.abs(gradient).max() < TOLERANCE:
            return ContentModel(number, weights)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights = weights + 0.1 / (1 + step / 200) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    raise RuntimeError(f"the content model still changes after {SAFETY_STEPS} steps")


def train_content_model(labelled: DataFrame, html_column: str = "html") -> ContentModel:
    """Fit the model to pages whose elements carry the attribute ``data-label`` ("main" or "other")."""
    pages = labelled.select(html_column).where(F.col(html_column).isNotNull())
    found = pages.orderBy(F.rand(11)).limit(MAX_LABELLED_PAGES).collect()
    return fit(sorted(row[0] for row in found))


def extract_main_text(pages: DataFrame, model: ContentModel, html_column: str = "html") -> DataFrame:
    """All rows of ``pages`` with ``text``, the article's text, in place of the page source.

    White space inside a block becomes one space and blocks are joined by line
    breaks. Null and empty pages, and pages without an article, give an empty
    text. A column named text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_column, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = shared.value.main_texts(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    rows = pages.select(*kept, F.col(html_column))
    return map_in_arrow(rows, extract, T.StructType([*rows.schema[: len(kept)], T.StructField("text", T.StringType())]))


def page_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``), by a model trained on ``labelled`` pages."""
    found = extract_main_text(pages.select("page_id", "url", "html"), train_content_model(labelled))
    return found.withColumn("n_chars", F.length("text").cast("long"))
