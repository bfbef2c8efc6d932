"""Main text of web pages: a conditional random field over the leaf blocks of a page.

A page is cut into blocks, the runs of text between block-level tags. Features
of a block are the tags, classes and ids around it, and what its text looks
like: length, share of links, punctuation, the words of short blocks. The model
tags blocks as main text or not; neighbours influence each other. It is trained
on labelled pages, and Viterbi decoding picks the most probable tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airsift.llm.chains import best_tags, forward_backward, tag_probabilities, transition_slope

#: Labelled pages that training uses at most.
TRAINING_PAGES = 2_000

_BITS = 15
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+|[A-Z]+[a-z]*")
#: Elements whose content is not text to read.
_HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "math", "select"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "meta", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr", "br", "link",
}
#: Hidden elements that run to the page's end if no end tag follows.
_RAW = {"script", "style", "title", "textarea"}
#: A new one of these ends an open one.
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class Block(NamedTuple):
    """Text of a leaf block, characters of it in links, and the names around it."""

    text: str
    linked: int
    around: tuple[str, ...]


class Model(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


def _names(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role, as one string."""
    found = {w.lower() for m in _NAMES.finditer(attributes) for w in _PARTS.findall(m[1] or m[2] or m[3] or "")} if "=" in attributes else ()
    return " ".join([tag, *sorted(found)])


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks with text, in page order; character references decoded, white space made single spaces.

    Markup may be broken: unclosed and stray tags are tolerated, and a tag cut
    off by the end of the page is dropped.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = links = at = 0
    endless: set[str] = set()
    html = html or ""

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, linked, tuple(names for _, names in stack)))
        parts.clear()
        linked = 0

    while at < len(html):
        match = _TAG.search(html, at)
        piece = html[at : match.start()] if match else html[at:]
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if match[1]:
            opened = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if tag not in _INLINE and (opened is not None or tag == "p"):
                finish()
            if opened is not None:
                links -= sum(t == "a" for t, _ in stack[opened:])
                del stack[opened:]
            continue
        if tag not in _INLINE and tag not in _HIDDEN:
            finish()
        if tag in _HIDDEN:
            # Only svg and math can be closed by a slash in their own tag.
            if tag in endless or tag in {"svg", "math"} and match[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            if end:
                at = end.end()
            elif tag in _RAW:
                at = len(html)
            else:
                endless.add(tag)
        elif tag not in _VOID and not match[3].endswith("/"):
            if tag in _CLOSES_ITSELF and stack:
                inner = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in _INLINE), None)
                if inner is not None and stack[inner][0] == tag:
                    links -= sum(t == "a" for t, _ in stack[inner:])
                    del stack[inner:]
            stack.append((tag, _names(tag, match[3])))
            links += tag == "a"
    finish()
    return blocks


def _slot(feature: str) -> int:
    return crc32(feature.encode()) >> (32 - _BITS)


def _around(names: tuple[str, ...]) -> list[int]:
    """Features from the tags, classes and ids around a block."""
    blocks = [n for n in names if n.split(" ", 1)[0] not in _INLINE] or [""]
    inside = {w for n in names for w in n.split(" ")}
    return [_slot(f"in {w}") for w in inside] + [_slot(f"own {w}") for w in blocks[-1].split(" ")]


def _looks(block: Block) -> list[int]:
    """Features from a block's text."""
    text, n = block.text, len(block.text)
    words = text.lower().split(" ", 13)
    features = [
        f"length {min(n.bit_length(), 11)}",
        f"links {round(4 * min(block.linked / n, 1))}",
        f"sentence {text[-1] in '.!?…。'} {text.count('. ') > 0} {',' in text}",
        "any",
    ]
    if len(words) <= 12:
        features += [f"word {w.strip('.,:;!?()')}" for w in words]
    return [_slot(f) for f in features]


def train(pages: list[tuple[str | None, str | None]], rounds: int = 100) -> Model:
    """Fit the model to pages given as (html, main text), the main text's blocks being its lines."""
    rows, slots, labels, bounds = [], [], [], [0]
    for html, main in pages:
        lines = set((main or "").split("\n"))
        for block in leaf_blocks(html):
            found = _around(block.around) + _looks(block)
            rows += [len(labels)] * len(found)
            slots += found
            labels.append(block.text in lines)
        bounds.append(len(labels))
    row, slot, label, bound = np.array(rows, int), np.array(slots, int), np.array(labels, float), np.array(bounds)
    weights, transitions = np.zeros(1 << _BITS), np.zeros((2, 2))
    squares, t_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds if labels else 0):
        emissions = np.bincount(row, weights[slot], len(label))
        odds, forward, backward = forward_backward(emissions, bound, transitions)
        error = label - tag_probabilities(forward, backward)
        slope = np.bincount(slot, error[row], 1 << _BITS) - 0.3 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        slope = transition_slope(label, odds, forward, backward, bound, transitions) - 0.001 * transitions
        t_squares += slope**2
        transitions += 0.1 * slope / np.sqrt(t_squares)
    return Model(weights, transitions)


class Extractor:
    """Applies a model to pages; remembers what the same surroundings add up to."""

    def __init__(self, model: Model):
        self.weights, self.transitions = model.weights.tolist(), model.transitions
        self.known: dict[tuple[str, ...], float] = {}

    def text(self, html: str | None) -> str:
        blocks, emissions = leaf_blocks(html), []
        for block in blocks:
            around = self.known.get(block.around)
            if around is None:
                around = sum(self.weights[s] for s in _around(block.around))
                if len(self.known) < 100_000:
                    self.known[block.around] = around
            emissions.append(around + sum(self.weights[s] for s in _looks(block)))
        return "\n".join(b.text for b, tag in zip(blocks, best_tags(emissions, self.transitions)) if tag)


def extract_main_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Replace ``html`` in every row by ``text``, the main text with one line for each block, and ``n_chars``.

    ``labelled`` has ``html`` and ``text`` in the same form; at most
    ``TRAINING_PAGES`` of them are used. Null and empty pages have an empty
    text. Repeated rows are extracted alike. Columns of these names are replaced.
    """
    rows = labelled.select("html", "text").limit(TRAINING_PAGES).collect()
    shared = pages.sparkSession.sparkContext.broadcast(train([(r.html, r.text) for r in rows]))
    kept = pages.drop("text", "n_chars")
    names = kept.columns
    at = names.index("html")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor(shared.value)
        for batch in batches:
            texts = [extractor.text(html.as_py()) for html in batch.column(at)]
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*(n for n in names if n != "html"), "text", "n_chars"],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "html"]
    return kept.mapInArrow(extract, ", ".join([*fields, "text string", "n_chars long"]))
