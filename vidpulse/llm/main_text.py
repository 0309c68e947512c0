"""The main text of web pages, by a conditional random field over their text blocks.

A page is a chain of blocks: stretches of text between the borders of block elements. Each block is
main text or not, judged by the elements around it, their classes, its own shape and its neighbours'
labels. The weights come from labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import map_texts

#: Labelled pages that are used for training at most, the first by their hashed text.
TRAINING_PAGES = 2000
ROUNDS = 250
#: Marks elements of labelled pages; ``main`` or ``other`` holds for all text inside, the closest mark wins.
MARK = "data-text"

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of the page that a reader reads.
UNREAD = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements that end where another of the listed ones begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """Splits a page into blocks: their text, features and label."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, words of class, id and role, and mark.
        self._open: list[tuple[str, tuple[str, ...], str | None]] = []
        self._unread = self._links = 0
        self._parts: list[str] = []
        self._linked = 0
        self.texts: list[str] = []
        self.features: list[list[str]] = []
        self.labels: list[bool] = []
        self.feed(html)
        self.close()
        self._end_block()
        for mine, before, after in zip(self.features, [["first"], *self.features], [*self.features[1:], ["last"]]):
            mine += [f"before {before[0]}", f"after {after[0]}"]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._parts.append(" ")
            self._links += tag == "a" and not self._links
            return
        self._end_block()
        if tag in EMPTY:
            return
        while self._open and (self._open[-1][0] == "p" or tag in ENDED_BY.get(self._open[-1][0], ())):
            self._pop()
        if tag == "body":
            self._unread = 0
        given = dict(attrs)
        words = _NAME_WORD.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
        self._open.append((tag, tuple(w.lower() for w in words), given.get(MARK)))
        self._unread += tag in UNREAD

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._links -= tag == "a" and self._links > 0
            return
        self._end_block()
        if any(tag == name for name, _, _ in self._open):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._linked += len(data) if self._links else 0

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._unread -= tag in UNREAD and self._unread > 0
        return tag

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.texts.append(text)
            self.features.append(self._describe(text))
            self.labels.append(next((mark == "main" for _, _, mark in reversed(self._open) if mark), False))
        self._parts, self._linked, self._links = [], 0, 0

    def _describe(self, text: str) -> list[str]:
        words = text.count(" ") + 1
        size, linked = min(words.bit_length(), 7), min(3, 4 * self._linked // len(text))
        tag = self._open[-1][0] if self._open else "none"
        found = {f"size {size}", f"linked {linked}", f"{tag} of size {size}", f"ends {text[-1] in '.!?:…。'}",
                 f"commas {min(text.count(','), 3)}", f"sign {any(c in text for c in '©®|»›')}"}
        near = True
        for name, names, _ in reversed(self._open):
            found.add(f"in {name}")
            found |= {f"named {w}" for w in names} | {f"named {w[:4]}-" for w in names if len(w) > 4}
            if near and (names or name not in ("p", "li", "ul", "ol", "div", "td", "tr", "table")):
                found |= {f"close to {name}", *(f"close to named {w[:4]}" for w in names)}
                near = name in ("h1", "h2", "h3", "h4", "blockquote", "pre") and not names
        return [f"{tag} {linked}", *found]


@dataclass(frozen=True)
class Model:
    """Weights of the features of main text, and of labels that follow each other (from, to)."""

    weights: dict[str, float]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def main_text(self, html: str) -> str:
        page = _Page(html)
        scores = [sum(self.weights.get(f, 0.0) for f in features) for features in page.features]
        return "\n".join(t for t, main in zip(page.texts, self._best(scores)) if main)

    def _best(self, scores: list[float]) -> list[bool]:
        """The likeliest labels of a chain of blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.follow
        other = main = 0.0
        steps = []
        for i, score in enumerate(scores):
            if i:
                steps.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(main + mo, other + oo), max(main + mm, other + om)
            main += score
        labels, label = [], main > other
        for step in reversed([(False, False), *steps][:len(scores)]):
            labels.append(label)
            label = step[label]
        return labels[::-1]


def train(pages: list[str]) -> Model:
    """Weights that make the labels of the given pages likeliest, with a small penalty on large ones."""
    parsed = [p for p in map(_Page, pages) if p.texts]
    names = {f: i for i, f in enumerate(sorted({f for p in parsed for fs in p.features for f in fs}))}
    if not parsed:
        return Model({}, ((0.0, 0.0), (0.0, 0.0)))
    blocks = [fs for p in parsed for fs in p.features]
    block = np.repeat(np.arange(len(blocks)), [len(fs) for fs in blocks])
    feature = np.array([names[f] for fs in blocks for f in fs])
    # One row a page, one column a place in it; short pages leave places empty.
    sizes = np.array([len(p.texts) for p in parsed])
    there = np.arange(sizes.max()) < sizes[:, None]
    truth = np.zeros(there.shape, np.int64)
    truth[there] = [label for p in parsed for label in p.labels]
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    values = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        scores = np.zeros((*there.shape, 2))
        scores[there, 1] = np.bincount(block, values[feature], len(blocks))
        likely, followed = _expected(scores, there, values[-4:].reshape(2, 2))
        slope = np.r_[np.bincount(feature, (truth - likely)[there][block], len(names)), (seen - followed).ravel()]
        slope = slope / len(parsed) - 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    follow = values[-4:].tolist()
    return Model(dict(zip(names, values.tolist())), (tuple(follow[:2]), tuple(follow[2:])))


def _expected(scores: np.ndarray, there: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each block is main text, and how often labels are expected to follow each other."""
    n = scores.shape[1]
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, n):
        step = np.logaddexp(ahead[:, t - 1, :1] + follow[0], ahead[:, t - 1, 1:] + follow[1]) + scores[:, t]
        ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
    for t in reversed(range(n - 1)):
        rest = scores[:, t + 1] + back[:, t + 1]
        step = np.logaddexp(rest[:, :1] + follow[:, 0], rest[:, 1:] + follow[:, 1])
        back[:, t] = np.where(there[:, t + 1, None], step, back[:, t + 1])
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    likely = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
    both = ahead[:, :-1, :, None] + follow + (scores + back)[:, 1:, None] - total[:, None, None, None]
    return likely, np.exp(both)[there[:, 1:]].sum(axis=0)


def fit(labelled: DataFrame, html: str = "html") -> Model:
    """Learn from pages in which ``data-text="main"`` and ``data-text="other"`` mark elements by what their
    text is. Text without a mark is other text, and a null page is an empty one. At most
    ``TRAINING_PAGES`` pages are read, chosen by a hash; without any, no page has a main text."""
    rows = labelled.select(labelled[html].alias("html")).where("html is not null")
    return train([row["html"] for row in rows.orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES).collect()])


def extract_main_text(pages: DataFrame, model: Model, html: str = "html") -> DataFrame:
    """The columns of ``pages`` but for ``html``, and ``text`` and ``n_chars``.

    ``text`` has the blocks of the main text in order, one to a line, with character references
    decoded and white space made single spaces; ``n_chars`` is its length. Both are empty or 0 where a
    page has no main text or is null. Every row gives one row; columns named like a result are left out."""
    def work(texts: list[str]) -> Iterator[tuple[list[int], list[list]]]:
        found = [model.main_text(text) for text in texts]
        yield list(range(len(texts))), [found, list(map(len, found))]

    return map_texts(pages, html, "text string, n_chars bigint", work)
