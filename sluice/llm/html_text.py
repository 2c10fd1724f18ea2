"""Extract the main text of web pages.

The standard library's parser turns a page into lines of text, one per block
element.  Content has much text per tag, menus and link lists have little:
the ratio is smoothed along the page with a Gaussian and lines above a
threshold form the content clusters.  The page element that holds most of the
clusters' text sets the borders of the article, so its short lines and
headings stay and text around it goes.  Elements whose names mark what
surrounds an article, and forms, are dropped only if the article is not in
them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.common import add_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never content.
SKIPPED = frozenset(
    "title script style noscript template svg nav footer aside button select textarea iframe object dialog menu".split()
)
#: Words in an element's class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments consent contentinfo
    cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo
    related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div table tbody tr td blockquote header".split())
#: Elements within a line: marked ones are dropped, unless the line has other text.
INLINE = frozenset("a abbr b bdi bdo cite code data em font i kbd label mark q s samp small span strong sub sup time u var".split())
ARTICLES = ("article", "main")
#: Elements that end a line of text, besides those above.
LINES = CONTAINERS | SKIPPED | HEADINGS | frozenset("form p br hr li ul ol dl dt dd pre figure figcaption th thead tfoot address details summary".split())
#: Standard deviation of the Gaussian, in lines.
SMOOTHING = 1.5
#: The container must hold this share of the clusters' text.
HELD = 0.7
#: Marked elements with this share of the clusters' text are kept.
MAJOR = 0.5
#: Article elements count if they hold this share of what the largest of them holds.
NOTABLE = 0.25


class _Page(HTMLParser):
    """Collects ``lines`` of (text, tags, container); ``containers`` are (parent, name, marked) by number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.containers: list[tuple[int, str, bool]] = [(-1, "", False)]
        # Open elements: name, whether their text is skipped, whether only titles count, whether they are marked and inline, container.
        self.open: list[tuple[str, bool, bool, bool, int]] = [("", False, False, False, 0)]
        self.counts: dict[str, int] = {}
        self.text: list[str] = []
        # Whether the line has text outside marked inline elements.
        self.unmarked = False
        self.tags = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line and self.unmarked:
            self.lines.append((line, self.tags, self.open[-1][-1]))
            self.tags = 0
        self.text, self.unmarked = [], False

    def handle_starttag(self, tag, attrs):
        if tag in LINES:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag == "p" and self.counts.get("p"):
            self.handle_endtag("p")
        _, skip, titles, inline, container = self.open[-1]
        marked = False
        if not skip:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
            marked = bool(names) and tag not in ("html", "body", *ARTICLES) and not SURROUNDINGS.isdisjoint(re.split("[^a-z]+", names))
            skip = tag in SKIPPED or any(k == "hidden" for k, _ in attrs)
            # The header of an article may hold its summary, that of a site has slogans.
            title = tag in HEADINGS or tag == "p" and any(map(self.counts.get, ARTICLES))
            titles = titles and not title or tag == "header"
            inline = inline or marked and tag in INLINE
            marked = not skip and not inline and (marked or tag == "form")
        if marked and tag not in LINES:
            self.tags -= 1
            self.end_line()
            self.tags += 1
        if tag in CONTAINERS or marked:
            self.containers.append((container, tag, marked))
            container = len(self.containers) - 1
        self.open.append((tag, skip, titles, inline, container))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag in LINES:
            self.end_line()
        if not self.counts.get(tag):
            return
        # An inline element or paragraph left open in an outer container stays open.
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                if self.open[at][-1] != self.open[at - 1][-1]:
                    self.end_line()
                for closed, *_ in self.open[at:]:
                    self.counts[closed] -= 1
                del self.open[at:]
                return
            if name in CONTAINERS and tag not in CONTAINERS and tag not in SKIPPED and tag != "form":
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        _, skip, titles, inline, _ = self.open[-1]
        if not skip and not titles:
            self.text.append(data)
            self.unmarked |= not inline and not data.isspace()

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section: skip its mark
            return self.rawdata.find(">", i) + 1 or -1


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """``values`` convolved with a Gaussian; the ends repeat the outermost values."""
    radius = int(3 * deviation)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / deviation) ** 2)
    return np.convolve(np.pad(values, radius, "edge"), kernel / kernel.sum(), "valid")


def _clusters(lines: list[tuple[str, int, int]], containers: list[tuple[int, str, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each line, whether it belongs to a content cluster, and the clusters' text in each container."""
    lengths = np.array([len(text) for text, _, _ in lines], float)
    ratios = smoothed(lengths / np.maximum([tags for _, tags, _ in lines], 1))
    clusters = ratios >= min(ratios.std(), ratios.max())
    held = np.zeros(len(containers))
    np.add.at(held, [container for _, _, container in lines], lengths * clusters)
    for number in range(len(held) - 1, 0, -1):
        held[containers[number][0]] += held[number]
    return lengths, clusters, held


def _largest_outside(containers: list[tuple[int, str, bool]], held: np.ndarray) -> np.ndarray:
    """For each container, the most text that an article element has outside the marked elements around the container."""
    n = len(containers)
    # Containers are numbered as they open, so those within one follow it up to its end.
    ends = np.arange(1, n + 1)
    for number in range(n - 1, 0, -1):
        ends[containers[number][0]] = max(ends[containers[number][0]], ends[number])
    is_article = np.array([name in ARTICLES for _, name, _ in containers])
    before, after = np.zeros(n + 1), np.zeros(n + 1)
    np.maximum.at(before, ends[is_article], held[is_article])
    before = np.maximum.accumulate(before)
    after[:n] = np.maximum.accumulate((held * is_article)[::-1])[::-1]
    around, outside = np.zeros(n), np.zeros(n)
    for number, (parent, _, marked) in enumerate(containers):
        if parent >= 0:
            around[number] = around[parent] or held[parent] * is_article[parent]
            outside[number] = outside[parent]
        if marked:
            outside[number] = max(outside[number], before[number], after[ends[number]], around[number] - held[number])
    return outside


def _without_surroundings(lines: list[tuple[str, int, int]], containers: list[tuple[int, str, bool]]) -> list[tuple[str, int, int]]:
    """The lines outside marked elements that hold neither an article element nor the major part of the clusters.

    Small article elements do not count, nor do those in a marked element with
    a larger one outside, such as comments, nor does the major part if an
    article element stands elsewhere.
    """
    if not any(marked for _, _, marked in containers):
        return lines
    _, _, held = _clusters(lines, containers)
    articles = [number for number, (_, name, _) in enumerate(containers) if name in ARTICLES and held[number]]
    largest = max((held[number] for number in articles), default=0)
    kept = held >= MAJOR * held[0] if largest < NOTABLE * held[0] else np.zeros(len(held), bool)
    outside = _largest_outside(containers, held)
    for number in articles:
        kept[number] |= held[number] >= max(NOTABLE * largest, outside[number])
    for number in range(len(held) - 1, 0, -1):
        kept[containers[number][0]] |= kept[number]
    dropped = np.zeros(len(held), bool)
    for number, (parent, _, marked) in enumerate(containers):
        dropped[number] = marked and not kept[number] or parent >= 0 and dropped[parent]
    out, passed = [], 0
    for text, tags, container in lines:
        passed += tags
        if not dropped[container]:
            out.append((text, passed, container))
            passed = 0
    return out


def _with_neighbours(inside: np.ndarray, region: int, lines: list, containers: list, content: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``inside`` (lines of ``region``) and the blocks next to it, under the same parent, that are mostly content."""
    n_lines = np.bincount([container for _, _, container in lines], minlength=len(containers))
    for number in range(len(containers) - 1, 0, -1):
        n_lines[containers[number][0]] += n_lines[number]
    # Parents that hold nothing else are passed over.
    parent = containers[region][0]
    while parent > 0 and n_lines[parent] == n_lines[region]:
        parent = containers[parent][0]
    # The child of that parent around each container, then around each line; 0 outside, and lines of its own are blocks too.
    child = [0] * len(containers)
    for number, (above, _, _) in enumerate(containers):
        child[number] = number if number and above == parent else child[max(above, 0)]
    blocks = [-1 - number if container == parent else child[container] for number, (_, _, container) in enumerate(lines)]
    inside, at = inside.copy(), np.flatnonzero(inside)
    for step, number in ((-1, at[0] - 1), (1, at[-1] + 1)):
        while 0 <= number < len(blocks) and blocks[number]:
            end = number
            while 0 <= end < len(blocks) and blocks[end] == blocks[number]:
                end += step
            block = np.arange(number, end, step)
            if (lengths[block] * content[block]).sum() < 0.5 * lengths[block].sum():
                break
            inside[block] = True
            number = end
    return inside


def main_text(html: str) -> str:
    """The article of a page: its lines joined by one space; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines and _without_surroundings(page.lines, page.containers)
    if not lines:
        return ""
    lengths, clusters, held = _clusters(lines, page.containers)
    # The innermost container that holds most of the clusters; an article around it or in it wins.
    region = max(np.flatnonzero(held >= HELD * held[0]))
    outer = region
    while outer > 0:
        if page.containers[outer][1] in ARTICLES:
            region = outer
        outer = page.containers[outer][0]
    within = np.zeros(len(held), bool)
    for number, (parent, _, _) in enumerate(page.containers):
        within[number] = number == region or parent >= 0 and within[parent]
    inside = np.array([within[container] for _, _, container in lines])
    if page.containers[region][1] not in ARTICLES:
        inside = _with_neighbours(inside, region, lines, page.containers, clusters, lengths)
    return " ".join(text for (text, _, _), kept in zip(lines, inside) if kept)


def extracted(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of ``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its code points.

    Every row returns a row.  Null and empty pages, and pages without an
    article, have an empty text.  White space within a line becomes one space.
    """

    def start():
        def extract(piece: pa.RecordBatch) -> list[pa.Array]:
            texts = [main_text(html or "") for html in piece.column("html").to_pylist()]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

        return extract

    return add_columns(pages, start, "text string, n_chars bigint", list(keep), column="html")
