"""Main text of web pages by text-to-tag ratios.

The standard library's parser reads a page as a stream of events.  Each block of the page
is a line with its number of characters and tags.  The ratios of the two are smoothed with
a Gaussian along the page, and lines whose smoothed ratio reaches the standard deviation
belong to content.  They select the regions of the page (articles, or else containers) whose
lines make up the text, so that a short paragraph between long ones stays.

Parts that are marked as other than the article, by their tag, role, class or id, never
enter a line: navigation, headers, footers, sidebars, notices, adverts, forms, comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that break a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not part of an article.
OUTSIDE = frozenset(
    "aside audio button canvas dialog footer form iframe math menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: The same for roles, and for what a class or id names.
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe".split()
)
#: Parts of a class or id that say how an element looks, not what it is, and those that say
#: what its page has or lacks.
FRAMES = frozenset("area banner bar block box container inner item list section widget wrap wrapper".split())
STATES = frozenset("has is no non not with without".split())
REGIONS = frozenset("article main".split())
CONTAINERS = frozenset("blockquote body div section table td".split())
#: A start tag of these ends an open element of the same kind.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
SMOOTHING = 1.0

_NAME = re.compile(r"[a-z]+")


def _named(attributes: str) -> set[str]:
    """What each class or id names: its last part, as ``notice`` in ``cookie-notice``."""
    names = set()
    for name in attributes.lower().split():
        parts = _NAME.findall(name)
        while len(parts) > 1 and parts[-1] in FRAMES:
            parts.pop()
        if parts and not STATES & set(parts[:-1]):
            names.add(parts[-1])
    return names


@dataclass
class _Element:
    tag: str
    outside: bool
    region: int
    in_article: bool


@dataclass
class _Line:
    region: int
    in_article: bool
    tags: int
    parts: list[str] = field(default_factory=list)


class _PageLines(HTMLParser):
    """Lines of text outside the parts that do not belong to an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open = [_Element("", False, 0, False)]
        self._regions = 0
        self._tags = 0
        self._broken = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        self._broken |= tag in BLOCKS
        if tag in VOID:
            return
        if tag in BLOCKS and self._open[-1].tag == "p" or tag in SELF_CLOSING and self._open[-1].tag == tag:
            self._open.pop()
        if tag in REGIONS:  # no article lies in a menu: that one was left open
            menu = next((k for k, e in enumerate(self._open) if e.tag == "nav"), len(self._open))
            del self._open[menu:]
        above = self._open[-1]
        region, in_article = above.region, above.in_article
        if tag in REGIONS and not in_article or tag in CONTAINERS and not in_article:
            self._regions += 1
            region, in_article = self._regions, tag in REGIONS
        outside = above.outside or self._is_outside(tag, dict(attrs), in_article)
        if outside or tag in BLOCKS:
            self._open.append(_Element(tag, outside, region, in_article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        self._broken |= tag in BLOCKS

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._broken |= tag in BLOCKS
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                break

    def handle_data(self, data: str) -> None:
        here = self._open[-1]
        if here.outside:
            return
        if self._broken or not self.lines:
            if data.isspace():
                return
            self.lines.append(_Line(here.region, here.in_article, 0))
            self._broken = False
        self.lines[-1].parts.append(data)
        self.lines[-1].tags += self._tags
        self._tags = 0

    @staticmethod
    def _is_outside(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
        names = _named(f"{attrs.get('class') or ''} {attrs.get('id') or ''}") if attrs else set()
        return (
            tag in OUTSIDE
            or (tag == "header" or "header" in names) and not in_article
            or tag not in ("html", "body", *REGIONS) and bool(names & OUTSIDE_NAMES)
            or (attrs.get("role") or "").lower() in OUTSIDE_ROLES
            or "hidden" in attrs
        )


def _content_regions(lines: list[_Line], lengths: np.ndarray) -> set[int]:
    ratios = lengths / np.maximum(1, [line.tags for line in lines])
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    share = np.convolve(np.ones(len(lines)), weights, "full")[reach : reach + len(lines)]
    smooth = np.convolve(ratios, weights, "full")[reach : reach + len(lines)] / share
    chosen = [line for line, high in zip(lines, smooth >= smooth.std()) if high]
    articles = [line for line in chosen if line.in_article]
    return {line.region for line in articles or chosen}


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by one space.

    Character references are decoded and white space within a block becomes one space.
    NULL, empty and textless pages give an empty text.
    """
    page = _PageLines()
    page.feed(html or "")
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    if not texts:
        return ""
    regions = _content_regions(page.lines, np.array([len(t) for t in texts], float))
    return " ".join(text for text, line in zip(texts, page.lines) if text and line.region in regions)


def extract(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html).

    ``n_chars`` counts code points.  Other columns are ignored; NULL keys stay NULL.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            columns = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long"
    )
