"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density. The second pass
labels each undecided block from its nearest decided neighbours.

Markup adjusts these rules. Blocks in menus, forms, ads and similar boilerplate are rejected up front. If an article
element is detected, its boundaries count as good neighbours, blocks inside it with low stop word density are left
undecided instead of bad, and blocks outside it are rejected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.frames import null_to_empty
from gridstar.llm.html_blocks import Block, Element, Page
from gridstar.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# Tags and class/id/role tokens that identify boilerplate, headers and article content.
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "form", "menu", "nav"])
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer footer menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe widget""".split()
)
_HEADER_NAMES = frozenset(["head", "header", "masthead"])
_ARTICLE_NAMES = frozenset(["article", "content", "entry", "main", "post", "story"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Maximum number of blocks by which a headline may precede its article element.
_MAX_HEADLINE_DISTANCE = 3


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; article blocks allow a higher link density."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.2
    link_density: float = 0.25
    article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool = False) -> str:
        if block.link_chars > len(block.text) * (
            self.article_link_density if in_article else self.link_density
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().replace(",", "").replace(".", "").split()
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density < self.few_stop_words:
            return LIKELY if in_article else BAD
        return (
            GOOD
            if density >= self.many_stop_words and len(block.text) >= self.long_length
            else LIKELY
        )

    def main_text(self, html: str) -> str:
        page = Page(html)
        structure = _PageStructure(page)
        article = structure.article()
        block_indices = [
            idx
            for idx in article or range(len(page.blocks))
            if not structure.is_furniture[idx]
        ]
        labels = [
            self.classify(page.blocks[idx], bool(article)) for idx in block_indices
        ]
        for label_idx, idx in enumerate(block_indices):
            if article and structure.headings.get(idx) == "h1":
                labels[label_idx] = GOOD
            elif labels[label_idx] == SHORT and (article or idx in structure.headings):
                labels[label_idx] = LIKELY
        labels = propagate_labels(labels, GOOD if article else BAD)
        return "\n".join(
            page.blocks[idx].text
            for idx, label in zip(block_indices, labels)
            if label == GOOD
        )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, one line per block. Does not shuffle.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages produce an
    empty string. All rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (thresholds.main_text(html.as_py()) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", main_text(null_to_empty("html"))).drop("html")


def propagate_labels(labels: list[str], boundary_label: str = BAD) -> list[str]:
    """Resolve every label to GOOD or BAD, assuming ``boundary_label`` before the first block and after the last.

    LIKELY becomes GOOD if either nearest decided neighbour is GOOD. SHORT is resolved next and needs both to be GOOD.
    """
    for undecided, combine in ((LIKELY, any), (SHORT, all)):
        before, after = (
            _forward_fill_labels(labels, boundary_label),
            _forward_fill_labels(reversed(labels), boundary_label)[::-1],
        )
        labels = [
            (
                label
                if label != undecided
                else GOOD if combine([left == GOOD, right == GOOD]) else BAD
            )
            for label, left, right in zip(labels, before, after[1:])
        ]
    return labels


def _forward_fill_labels(labels: Iterable[str], boundary_label: str) -> list[str]:
    return list(
        accumulate(
            labels,
            lambda prev, label: label if label in (GOOD, BAD) else prev,
            initial=boundary_label,
        )
    )


class _PageStructure:
    """Identifies a page's heading, boilerplate and article blocks from its markup."""

    def __init__(self, page: Page):
        self._page = page
        self._prose = [len(block.text) - block.link_chars for block in page.blocks]
        self._is_title = self._covered(
            element for element in page.elements if element.tag == "h1"
        )
        self.headings = {
            element.start: element.tag
            for element in page.elements
            if element.tag in _HEADING_TAGS
        }
        self.is_furniture = self._covered(self._furniture())

    def article(self) -> list[int]:
        """Return the block indices of the best article candidate and its headline, or an empty list if none exists."""
        text_sums = _prefix_sums(
            size * (not excluded)
            for size, excluded in zip(self._prose, self.is_furniture)
        )
        title_sums = _prefix_sums(
            is_title and not excluded
            for is_title, excluded in zip(self._is_title, self.is_furniture)
        )
        containers = [
            el
            for el in self._page.elements
            if el.tag not in ("html", "body", "p", *_HEADING_TAGS)
        ]
        # Without an article-like tag or name, an element must span multiple blocks but not the whole page.
        candidates = [
            el
            for el in containers
            if _is_article(el) or 1 < el.stop - el.start < len(self._prose)
        ]
        articles = sorted(
            (el for el in candidates if el.tag == "article"),
            key=lambda el: -_sum_over_element(text_sums, el),
        )
        titled = [
            el
            for el in candidates
            if _sum_over_element(title_sums, el)
            and el.stop - el.start > 1
            and not _is_header(el)
        ]
        dominant = [
            el
            for el in candidates
            if 2 * _sum_over_element(text_sums, el) > text_sums[-1]
        ]
        ranked = (
            *(el for el in articles if _sum_over_element(title_sums, el)),
            *(
                el
                for el in articles
                if 4 * _sum_over_element(text_sums, el) > text_sums[-1]
                and len(articles) == 1
            ),
            *(
                el
                for el in titled
                if 4 * _sum_over_element(text_sums, el) > text_sums[-1]
                or _is_article(el)
            ),
            *filter(_is_article, dominant),
            *(el for el in dominant if el.start in self.headings),
        )
        if not ranked:
            return []
        best = ranked[0]
        preceding = (
            []
            if best.start in self.headings
            else range(max(0, best.start - _MAX_HEADLINE_DISTANCE), best.start)
        )
        headline = [
            idx
            for idx in preceding
            if title_sums[idx + 1] > title_sums[idx]
            and not _sum_over_element(title_sums, best)
        ]
        return [*headline, *range(best.start, self._end_of_sections(best))]

    def _furniture(self) -> Iterator[Element]:
        text_sums = _prefix_sums(self._prose)
        title_sums = _prefix_sums(self._is_title)
        in_article = self._covered(filter(_is_article, self._page.elements))
        for element in self._page.elements:
            if _is_header(element):
                is_boilerplate = not in_article[element.start]
            else:
                is_boilerplate = (
                    element.tag in _BOILERPLATE_TAGS
                    or element.names & _BOILERPLATE_NAMES
                )
            # A form or "with-sidebar" div containing the headline and most of the text is just a layout wrapper.
            is_wrapper = _sum_over_element(title_sums, element) and (
                2 * _sum_over_element(text_sums, element) > text_sums[-1]
                or element.tag == "article"
            )
            if (
                is_boilerplate
                and not is_wrapper
                and element.tag not in ("html", "body", "main")
            ):
                yield element

    def _end_of_sections(self, first: Element) -> int:
        """Return the article's end index, extended over adjacent elements with the same tag, attributes and depth.

        Unless they are sections or have an article-like name, those elements must contain only plain paragraphs.
        """
        signature = attrgetter("tag", "attributes", "depth")
        matching_by_start = {
            el.start: el
            for el in self._page.elements
            if signature(el) == signature(first) and el.tag != "article"
        }
        is_paragraph = self._covered(
            el
            for el in self._page.elements
            if signature(el) == ("p", "", first.depth + 1)
        )
        stop = first.stop
        is_section = first.tag == "section" or first.names & _ARTICLE_NAMES
        while stop in matching_by_start and (
            is_section or all(is_paragraph[stop : matching_by_start[stop].stop])
        ):
            stop = matching_by_start[stop].stop
        return stop

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        deltas = [0] * (len(self._page.blocks) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]


def _is_header(element: Element) -> bool:
    return element.tag == "header" or bool(element.names & _HEADER_NAMES)


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(element.names & _ARTICLE_NAMES)


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))


def _sum_over_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.start]
