"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share the same tag path from the root, and that path has more text and
punctuation per node than the paths of menus, notices and comments. Both counts are aggregated per
path and converted to ratios. Each ratio is smoothed over the path tree, which propagates it to the
headings, lists and tables next to the paragraphs. The ratios are then combined with signals from
the markup, and text is extracted from the paths that score above a threshold.

Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page
from reelmart.shipping import ship_library

# Clause and sentence terminators in Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?。，、！？،؟।"

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog foot footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article content entry post section story".split())

# Tags that divide a page into layout areas, as opposed to tags that structure text.
_CONTAINER_TAGS = _ARTICLE_TAGS | {"center", "div"}

# Minimum prose length. Shorter lines, such as bylines and dates, do not mark an article's start.
_PROSE_CHARS = 40

_WORD = re.compile(r"[a-z0-9]+")
# Class name suffixes that describe an element's features or topic, not its role: ``has-sidebar``.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z0-9])(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_LETTER = re.compile(r"\w")


@dataclass(frozen=True)
class PathWeights:
    """Decay factors and thresholds for scoring tag paths."""

    #: Fraction of a ratio that smoothing propagates across the boundary of a layout area.
    smoothing: float = 0.3
    #: Decay factors per area boundary between a path and the anchor, and the minimum weight.
    per_edge: float = 0.5
    per_edge_in_article: float = 0.75
    farthest: float = 0.2
    #: Weight of paths outside the ``article`` or ``main`` element that encloses the anchor.
    outside_article: float = 0.05
    #: Minimum fraction of the top score to count as content anywhere, or between other content.
    threshold: float = 0.5
    threshold_amid: float = 0.2


def with_main_text(
    pages: DataFrame, html_col: str = "html", weights: PathWeights = PathWeights()
) -> DataFrame:
    """Add the article ``text`` extracted from ``html_col``, and its ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to a single
    space, and blocks are output in document order, one per line. ``<br>`` also ends a block.

    Pages that are null, empty or have no article produce ``''``. Malformed markup is parsed on a
    best-effort basis, and invalid UTF-8 is replaced with U+FFFD. Long pages are not truncated, and
    paths with equal scores are kept or dropped together. All rows are kept, including duplicates.
    Existing ``text`` and ``n_chars`` columns are overwritten, and other columns are preserved.
    Empty input produces an empty result.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = (extract_main_text(html.as_py() or "", weights) for html in html_batch)
        return pa.array(texts, pa.string(), size=len(html_batch))

    extracted = pages.withColumn(
        "text", extract(F.make_valid_utf8(F.col(html_col).cast("string")))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str, weights: PathWeights = PathWeights()) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    is_boilerplate = _flag_boilerplate(page)
    blocks = [
        b for b in page.blocks if not (is_boilerplate[b.element] or _is_link(page, b))
    ]
    if not blocks:
        return ""
    headline = max(
        _find_headlines(page, blocks), key=lambda b: _title_match(page, b), default=None
    )
    paths = TagPaths(page.elements, blocks, headline)
    scores = paths.scores(weights)
    max_score = max(scores[paths.of(block)] for block in blocks) or 1.0
    relative_scores = [scores[paths.of(block)] / max_score for block in blocks]
    if headline and _title_match(page, headline):
        relative_scores[blocks.index(headline)] = 1.0

    content_indices = [
        i for i, score in enumerate(relative_scores) if score >= weights.threshold
    ]
    if not content_indices:
        return ""
    start = (
        min(content_indices[0], blocks.index(headline))
        if headline
        else content_indices[0]
    )
    span = range(start, content_indices[-1] + 1)
    return "\n".join(
        blocks[i].text for i in span if relative_scores[i] >= weights.threshold_amid
    )


class TagPaths:
    """Tree of the distinct tag paths in a page. Path 0 is the body.

    Each path segment is a tag and its classes. The *anchor* is the block that most reliably locates
    the article. Its enclosing elements get separate segments, which distinguishes the article's
    ``div`` from its siblings on pages without classes.
    """

    def __init__(
        self, elements: Sequence[Element], blocks: list[Block], headline: Block | None
    ):
        self._elements, self._blocks = elements, blocks
        self._n_blocks = _subtree_sums(
            elements, ((block.element, 1) for block in blocks)
        )
        # An element's container is its nearest ancestor-or-self that contains multiple blocks.
        self._containers = [0]
        for index, element in _iter_body_descendants(elements):
            is_container = self._n_blocks[index] > 1
            self._containers.append(
                index if is_container else self._containers[element.parent]
            )

        anchor = (
            self._anchor_under(headline)
            if headline
            else self._heart_of_fullest_container()
        )
        self._anchor = anchor.element
        # A non-headline anchor may be in one of several similar sections that must share a path.
        self._around_anchor = {
            index
            for index in _iter_self_and_ancestors(elements, self._anchor)
            if anchor is headline
            or not (elements[index].classes or elements[index].tag == "section")
        }
        self._paths = [0]
        self._parents = [0]
        self._is_edge = [False]
        path_ids = {}
        for (index, element), is_area in zip(
            _iter_body_descendants(elements), self._areas()
        ):
            label = (
                "" if element.tag == "p" else element.classes or element.id * is_area
            )
            is_anchor_container = (
                index in self._around_anchor and self._n_blocks[index] > 1
            )
            segment = (
                self._paths[element.parent],
                element.tag,
                label,
                is_anchor_container,
            )
            if segment not in path_ids:
                path_ids[segment] = len(self._parents)
                self._parents.append(segment[0])
                self._is_edge.append(False)
            self._paths.append(path_ids[segment])
            self._is_edge[path_ids[segment]] |= is_area

    def of(self, block: Block) -> int:
        """Return the id of the tag path from the root to ``block``."""
        return self._paths[block.element]

    def ratios(self) -> list[list[float]]:
        """Return four ratios per path: text length and punctuation count, per block and container.

        Articles have many paragraphs in one container, whereas each comment has its own container.
        """
        blocks_by_path = defaultdict(list)
        for block in self._blocks:
            blocks_by_path[self.of(block)].append(block)
        ratios = [[0.0] * len(self._parents) for _ in range(4)]
        for path, blocks in blocks_by_path.items():
            text = "".join(block.unlinked for block in blocks)
            # Count the end of each block as punctuation, to support scripts that have none.
            n_punctuation = sum(map(text.count, _PUNCTUATION)) + len(blocks)
            n_containers = len({self._containers[block.element] for block in blocks})
            values = (
                total / n
                for total in (len(text), n_punctuation)
                for n in (len(blocks), n_containers)
            )
            for ratio, value in zip(ratios, values):
                ratio[path] = value
        return ratios

    def scores(self, weights: PathWeights) -> list[float]:
        """Score each path as the geometric mean of its smoothed ratios times a position weight."""
        smoothed = [self._spread(ratio, weights.smoothing) for ratio in self.ratios()]
        means = (prod(values) ** (1 / len(values)) for values in zip(*smoothed))
        return [
            score * weight for score, weight in zip(means, self._place_weights(weights))
        ]

    def _place_weights(self, weights: PathWeights) -> list[float]:
        ancestors = _iter_self_and_ancestors(self._elements, self._anchor)
        article = next(
            (i for i in ancestors if self._elements[i].tag in _ARTICLE_TAGS), 0
        )
        in_article = [
            path == self._paths[article] for path in range(len(self._parents))
        ]
        for path, parent in enumerate(self._parents):
            in_article[path] |= in_article[parent]
        has_article_tag = self._elements[article].tag == "article"
        proximities = self._spread(
            [
                float(path == self._paths[self._anchor])
                for path in range(len(self._parents))
            ],
            weights.per_edge_in_article if has_article_tag else weights.per_edge,
        )
        return [
            max(proximity, weights.farthest)
            * (1.0 if inside else weights.outside_article)
            for proximity, inside in zip(proximities, in_article)
        ]

    def _spread(self, values: list[float], decay: float) -> list[float]:
        """Assign each path the maximum of all values, applying ``decay`` per boundary crossed."""
        links = [
            (path, parent, decay if is_boundary else 1.0)
            for path, (parent, is_boundary) in enumerate(
                zip(self._parents, self._is_edge)
            )
        ]
        propagated = list(values)
        for path, parent, factor in reversed(links):
            propagated[parent] = max(propagated[parent], propagated[path] * factor)
        for path, parent, factor in links:
            propagated[path] = max(propagated[path], propagated[parent] * factor)
        return propagated

    def _areas(self) -> Iterator[bool]:
        """Yield whether each descendant of the body is a layout area."""
        elements = self._elements
        n_blocks = self._n_blocks
        wrappers = {
            element.parent
            for index, element in _iter_body_descendants(elements)
            if n_blocks[index] == n_blocks[element.parent]
            and element.tag not in ("p", "ul", "ol", "section")
        }
        # A table that encloses the anchor is a layout table, so its cells count as areas.
        layout_elements = set(self._around_anchor)
        for index, (tag, parent, classes, *_) in _iter_body_descendants(elements):
            if tag in ("thead", "tbody", "tfoot", "tr") and parent in layout_elements:
                layout_elements.add(index)
            is_layout_cell = tag in ("td", "th") and parent in layout_elements
            is_layout_section = tag == "section" and bool(
                classes or not parent or index in layout_elements
            )
            is_area = tag in _CONTAINER_TAGS or is_layout_cell or is_layout_section
            yield is_area and n_blocks[index] > 0 and index not in wrappers

    def _anchor_under(self, headline: Block) -> Block:
        """Return the headline if it has its own container, else prefer the next prose block."""
        position = self._blocks.index(headline)
        container = self._containers[headline.element]
        has_article_tag = self._elements[container].tag in _ARTICLE_TAGS
        if has_article_tag or self._n_blocks[container] < self._n_blocks[0]:
            return headline
        following = self._blocks[position + 1 :]
        return next(
            (block for block in following if len(block.unlinked) >= _PROSE_CHARS),
            headline,
        )

    def _heart_of_fullest_container(self) -> Block:
        in_article = _propagate_to_descendants(
            self._elements, (e.tag in _ARTICLE_TAGS for e in self._elements)
        )
        weighted_lengths = defaultdict(int)
        for element, _, unlinked in self._blocks:
            weighted_lengths[self._containers[element]] += len(unlinked) * (
                4 if in_article[element] else 1
            )
        largest_container = max(weighted_lengths, key=weighted_lengths.get)
        candidates = [
            block
            for block in self._blocks
            if self._containers[block.element] == largest_container
        ]
        return max(
            candidates,
            key=lambda block: (in_article[block.element], len(block.unlinked)),
        )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag the elements that the markup labels as boilerplate, along with their descendants.

    Labels are ignored on elements that contain the headline and most of the prose, such as a form
    that wraps the whole page. Ids that are just the slug of a multi-word heading are also ignored.
    """
    elements = page.elements
    headlines = _find_headlines(page, page.blocks)
    n_headlines = _subtree_sums(elements, ((block.element, 1) for block in headlines))
    lengths = (
        (e, len(text))
        for e, _, text in page.blocks
        if elements[e].tag not in HEADING_TAGS
    )
    prose_chars = _subtree_sums(elements, lengths)
    in_article = _propagate_to_descendants(
        elements, (element.tag in _ARTICLE_TAGS for element in elements)
    )
    is_headline_article = (
        element.tag == "article" and n for element, n in zip(elements, n_headlines)
    )
    in_headline_article = _propagate_to_descendants(elements, is_headline_article)
    has_one_title = len(headlines) == 1 and _title_match(page, headlines[0])
    slug_headings = {
        block.element for block in page.blocks if _text_matches_id(page, block)
    }

    def is_boilerplate(index: int, element: Element) -> bool:
        tag = element.tag
        has_headline = n_headlines[index] > 0
        wraps_page = prose_chars[index] > prose_chars[0] / 2 and (
            has_headline if headlines else tag == "form"
        )
        if wraps_page or (has_headline and tag in _ARTICLE_TAGS):
            return False
        labels = f"{element.classes} {element.id * (index not in slug_headings)} {element.role}"
        words = set(_WORD.findall(_MODIFIER_CLASS.sub("", labels)))
        # The HTML standard suggests nested article elements for user comments.
        is_comment = tag == "article" and in_headline_article[element.parent]
        if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS or is_comment:
            return True
        belongs_to_article = (
            in_article[index] or words & _ARTICLE_WORDS or tag in HEADING_TAGS
        )
        is_header = tag == "header" or "header" in words
        return is_header and not (
            belongs_to_article or (has_headline and has_one_title)
        )

    return _propagate_to_descendants(
        elements, (is_boilerplate(*pair) for pair in enumerate(elements))
    )


def _text_matches_id(page: Page, block: Block) -> bool:
    element = page.elements[block.element]
    words = _WORD.findall(element.id) if element.tag in HEADING_TAGS else []
    return len(words) > 1 and words == _WORD.findall(block.text.lower())


def _find_headlines(page: Page, blocks: list[Block]) -> list[Block]:
    """Return all ``h1`` blocks and any other headings that match the page title."""
    tagged = ((page.elements[block.element].tag, block) for block in blocks)
    return [
        b
        for tag, b in tagged
        if tag == "h1" or (tag in HEADING_TAGS and _title_match(page, b))
    ]


def _title_match(page: Page, heading: Block) -> int:
    """Return the match length with the page title, which may add a site name or be truncated."""
    if heading.text.startswith(page.title):
        return len(page.title)
    is_partial_match = (
        4 * len(heading.text) >= len(page.title) and heading.text in page.title
    )
    return len(heading.text) * is_partial_match


def _is_link(page: Page, block: Block) -> bool:
    """Return whether a block is mostly link text. Headings are exempt, as they often self-link."""
    if block.unlinked == block.text or page.elements[block.element].tag in HEADING_TAGS:
        return False
    return 4 * len(_LETTER.findall(block.unlinked)) <= len(_LETTER.findall(block.text))


def _iter_body_descendants(
    elements: Sequence[Element],
) -> Iterator[tuple[int, Element]]:
    return enumerate(elements[1:], 1)


def _iter_self_and_ancestors(elements: Sequence[Element], index: int) -> Iterator[int]:
    while index:
        yield index
        index = elements[index].parent


def _subtree_sums(
    elements: Sequence[Element], values: Iterable[tuple[int, int]]
) -> list[int]:
    sums = [0] * len(elements)
    for index, value in values:
        sums[index] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _propagate_to_descendants(
    elements: Sequence[Element], flags: Iterable[object]
) -> list[bool]:
    propagated = list(map(bool, flags))
    for index, element in _iter_body_descendants(elements):
        propagated[index] |= propagated[element.parent]
    return propagated
