"""Extract the main text from web pages by scoring their DOM elements.

Each paragraph contributes points to its ancestors based on its length and comma count. An element's score is
penalised by its link density. The top-scoring element is kept, along with siblings that appear to continue it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotdraw.llm.texts import with_computed_columns

# Every alternative can match to the end of the input, so truncated pages are still parsed in linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|textarea|title|noscript|iframe|noframes)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1[^>]*>?|\Z))
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# These references are far beyond the Unicode range, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tag categories: void, heading, paragraph-level, block-level and boilerplate (never part of an article).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "article aside blockquote br center details dialog div dl fieldset figure footer form header hgroup hr main "
    "menu nav ol section table tbody td tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
# Containers treated as part of the surrounding body text.
_IN_FLOW_TAGS = frozenset("blockquote dl figure hgroup ol ul".split())
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, content, a layout wrapper or just a state modifier.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adslot advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo promoted promotion recommended related replies reply respond "
    "responses search share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement promo share skip sponsored".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_WRAPPER_WORDS = frozenset("layout page".split())
_STATE_WORDS = frozenset(
    "and category closed enabled has no open tag with without".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"[\d\W]*(?:readers?'? |leave a )?(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)

# Weights applied to a paragraph's points at each ancestor level, starting with its parent.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Points per content hint, and the number of extra hints given to the article that contains the headline.
_HINT_POINTS, _HEADLINE_HINTS = 5, 5
_SENTENCE_CHARACTERS = 25
_PARAGRAPH_CHARACTERS = 80
_SIBLING_SHARE = 0.2
_SIBLING_POINTS = 10
_SIBLING_LINK_DENSITY = 0.25


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    classes: str = ""
    furniture: bool = False
    may_wrap: bool = False  # may wrap the whole page even if it looks like boilerplate
    hints: int = 0
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    # Non-link characters minus link characters, excluding nested link lists. A negative value indicates a link list.
    unlinked_lead: int = 0
    points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.linked / max(self.characters, 1)

    @property
    def is_link_list(self) -> bool:
        return (
            self.unlinked_lead < 0
            and self.tag not in _PARAGRAPH_TAGS
            and self.tag not in ("article", "td", "tr")
        )

    @property
    def score(self) -> float:
        return (
            (self.points + _HINT_POINTS * self.hints) * (1 - self.link_density)
            if self.points
            else 0.0
        )


def _build_element(tag: str, parent: _Element, raw_attributes: str) -> _Element:
    """Build an element, deriving its boilerplate flags and content hints from its tag and attributes."""
    element = _Element(
        tag, parent, furniture=tag in _BOILERPLATE_TAGS, may_wrap=tag == "form"
    )
    element.hints = 2 * (tag == "article") + (tag == "main")
    if raw_attributes:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        word_sets = (
            {part.lower() for part in _NAME_PART.findall(name)} for name in names
        )
        words = reduce(
            set.union,
            (words for words in word_sets if words.isdisjoint(_STATE_WORDS)),
            set(),
        )
        hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style", "")
        )
        # Skip headings: their ids repeat the heading text, so they are not a boilerplate signal.
        boilerplate_hits = tag not in _HEADING_TAGS and words & (
            _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _INLINE_BOILERPLATE_WORDS
        )
        element.classes = attributes.get("class", "")
        element.furniture |= bool(hidden or boilerplate_hits)
        element.may_wrap |= (
            bool(words & (_CONTENT_WORDS | _WRAPPER_WORDS)) and not hidden
        )
        element.hints += bool(words & _CONTENT_WORDS)
    return element


class _Page:
    """A parsed page: its elements (parents first) and its text blocks as (element, text, link character count)."""

    def __init__(self, html: str):
        self.elements = [_Element("body")]
        self.blocks: list[tuple[_Element, str, int]] = []
        # Stack of (open element, block element that owns its text, whether that text is suppressed).
        self._open = [(self.elements[0], self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._text, self._linked = [], 0
        end = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[end : match.start()])
            end = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(html[end:].removesuffix("<"))
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._text.append(text := unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            self._linked += len(text.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close an element, if open, and its descendants. A misplaced inline end tag never closes a container."""
        while self._open_tags[tag]:
            current_tag = self._open[-1][0].tag
            if current_tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and current_tag not in _PARAGRAPH_TAGS:
                    break
                self._end_block()
            self._open.pop()
            self._open_tags[current_tag] -= 1
            if current_tag == tag:
                break

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        if tag == "a":
            self._close("a")
        elif (
            tag in _BLOCK_TAGS
            and not self._open_tags["button"]
            and not self._open_tags["template"]
        ):
            self._close("p")
        while (block := self._open[-1][1]).tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(block.tag)
        element = _build_element(tag, block, attributes)
        suppressed = self._open[-1][2]
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._note_landmark(element)
        self._open.append(
            (element, element, suppressed)
            if tag in _BLOCK_TAGS
            else (element, block, suppressed or element.furniture)
        )
        self._open_tags[tag] += 1

    def _note_landmark(self, element: _Element) -> None:
        """Clear the boilerplate flag on wrappers around ``<main>`` or an article headline, regardless of name."""
        if element.tag not in ("main", "h1"):
            return
        is_main_content = (
            element.tag == "main"
            or self._open_tags["article"]
            and not self._open_tags["aside"]
        )
        for ancestor in _get_ancestors(element.parent, 16):
            ancestor.furniture &= not (is_main_content or ancestor.may_wrap)


def _get_ancestors(element: _Element | None, limit: int) -> list[_Element]:
    """Return the element and its ancestors, nearest first, up to ``limit`` elements in total."""
    ancestors = []
    while element and len(ancestors) < limit:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _find_enclosing_article(element: _Element | None) -> _Element | None:
    while element and element.tag != "article":
        element = element.parent
    return element


def _is_paragraph(element: _Element) -> bool:
    """Return whether the element counts as a paragraph of its parent rather than as a container."""
    is_single_block_div = (
        element.tag == "div" and element.blocks == 1 and not element.hints
    )
    return (
        is_single_block_div
        or element.tag in _PARAGRAPH_TAGS
        or element.tag in _IN_FLOW_TAGS
    )


def _is_byline(element: _Element, text: str) -> bool:
    """Return whether this is short, non-heading text in a header. Headings and lead paragraphs count as content."""
    is_short_text = (
        element.tag not in _HEADING_TAGS and len(text) <= _PARAGRAPH_CHARACTERS
    )
    return is_short_text and any(
        ancestor.tag == "header" for ancestor in _get_ancestors(element, 2)
    )


def _drop_boilerplate(page: _Page) -> None:
    for element in page.elements[1:]:
        element.furniture |= element.parent.furniture
    page.blocks = [
        block
        for block in page.blocks
        if not block[0].furniture and not _is_byline(*block[:2])
    ]


def _find_first_blocks(
    page: _Page, block_indices: Iterable[int]
) -> dict[_Element, int]:
    """Map each element with text to the first of ``block_indices`` that it contains."""
    first_blocks = {}
    for index in block_indices:
        element = page.blocks[index][0]
        while element and element not in first_blocks:
            first_blocks[element], element = index, element.parent
    return first_blocks


def _find_unmarked_comment_threads(page: _Page) -> Iterator[_Element]:
    """Yield comment threads with no identifying class: trailing "3 comments" sections or lists of authored posts.

    Comments follow the content they refer to, so a section in the middle of body text is treated as content.
    """
    indices = range(len(page.blocks))
    first_blocks = _find_first_blocks(page, indices)
    last_blocks = _find_first_blocks(page, reversed(indices))
    children = defaultdict(list)
    for element in first_blocks:
        if element.parent:
            children[element.parent].append(element)
    long_text_elements = (
        element for element, text, _ in page.blocks if len(text) > _PARAGRAPH_CHARACTERS
    )
    body_text_containers = {
        element.parent for element in long_text_elements if element.tag == "p"
    }

    def has_author_line(post: _Element) -> bool:
        first_element, text, link_chars = page.blocks[first_blocks[post]]
        is_author_line = (
            link_chars > 0
            and first_element.tag not in _HEADING_TAGS
            and len(text) <= _PARAGRAPH_CHARACTERS
        )
        return (
            is_author_line
            and last_blocks[post] > first_blocks[post]
            and post.tag not in ("td", "tr")
        )

    for parent, siblings in children.items():
        in_body_text = parent.parent in body_text_containers
        posts = [post for post in siblings if post.tag not in _HEADING_TAGS]
        if (
            first_blocks[parent]
            and not in_body_text
            and len(posts) > 1
            and all(map(has_author_line, posts))
        ):
            yield parent
        elif not in_body_text or last_blocks[parent] == last_blocks[parent.parent]:
            last_heading_indices = {
                sibling.tag: index
                for index, sibling in enumerate(siblings)
                if sibling.tag in _HEADING_TAGS
            }
            for tag, index in last_heading_indices.items():
                block_index = first_blocks[siblings[index]]
                if (
                    block_index
                    and tag != "h1"
                    and _COMMENT_HEADING.fullmatch(page.blocks[block_index][1])
                ):
                    yield from siblings[index:]


def _score_elements(page: _Page) -> None:
    """Compute text statistics for every element and propagate each paragraph's points to its ancestors."""
    for element, text, link_chars in page.blocks:
        element.blocks += 1
        element.characters += len(text)
        element.linked += link_chars
        element.unlinked_lead += len(text) - 2 * link_chars
    for element in reversed(page.elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked
        element.parent.unlinked_lead += (
            0 if element.is_link_list else element.unlinked_lead
        )
    for element, text, _ in page.blocks:
        comma_count = sum(map(text.count, ",，、،"))
        points = min(len(text) / _SENTENCE_CHARACTERS, 1) * (1 + comma_count) + min(
            len(text) // 100, 3
        )
        containers = (
            ancestor
            for ancestor in _get_ancestors(element, 2 * len(_ANCESTOR_WEIGHTS))
            if not _is_paragraph(ancestor)
        )
        for container, weight in zip(containers, _ANCESTOR_WEIGHTS):
            container.points += points * weight
    headline = next(
        (
            element
            for element in page.elements
            if element.tag == "h1" and element.characters
        ),
        None,
    )
    if article := _find_enclosing_article(headline):
        article.hints += _HEADLINE_HINTS
    elif headline and headline.parent.tag != "body":
        headline.parent.hints += 1


def _find_best_container(page: _Page, headline: _Element | None) -> _Element:
    """Return the top-scoring container, expanded to its enclosing article.

    If the headline's parent has body text of its own, it replaces an earlier candidate that is not in an article.
    """
    best = max(page.elements, key=lambda element: element.score)
    if (
        headline
        and headline.parent.characters - headline.characters > _PARAGRAPH_CHARACTERS
    ):
        best = _find_enclosing_article(best) or max(
            best, headline.parent, key=page.elements.index
        )
    best = _find_enclosing_article(best) or best
    while (
        best.parent
        and best.parent.characters == best.characters
        and best.tag != "article"
    ):
        best.parent.points, best = best.points, best.parent
    return best


def _is_continuation(sibling: _Element, best: _Element) -> bool:
    if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _IN_FLOW_TAGS:
        is_body_text = (
            best.tag != "article" and sibling.characters > _PARAGRAPH_CHARACTERS
        )
        return (
            sibling.tag == "h1" or is_body_text
        ) and sibling.link_density < _SIBLING_LINK_DENSITY
    same_tag_and_classes = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    if (
        same_tag_and_classes
        and best.tag != "article"
        and (best.classes or best.tag == "section")
    ):
        return True
    score = sibling.points * (1 - sibling.link_density)
    return (same_tag_and_classes or best.tag != "article") and score >= max(
        _SIBLING_POINTS, _SIBLING_SHARE * best.score
    )


def _keep_with_siblings(
    best: _Element, siblings: list[_Element], headline: _Element | None
) -> None:
    """Keep the best element, siblings that continue it from the headline onward, and any paragraphs between them."""
    headline_ancestors = _get_ancestors(headline, len(_ANCESTOR_WEIGHTS))
    best_index = siblings.index(best)
    siblings = siblings[
        next(
            (
                index
                for index in range(best_index + 1)
                if siblings[index] in headline_ancestors
            ),
            0,
        ) :
    ]
    for sibling in siblings:
        sibling.kept = sibling is best or _is_continuation(sibling, best)
    if (
        siblings[0] in headline_ancestors
        and siblings[1:2] == [best]
        and best.tag != "article"
    ):
        siblings[0].kept |= siblings[0].link_density < _SIBLING_LINK_DENSITY
    kept_indices = [
        index
        for index, sibling in enumerate(siblings)
        if sibling.kept and sibling.tag != "h1"
    ] or [0]
    for sibling in siblings[kept_indices[0] : kept_indices[-1]]:
        sibling.kept |= sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _IN_FLOW_TAGS


def main_text(html: str | None) -> str:
    """Return the text of the best container and its related siblings, in document order, joined by single spaces."""
    page = _Page((html or "").lstrip("\ufeff"))
    _drop_boilerplate(page)
    for thread in _find_unmarked_comment_threads(page):
        thread.furniture = True
    _drop_boilerplate(page)
    _score_elements(page)
    h1_elements = [
        element
        for element in page.elements
        if element.tag == "h1" and element.characters
    ]
    headline = h1_elements[0] if len(h1_elements) == 1 else None
    best = _find_best_container(page, headline)
    _keep_with_siblings(
        best,
        [element for element in page.elements if element.parent is best.parent],
        headline,
    )
    for element in page.elements:
        element.kept = (
            element.kept or bool(element.parent and element.parent.kept)
        ) and not element.is_link_list
    return " ".join(text for element, text, _ in page.blocks if element.kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the article extracted from the full ``html``) and ``n_chars`` in one pass without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character
    references are decoded and whitespace is collapsed to single spaces. Malformed or truncated markup is parsed on
    a best-effort basis, and ties between containers go to the first. A page that is null, empty or has no article
    yields an empty string. All rows are preserved, including duplicates. Existing ``text`` and ``n_chars`` columns
    are overwritten; other columns are unchanged.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in html_batch.to_pylist()]]

    return with_computed_columns(
        pages, extract_batch, "text string", "html"
    ).withColumn("n_chars", F.length("text").cast("long"))
