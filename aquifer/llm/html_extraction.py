"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weights. Paragraph and container scores are penalized by link density. The highest-scoring
container is selected, along with any siblings that continue its content. Elements marked up as
boilerplate (menus, ads, comments and so on) are excluded from both scoring and output.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from aquifer.llm.tasks import with_text_columns

# HTML tags, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("body head html".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NESTED_CONTENT_TAGS = frozenset("blockquote details dl figure ol ul".split())
PROSE_TAGS = PARAGRAPH_TAGS | NESTED_CONTENT_TAGS | {"table"}

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice "
    "overlay pager pagination paywall popup promo recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# Ignore class names that describe layout, topic or state (has-sidebar, tag-cookies, comments-open),
# and auto-generated names that carry no meaning (ad3f9).
IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled|free)(?!\S))"
    r"|\b[A-Za-z]*+\d++[A-Za-z]\w*"
)
CLASS_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|replies|responses|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)
LEGAL_NOTICE_PATTERN = re.compile(
    r"(?i)©|\(c\) \d|copyright\b|all rights reserved|(we|this (web)?site) uses? cookies"
)
# HTMLParser raises on character references with thousands of digits and on some marked sections.
UNPARSABLE_MARKUP_PATTERN = re.compile(r"&#\d{100,};?|<!\[(?!CDATA\[)")

# Fraction of a paragraph's score added to its parent, grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
SIBLING_SCORE_RATIO = 0.3
MIN_SIBLING_SCORE = 10
MENU_LINK_DENSITY = 0.75

# Down-weight legal notices so they never outscore an article. Notices inside an article are still extracted.
LEGAL_NOTICE_WEIGHT = 0.001

# A form containing at least this fraction of the page's text is treated as a page wrapper.
PAGE_FORM_TEXT_RATIO = 0.9

# Score multipliers for a standalone article element and for a container that starts with the page title.
ARTICLE_FACTOR, TITLE_FACTOR = 3, 2

MAIN_TEXT_SCHEMA = pa.schema({"text": pa.string()})


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column using :func:`extract_main_text`. It is empty if the page is null or has no article."""
    return with_text_columns(pages, html, lambda: _extract_page_texts, MAIN_TEXT_SCHEMA)


def extract_main_text(html: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed.

    Handles malformed markup and arbitrarily deep nesting. Ties go to the first container in the document.
    """
    parser = _PageParser(html)
    blocks = parser.blocks()
    if not blocks:
        return ""
    _compute_text_stats(parser.elements, blocks)
    _propagate_scores(parser.elements, blocks)
    top_candidate = max(parser.elements, key=lambda element: element.score)
    if not top_candidate.score:
        return ""
    selected = _select_article_elements(top_candidate)
    for element in parser.elements:
        if element.parent in selected and not element.is_menu:
            selected.add(element)
    return " ".join(text for element, text, _ in blocks if element in selected)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    style_class: str = ""
    names: frozenset[str] = frozenset()
    # Children that contain non-boilerplate text, in document order.
    parts: list["_Element"] = field(default_factory=list)
    n_articles: int = 0
    is_named_body: bool = False
    in_link: bool = False
    in_article: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    is_titled: bool = False
    all_chars: int = 0
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    small_print_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    # Maximum own_points across this container and its descendants.
    prose_points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def has_few_links(self) -> bool:
        return self.link_density < 1 - MENU_LINK_DENSITY

    @property
    def score(self) -> float:
        # A content keyword doubles only the score of direct paragraphs, because wrappers use these keywords too.
        base_score = self.points + (
            self.own_points
            if self.tag == "main" or self.names & CONTENT_KEYWORDS
            else 0
        )
        is_standalone_article = self.tag == "article" and not self.is_listed
        factor = (ARTICLE_FACTOR if is_standalone_article else 1) * (
            TITLE_FACTOR if self.is_titled else 1
        )
        return factor * base_score * (1 - self.link_density)

    @property
    def is_listed(self) -> bool:
        """Whether this is one of several sibling articles (e.g. teasers or comments), whose scores are not summed."""
        return self.tag == "article" and self.parent.n_articles > 1

    @property
    def is_menu(self) -> bool:
        return (
            self.tag in ("div", "ol", "section", "table", "ul")
            and self.link_density > MENU_LINK_DENSITY
        )

    @property
    def core(self) -> "_Element":
        """The innermost container that contains all of this element's text."""
        node = self
        while (
            node.parts
            and node.parts[0].chars == node.chars
            and node.parts[0].tag not in PARAGRAPH_TAGS
        ):
            node = node.parts[0]
        return node


class _PageParser(HTMLParser):
    """Parse a page into ``elements`` (parents before children) and text nodes."""

    def __init__(self, html: str):
        super().__init__()
        root = _Element("body")
        root.block = root
        self.elements = [root]
        self._current = root
        self._n_open = Counter()
        self._pieces, self._n_breaks = [], 0
        self.feed(
            UNPARSABLE_MARKUP_PATTERN.sub(
                lambda match: "\ufffd" if match[0][0] == "&" else "<!", html
            )
        )
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._n_breaks += 1
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(block.tag)
        elif tag == "a":
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS and tag not in IMPLIED_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._n_breaks += 1
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data):
        element = self._current
        if not element.is_hidden:
            self._pieces.append((self._n_breaks, element, data))
            element.all_chars += len(data.strip())

    def blocks(self) -> list[tuple[_Element, str, int]]:
        """Return the element, text and link character count of each non-boilerplate block."""
        self._mark_furniture()
        blocks = []
        for _, group in groupby(
            (node for node in self._pieces if not node[1].is_furniture), itemgetter(0)
        ):
            text_nodes = list(group)
            if text := " ".join("".join(data for _, _, data in text_nodes).split()):
                link_chars = sum(
                    len(data.strip())
                    for _, element, data in text_nodes
                    if element.in_link
                )
                blocks.append(
                    (text_nodes[0][1].block, text, min(link_chars, len(text)))
                )
        return blocks

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = _Element(
            tag,
            parent,
            parent.block,
            is_hidden=parent.is_hidden or tag in NON_TEXT_TAGS,
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_article = parent.in_article or tag == "article"
        if tag in BLOCK_TAGS:
            element.block = element
        if attributes.keys() - {"href"}:
            element.style_class = attributes.get("class") or ""
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            element.names = frozenset(
                map(
                    str.lower,
                    CLASS_TOKEN_PATTERN.findall(
                        IGNORED_CLASS_PATTERN.sub("", attr_text)
                    ),
                )
            )
            full_names = set(attr_text.lower().split())
            element.is_named_body = (
                bool(full_names & CONTENT_KEYWORDS)
                and not full_names & BOILERPLATE_KEYWORDS
            )
            element.is_hidden |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.is_hidden |= bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        # Avoid false positives: heading ids repeat the heading text, syntax highlighting uses "comment" classes,
        # and an article's header contains its title.
        keyword_hits = (
            set()
            if tag in HEADING_TAGS or self._n_open["pre"]
            else element.names & BOILERPLATE_KEYWORDS
        )
        element.is_furniture = bool(
            (keyword_hits | {tag} & BOILERPLATE_TAGS)
            - ({"header"} if parent.in_article else set())
        )
        self.elements.append(element)
        self._current = element
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            element, self._current = self._current, self._current.parent
            self._n_open[element.tag] -= 1
            self._n_breaks += element.tag in BLOCK_TAGS
            if element.tag == tag:
                return

    def _mark_furniture(self) -> None:
        root, *descendants = self.elements
        seen_with_text = set()
        for _, element, data in self._pieces:
            if data.isspace():
                continue
            section = element.block.parent
            if (
                element.block.tag in HEADING_TAGS - {"h1"}
                and section is not root
                and section not in seen_with_text
            ):
                section.is_furniture |= bool(
                    COMMENTS_HEADING_PATTERN.fullmatch(data.strip())
                )
            while element and element not in seen_with_text:
                seen_with_text.add(element)
                element = element.parent
        for element in reversed(descendants):
            element.parent.all_chars += element.all_chars
            element.parent.holds_title |= element.holds_title or element.tag in (
                "h1",
                "main",
            )
        for element in descendants:
            is_boilerplate = element.is_furniture and not _wraps_article(
                element, root.all_chars
            )
            element.is_furniture = element.parent.is_furniture or is_boilerplate


def _wraps_article(element: _Element, page_chars: int) -> bool:
    """Check whether apparent boilerplate wraps the article, e.g. a page-wide form, unclosed menu or layout class."""
    is_page_form = (
        element.tag == "form" and element.all_chars >= PAGE_FORM_TEXT_RATIO * page_chars
    )
    is_most_of_page = element.all_chars > max(page_chars / 2, 8 * FULL_PARAGRAPH_CHARS)
    return is_most_of_page and (
        element.holds_title or element.is_named_body or is_page_form
    )


def _compute_text_stats(
    elements: list[_Element], blocks: list[tuple[_Element, str, int]]
) -> None:
    """Aggregate text statistics over each element's subtree and record which children contain text."""
    for element, text, link_chars in blocks:
        element.n_blocks += 1
        element.chars += len(text)
        element.link_chars += link_chars
        element.small_print_chars += (
            len(text) if LEGAL_NOTICE_PATTERN.match(text) else 0
        )
    for element in reversed(elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.small_print_chars += element.small_print_chars
    for element in elements[1:]:
        if element.chars:
            element.parent.parts.append(element)
            element.parent.n_articles += element.tag == "article"


def _propagate_scores(
    elements: list[_Element], blocks: list[tuple[_Element, str, int]]
) -> None:
    """Score each block and propagate the score to its ancestors."""
    for element, text, link_chars in blocks:
        n_commas = text.count(",") + text.count("\uff0c") + text.count("\u3001")
        score = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1)
            + min(len(text) / 100, 3)
            + n_commas
        )
        score *= (1 - link_chars / len(text)) * (
            LEGAL_NOTICE_WEIGHT if LEGAL_NOTICE_PATTERN.match(text) else 1
        )
        # Text directly inside a container counts as a paragraph of that container.
        is_paragraph = element.tag in PARAGRAPH_TAGS or (
            element.n_blocks == 1 and element.tag not in ("article", "td")
        )
        ancestor = (element.parent or element) if is_paragraph else element
        ancestor.own_points += score
        ancestor.prose_points = ancestor.own_points
        for weight in ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += weight * score
            if ancestor.is_listed or not (ancestor := ancestor.parent):
                break
    for (title, _, _), (next_element, _, _) in pairwise(blocks):
        if (
            title.tag == "h1"
            and title.parent in (next_element, next_element.parent)
            and not next_element.is_menu
        ):
            title.parent.is_titled = True
    for element in reversed(elements[1:]):
        element.parent.prose_points = max(
            element.parent.prose_points, element.prose_points
        )


def _select_article_elements(candidate: _Element) -> set[_Element]:
    """Select the candidate and its related siblings, moving up a level while they cover all of the parent's text."""
    while True:
        candidate = _expand_container(candidate)
        selected = _collect_siblings(candidate)
        if (
            candidate.tag == "article"
            or not candidate.parent
            or sum(element.chars for element in selected) < candidate.parent.chars
        ):
            return selected
        candidate = candidate.parent


def _expand_container(container: _Element) -> _Element:
    """Expand to the enclosing article element, or else to the prose around nested content and wrappers with no extra text."""
    while container.in_article and container.tag != "article":
        container = container.parent
    while container.tag != "article" and (parent := container.parent):
        is_nested_content = container.tag in NESTED_CONTENT_TAGS and any(
            child.tag == "p" for child in parent.parts
        )
        if parent.chars != container.chars and not is_nested_content:
            break
        container = parent
    return container


def _collect_siblings(candidate: _Element) -> set[_Element]:
    """Return the candidate, the siblings that continue it, the prose between them and the preceding headings."""
    siblings = candidate.parent.parts if candidate.parent else [candidate]
    inner_container = candidate.core
    indices = [
        i
        for i, sibling in enumerate(siblings)
        if sibling is candidate or _is_continuation(sibling, candidate, inner_container)
    ]
    start = indices[0]
    # Include a lead paragraph between a heading and the body, regardless of its length.
    for i in reversed(range(start)):
        sibling = siblings[i]
        is_intro = (
            sibling.tag in (HEADING_TAGS if candidate.tag == "article" else PROSE_TAGS)
            and sibling.has_few_links
        )
        if not is_intro or siblings[start].holds_title or siblings[start].tag == "h1":
            break
        if sibling.tag in HEADING_TAGS:
            start = i
    prose_siblings = (
        element
        for element in siblings[start : indices[-1]]
        if element.tag in PROSE_TAGS and not element.is_menu
    )
    return {*prose_siblings, *(siblings[i] for i in indices)}


def _is_continuation(
    sibling: _Element, candidate: _Element, inner_container: _Element
) -> bool:
    """Check whether a sibling has the same markup as the candidate or its inner container, scores highly, or is prose."""
    # An article element is self-contained by definition.
    if (
        candidate.tag == "article"
        or not sibling.has_few_links
        or sibling.small_print_chars == sibling.chars
    ):
        return False
    is_repeatable = (
        candidate.style_class or candidate.tag == "section" or candidate.n_blocks == 1
    )
    has_same_markup = is_repeatable and (sibling.tag, sibling.style_class) == (
        candidate.tag,
        candidate.style_class,
    )
    has_same_inner_class = (
        inner_container.style_class
        and sibling.core.style_class == inner_container.style_class
    )
    # Compare per-container maximums: a comment thread can score highly in total, but not in any one container.
    has_high_score = sibling.prose_points >= max(
        SIBLING_SCORE_RATIO * candidate.prose_points, MIN_SIBLING_SCORE
    )
    is_prose = sibling.tag == "p" and sibling.chars > 3 * FULL_PARAGRAPH_CHARS
    return (
        bool(has_same_markup or has_same_inner_class or has_high_score or is_prose)
        and sibling.core.n_articles < 2
    )


def _extract_page_texts(pages: list[str]):
    return ((extract_main_text(page),) for page in pages)
