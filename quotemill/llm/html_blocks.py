"""Split an HTML page into text blocks, each annotated with the context of its enclosing elements."""

import re
from collections import Counter
from typing import NamedTuple

from quotemill.llm.html_tokens import END, START, tokenize_html

# HTML tags grouped by their role in a page.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset(("div", "section", "td"))
_PARAGRAPH_CLOSING_TAGS = (
    _LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | {"article", "blockquote", "main", "ol", "pre", "table", "ul"}
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
# Keywords in a class, id or role that indicate boilerplate, with an optional suffix such as "bar" or "box".
_BOILERPLATE_NAME = re.compile(
    """(ad|adsbygoogle|advert|advertisement|advertising|alert|alertdialog|banner|breadcrumb|comment|complementary
    |consent|contentinfo|cookie|copyright|dialog|disqus|foot|footer|gdpr|masthead|menu|modal|nav|navigation|newsletter
    |notice|pager|pagination|popup|promo|recommended|related|replies|reply|search|share|sharing|side|signup|social
    |sponsor|sponsored|subscribe|toolbar|topbar|widget)(s|area|bar|block|box|list|slot|wrap)?""",
    re.VERBOSE,
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Class name prefixes that describe an element's state or topic, as in "has-sidebar" or "tag-social".
_MODIFIERS = frozenset("category has is layout no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementContext(NamedTuple):
    """Context inherited from open elements. ``article`` and ``furniture`` (boilerplate) are the innermost such element's ID, or 0."""

    unseen: bool = False
    link: bool = False
    heading: str = ""
    main: bool = False
    article: int = 0
    furniture: int = 0


class TextBlock(NamedTuple):
    number: int
    text: str
    link_chars: int
    context: ElementContext


def parse_text_blocks(html: str) -> tuple[list[TextBlock], list[range]]:
    """Return the visible blocks in document order, and each layout element's block range, innermost first.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    for token_type, value, attributes in tokenize_html(html):
        if token_type == START:
            parser.start_element(value, attributes)
        elif token_type == END:
            parser.end_element(value)
        else:
            parser.add_text(value)
    parser.end_block()
    return parser.blocks, parser.containers


class _Element(NamedTuple):
    """An open element. ``block_tag`` is its own tag or, for an inline element, the enclosing block's tag."""

    tag: str
    block_tag: str
    first_block: int
    context: ElementContext


class _BlockParser:
    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.containers: list[range] = []
        self._open = [_Element("", "", 0, ElementContext())]
        self._open_counts = Counter()
        self._pieces: list[tuple[str, ElementContext]] = []
        self._opened, self._after_break = 0, False

    def start_element(self, tag: str, attributes: dict) -> None:
        if tag in _SIBLING_CLOSED_TAGS and tag in self._open[-1][:2]:
            self.end_element(tag)
        elif self._open[-1].block_tag == "p" and tag in _PARAGRAPH_CLOSING_TAGS:
            self.end_element("p")
        if tag == "br" and not self._after_break:
            self.add_text(" ")
            self._after_break = True
            return
        self._opened += 1
        context = _child_context(self._open[-1].context, tag, attributes, self._opened)
        if tag not in _INLINE_TAGS and not context.unseen:
            self.end_block()
        if tag not in _VOID_TAGS:
            block_tag = self._open[-1].block_tag if tag in _INLINE_TAGS else tag
            self._open.append(_Element(tag, block_tag, len(self.blocks), context))
            self._open_counts[tag] += 1

    def end_element(self, tag: str) -> None:
        closed = []
        while self._open_counts[tag] and (not closed or closed[-1].tag != tag):
            closed.append(self._open.pop())
            self._open_counts[closed[-1].tag] -= 1
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and not (closed or self._open)[-1].context.unseen
        ):
            self.end_block()
        self.containers += [
            range(element.first_block, len(self.blocks))
            for element in closed
            if element.tag in _LAYOUT_TAGS
        ]

    def add_text(self, data: str) -> None:
        if not (context := self._open[-1].context).unseen:
            self._pieces.append((data, context))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            link_chars = sum(
                len(" ".join(data.split()))
                for data, context in fragments
                if context.link
            )
            _, context = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            self.blocks.append(TextBlock(len(self.blocks), text, link_chars, context))


def _child_context(
    context: ElementContext, tag: str, attributes: dict, element_id: int
) -> ElementContext:
    """Derive the context inside an element from its parent's context, its tag and its attributes."""
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        return context._replace(unseen=True)
    if tag == "a":
        return context._replace(link="href" in attributes)
    if tag in ("html", "body"):
        return context
    if tag in _HEADING_TAGS:
        context = context._replace(heading=tag)
    keywords = _attribute_keywords(attributes)
    if tag == "main" or attributes.get("role") == "main":
        return context._replace(main=True, furniture=0)
    # A header inside the content holds its title, while a nested article is treated as a user comment.
    has_boilerplate_name = tag not in _HEADING_TAGS and any(
        map(_BOILERPLATE_NAME.fullmatch, keywords)
    )
    is_content_header = (
        context.article or context.main or keywords & _CONTENT_NAMES - {"main"}
    )
    if tag == "header" or "header" in keywords and tag not in _HEADING_TAGS:
        is_boilerplate = not is_content_header or has_boilerplate_name
    else:
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_name
            or tag == "article"
            and context.article
        )
    if is_boilerplate:
        return context._replace(furniture=element_id)
    return context._replace(article=element_id) if tag == "article" else context


def _attribute_keywords(attributes: dict) -> set[str]:
    names = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).split()
        if attributes
        else ()
    )
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if _MODIFIERS.isdisjoint(words[:-1])
        for word in words
    }
