"""Tokenize HTML into tags and text in linear time, even when the markup is malformed."""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = "start", "end", "text"

# Once entered, every branch matches, consuming the rest of the input if necessary, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?: [^>=/]++ | /(?!>) | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+) )*+)
        (?P<ending>/?>|\Z)
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in ("script", "style")
}
# Truncate long numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield each token's type, its lowercase tag name or decoded text, and its attributes (start tags only).

    Comments, declarations, and script and style contents are skipped. As in a browser, any of these or a tag
    consumes the rest of the input if left unterminated. ``<tag/>`` yields both a start and an end token.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if pos < match.start():
            yield TEXT, _decode_entities(html[pos : match.start()]), {}
        pos = match.end()
        closing, tag, attributes, terminator = match.groups()
        if not terminator:
            continue
        tag = tag.lower()
        if not closing:
            yield START, tag, {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
        if closing or terminator == "/>":
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    if pos < len(html):
        yield TEXT, _decode_entities(html[pos:]), {}


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
