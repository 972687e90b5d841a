"""Tokenize HTML into tags and text in worst-case linear time.

As in a browser, an unclosed tag, quote or comment consumes the rest of the page. Python's built-in parser rescans the
remaining input for each one, so a single malformed page could stall a task.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""
    <!(?=--) .*? (?: --> | \Z )
    | <(?P<slash> /? ) (?P<name> [A-Za-z] [^\s/>]*+ ) (?P<rest> (?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+ ) >?
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""", re.ASCII
)

# End-tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_ENDS = {
    name: re.compile(rf"(?ai)</{name}[\s/>]|\Z")
    for name in ("script", "style", "textarea", "title")
}

# Suffixes of a self-closing tag. Any other trailing slash is part of an unquoted attribute value.
SELF_CLOSING_ENDS = ("/", " /", '"/', "'/")

# Keep at most eight digits: that already exceeds the Unicode range, and int() rejects several thousand digits.
DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokenize_markup(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield lowercased tags and the decoded text between them, skipping comments, declarations and raw text."""
    pos = 0
    while match := MARKUP.search(html, pos):
        yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        name = (match["name"] or "").lower()
        if match["slash"]:
            yield EndTag(name)
        elif name:
            yield StartTag(
                name,
                {
                    key.lower(): value.strip("\"'")
                    for key, value in ATTRIBUTE.findall(match["rest"])
                },
            )
            if match["rest"][-2:] in SELF_CLOSING_ENDS:
                yield EndTag(name)
            elif name in RAW_TEXT_ENDS:
                pos = RAW_TEXT_ENDS[name].search(html, pos).start()
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    return unescape(DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
