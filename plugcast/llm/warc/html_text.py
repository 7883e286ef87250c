"""Extract the title, visible text and links from HTML in linear time. Unclosed elements extend to the end of input."""

import html
import re
from typing import NamedTuple

# Block-level elements, which start a new line in the extracted text.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul"
).split()
_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"<]*"|'[^'<]*')?[^>=]*)*(?:>|\Z)"""

_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template|title)(?=[\s/>]){_ATTRIBUTES}(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(/?[A-Za-z][A-Za-z0-9]*|[!?])({_ATTRIBUTES})")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_TAG_SEPARATORS = {
    f"{slash}{name}": "\0" for name in _BLOCK_TAGS for slash in ("", "/")
}


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def read_page(markup: str) -> Page:
    """Parse an HTML page. The text is the title, then one line per block element; links are unresolved anchor hrefs."""
    parts = _HIDDEN_CONTENT.split(markup.replace("\0", ""))
    titles = (
        content
        for name, content in zip(parts[1::3], parts[2::3])
        if name and name.lower() == "title"
    )
    title = _normalize_text(next(titles, ""))

    parts = _TAG.split("".join(parts[::3]))
    tags = [tag.lower() for tag in parts[1::3]]
    href_matches = (
        _HREF.search(attributes)
        for tag, attributes in zip(tags, parts[2::3])
        if tag == "a"
    )
    links = [html.unescape(match[match.lastindex]) for match in href_matches if match]
    parts[1::3], parts[2::3] = [_TAG_SEPARATORS.get(tag, "") for tag in tags], [
        ""
    ] * len(tags)
    lines = [
        title,
        *(_normalize_text(block) for block in "".join(parts).split("\0") if block),
    ]
    return Page(title or None, "\n".join(filter(None, lines)), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
