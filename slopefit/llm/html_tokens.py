"""Parse a page into a balanced stream of block tags and text, tolerating malformed HTML."""

import re
from html import unescape
from itertools import groupby

from slopefit.llm.html_names import HEADINGS, element_names, find_boilerplate_markers
from slopefit.llm.wrappers import TEXT, Term, are_similar, merge_repeats, text_term

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")

# Elements that start a new text block, as do custom elements like <site-footer>. All others are
# treated as inline and omitted from the token stream.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements whose content isn't body text.
_CONTROL_TAGS = frozenset(
    {"audio", "button", "canvas", "object", "select", "svg", "video"}
)
# Names that mark an inline element as an ad or hidden content, which is also skipped.
_AD_OR_HIDDEN_MARKERS = frozenset(
    {"ad", "ads", "advert", "advertisement", "hidden", "sponsored"}
)
# Consecutive siblings of these types, or similar containers of the same class, are treated as a
# list up front, without waiting for a mismatch with another page.
_LIST_ITEMS = frozenset({TEXT, "li", "p", "tr"})
# Start tag -> (open elements it implicitly closes, ancestors that limit the search).
_IMPLIED_END_TAGS = {
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# Elements nested deeper than this still separate blocks, but their text is attached to an ancestor.
_MAX_DEPTH = 80


def tag_of(label: str) -> str:
    """Return the tag name from a label, without the class, id and role."""
    return label.partition(" ")[0]


class _PageParser:
    """Builds a page's term tree from its tags and text, inferring missing end tags."""

    def __init__(self, numbered: bool):
        self.numbered = numbered
        self.blocks: list[str] = []
        self.open: list[tuple[str, str, list[Term]]] = [("html", "html", [])]
        self.too_deep = 0
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.muted_by: list[str] = []

    def text(self, raw: str) -> None:
        if self.muted_by:
            return
        decoded = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self.pieces.append(decoded)
        if self.in_link:
            self.link_chars += len(decoded.strip())

    def inline(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not closing
        if closing:
            if self.muted_by[-1:] == [tag]:
                self.muted_by.pop()
        elif (
            tag in _CONTROL_TAGS
            and not attributes.endswith("/")
            or self.muted_by[-1:] == [tag]
        ):
            self.muted_by.append(tag)
        elif tag in ("ins", "span") and not _AD_OR_HIDDEN_MARKERS.isdisjoint(
            element_names(tag, attributes)
        ):
            self.muted_by.append(tag)

    def end_block(self) -> None:
        self.muted_by.clear()
        if not self.pieces:
            return
        if block := " ".join("".join(self.pieces).split()):
            block_indices = (len(self.blocks),) if self.numbered else ()
            self.open[-1][2].append(text_term(block, self.link_chars, block_indices))
            self.blocks.append(block)
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        innermost = self.open[-1][0]
        if (
            innermost == "p"
            or innermost in HEADINGS
            and (tag == "p" or tag in HEADINGS)
        ):
            self.close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self.end(*_IMPLIED_END_TAGS[tag])
        if len(self.open) > _MAX_DEPTH:
            self.too_deep += 1
        else:
            label = (
                " ".join([tag, *element_names(tag, attributes)]) if attributes else tag
            )
            self.open.append((tag, label, []))

    def end(self, tags: set[str], scope_tags: set[str] | tuple = ()) -> None:
        if self.too_deep:
            self.too_deep -= 1
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.close_from(depth)
                return
            if self.open[depth][0] in scope_tags:
                return

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            _, label, children = self.open.pop()
            if children:
                self.open[-1][2].append(_build_element(label, children))


def _build_element(label: str, children: list[Term]) -> Term:
    if len(children) == 1:
        return Term(label, tuple(children))
    body = []
    for child_label, group in groupby(children, lambda child: child.label):
        siblings = list(group)
        is_list = (
            tag_of(child_label) in _LIST_ITEMS
            or child_label != tag_of(child_label)
            and are_similar(siblings[1:], siblings[:-1])
        )
        body += [merge_repeats(siblings)] if is_list else siblings
    return Term(label, tuple(body))


def parse_page(html: str, numbered: bool = False) -> tuple[Term, list[str]]:
    """Return the wrapper expression matching this page and its decoded, trimmed text blocks.

    Scripts, styles, comments and elements without text are dropped. With `numbered`, each text
    term records the indices of its blocks.
    """
    parser, offset = _PageParser(numbered), 0
    for token in _TOKEN_PATTERN.finditer(html):
        start, end = token.span()
        if start > offset:
            parser.text(html[offset:start])
        offset = end
        _, closing, tag, attributes = token.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS or "-" in tag and find_boilerplate_markers(tag):
            parser.end_block()
            if closing:
                parser.end({tag})
            else:
                parser.start(tag, attributes)
        elif tag in _LINE_BREAK_TAGS:
            parser.end_block()
        elif tag:
            parser.inline(tag, bool(closing), attributes)
    parser.text(html[offset:])
    parser.end_block()
    parser.close_from(1)
    return _build_element("html", parser.open[0][2]), parser.blocks
