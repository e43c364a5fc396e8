"""Identify the slots of a site wrapper that contain a page's article.

The wrapper tracks which content is constant across the site, each slot's average text length and
link density, and which parts are record lists. This lets a short article outrank long comments on
the same page. Markup that identifies navigation and similar boilerplate is also used, which helps
on sites with few known pages.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from slopefit.llm.html_names import HEADINGS, find_boilerplate_markers
from slopefit.llm.html_tokens import tag_of
from slopefit.llm.wrappers import GROUP, TEXT, Term

# Tags that typically hold the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SECONDARY_CONTENT_WORDS = frozenset(
    "aside comment comments related replies reply".split()
)
_ARTICLE_WORDS = frozenset("article entry main post story".split())
_CONTAINERS = frozenset("article center div form html main section td".split())
_HEADLINE_WORDS = frozenset("h2 headline title".split())
_WORD = re.compile(r"[a-z0-9]+")

# Captions that introduce reader comments, related articles or ads. Matched against the full text.
_TRAILING_SECTION_CAPTION = re.compile(
    r"(\d+ |no |readers?'? |user )?(comments?|repl(y|ies))( \(\d+\))?:?|\d+ responses?"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    r"(?i)ads?|advert(isement)?s?|sponsored( content| links?)?"
)

# A slot is template content if its distinct texts appear on at least this many pages on average.
# The current page counts twice if it was also used to infer the wrapper.
_MIN_TEMPLATE_PAGES = 4
# Minimum body length, relative to the longest body, near the headline or in an article element.
_MIN_PROSE_RATIO = 0.25


@dataclass(eq=False)
class _Part:
    """A wrapper term populated by the page. `chars` and `link_chars` are per-page site averages."""

    term: Term
    tag: str
    children: list["_Part"]
    chars: float
    link_chars: float

    def paths(self, ancestors: tuple = ()) -> Iterator[tuple["_Part", ...]]:
        """Yield the path to this part and to each descendant, in document order."""
        path = (*ancestors, self)
        yield path
        for child in self.children:
            yield from child.paths(path)

    def elements(self) -> Iterator["_Part"]:
        """Yield the child elements, flattening the wrapper's group nodes."""
        for child in self.children:
            yield from child.elements() if child.tag == GROUP else [child]

    def blocks(self) -> list[int]:
        return [block for path in self.paths() for block in path[-1].term.blocks]

    def words(self) -> set[str]:
        """Return the tokens in the element's label, including its tag."""
        return set() if self.tag == GROUP else set(_WORD.findall(self.term.label))

    def is_linked(self) -> bool:
        return 2 * self.link_chars > self.chars

    def is_varying_line(self) -> bool:
        """Check whether this element contains only a single text that varies across pages."""
        first, *others = self.children or [self]
        return not others and first.term.pages > 1 and first.term.variety() > 1

    def has(self, *tags: str) -> bool:
        return self.tag in tags or any(child.has(*tags) for child in self.children)

    def is_container(self) -> bool:
        """Check whether this is a container. Repeated text-only elements count as paragraphs."""
        is_paragraph = self.term.repeated and [
            term.label for term in self.term.body
        ] == [TEXT]
        return self.tag in _CONTAINERS and not is_paragraph

    def prose(self) -> float:
        """Return the length of non-link text, excluding headlines and nested containers."""
        if self.tag == TEXT:
            return self.chars - self.link_chars
        prose_children = (
            child
            for child in self.children
            if child.tag != "h1" and not child.is_container()
        )
        return sum(child.prose() for child in prose_children)


_Path = tuple[_Part, ...]


def _with_children(term: Term, children: list[_Part | None]) -> _Part | None:
    if not (non_empty := [child for child in children if child]):
        return None
    char_counts = sum(child.chars for child in non_empty), sum(
        child.link_chars for child in non_empty
    )
    return _Part(term, tag_of(term.label), non_empty, *char_counts)


def _prune_empty_slots(term: Term) -> _Part | None:
    if term.blocks:
        return _Part(
            term, TEXT, [], term.chars / term.pages, term.link_chars / term.pages
        )
    return _with_children(term, [_prune_empty_slots(child) for child in term.body])


def _may_enclose_article(part: _Part, markers: set[str]) -> bool:
    """Check whether a part marked as boilerplate may still contain the article.

    Some layouts wrap the whole page in a form, or in a class such as "sidebar-left".
    """
    if markers == {"form"}:
        return part.has("h1", "p")
    if markers == {"sidebar"} and any(
        "content" in child.words() for child in part.elements()
    ):
        return part.has("h1", "h2", "main", "article")
    return (
        part.has("h1", "main")
        or markers.isdisjoint(_SECONDARY_CONTENT_WORDS)
        and part.has("article")
    )


def _find_page_headline(header: _Part) -> _Part | None:
    """Return the header's first `h1` that varies across pages, which excludes the site name."""
    descendants = (path[-1] for path in header.paths())
    return next(
        (part for part in descendants if part.tag == "h1" and part.is_varying_line()),
        None,
    )


def _remove_boilerplate(
    part: _Part, enclosing_chars: float, in_article: bool = False
) -> _Part | None:
    """Remove parts marked up as menus, ads or other boilerplate, unless they wrap the article."""
    if part.tag == TEXT:
        return part
    if part.tag != GROUP:
        in_article = in_article or not part.words().isdisjoint(_ARTICLE_WORDS)
        markers = (
            find_boilerplate_markers(part.term.label) | {part.tag} & _BOILERPLATE_TAGS
        )
        if in_article and markers == {"header"} and part.has(*HEADINGS):
            markers = set()
        if markers and not (
            part.chars > enclosing_chars and _may_enclose_article(part, markers)
        ):
            return _find_page_headline(part) if markers == {"header"} else None
        if "hidden" in part.term.label.split():
            return None
    cleaned_children = [
        _remove_boilerplate(child, enclosing_chars, in_article)
        for child in part.children
    ]
    return _with_children(part.term, cleaned_children)


def _remove_captioned_boilerplate(
    part: _Part, texts: Sequence[str], page_chars: float
) -> _Part | None:
    """Remove sections whose first line identifies them as comments, related articles or ads."""

    def has_boilerplate_caption(element: _Part) -> bool:
        if (
            element.tag not in ("div", "section")
            or len(caption_blocks := element.children[0].blocks()) > 1
        ):
            return False
        if _ADVERT_CAPTION.fullmatch(texts[caption_blocks[0]]):
            return element.chars < _MIN_PROSE_RATIO * page_chars
        is_titled_section = (
            element.children[0].tag in HEADINGS and not element.term.repeated
        )
        return is_titled_section and bool(
            _TRAILING_SECTION_CAPTION.fullmatch(texts[caption_blocks[0]])
        )

    if part.tag == TEXT:
        return part
    content_children = (
        child
        for child in part.children
        if not has_boilerplate_caption(child) or child.has("h1")
    )
    return _with_children(
        part.term,
        [
            _remove_captioned_boilerplate(child, texts, page_chars)
            for child in content_children
        ],
    )


def _remove_template_slots(
    part: _Part, site_pages: int, articles: float
) -> _Part | None:
    """Remove slots with few distinct texts relative to the site's number of `articles`."""

    def is_template_slot(slot: Term) -> bool:
        # A plain paragraph or heading found on few pages may just come from a duplicated article.
        is_plain = part.term.label == part.tag and part.tag not in _CONTAINERS
        if is_plain and 2 * slot.pages <= site_pages:
            return False
        effective_pages = (
            slot.pages if slot.variety() == 1 else min(slot.pages, articles)
        )
        return _MIN_TEMPLATE_PAGES * slot.variety() <= effective_pages

    def prune_child(child: _Part) -> _Part | None:
        if child.tag == TEXT:
            return None if is_template_slot(child.term) else child
        is_headline = (part.tag, child.tag) == ("article", "h1")
        return (
            child
            if is_headline
            else _remove_template_slots(child, site_pages, articles)
        )

    return _with_children(part.term, list(map(prune_child, part.children)))


def _has_article_text(part: _Part) -> bool:
    """Check whether an `article` element in this subtree contains more than a headline."""
    if part.tag == "article":
        return any(child.tag != "h1" for child in part.children)
    return any(map(_has_article_text, part.children))


def _strip_site_template(page: _Part) -> _Part:
    """Remove template text from the page, unless the site only has duplicates of one article."""
    longest_text = max(
        (path[-1] for path in page.paths() if path[-1].tag == TEXT), key=_Part.prose
    )
    stripped_page = _remove_template_slots(
        page, page.term.pages, articles=longest_text.term.variety()
    )
    if (
        not stripped_page
        or _has_article_text(page)
        and not _has_article_text(stripped_page)
    ):
        return page
    return stripped_page


def _body_length(path: _Path) -> float:
    """Return a container's prose length per instance, so that comment lengths aren't summed."""
    container = path[-1]
    if not container.is_container():
        return -1
    return container.prose() * container.term.pages / container.term.instances


def _find_headlines(paths: list[_Path]) -> list[_Path]:
    """Return the first `h1`, preferring one in an `article`, or else all fallback headlines."""
    h1_paths = [path for path in paths if path[-1].tag == "h1"]
    article_h1_paths = [
        path for path in h1_paths if any(part.tag == "article" for part in path)
    ]
    fallback_paths = (
        path for path in paths if not _HEADLINE_WORDS.isdisjoint(path[-1].words())
    )
    return (article_h1_paths + h1_paths)[:1] or [
        path
        for path in fallback_paths
        if path[-1].is_varying_line() and not path[-1].is_linked()
    ]


def _find_article(paths: list[_Path]) -> tuple[_Path, _Path]:
    """Return the paths to the article's headline and body.

    The body is the container with the most prose in the highest-priority scope that has enough.
    """
    body_lengths = {path: _body_length(path) for path in paths}
    longest_by_scope: dict[_Part, _Path] = {}
    for path in sorted(paths, key=body_lengths.get, reverse=True):
        for part in path:
            longest_by_scope.setdefault(part, path)
    longest_body = longest_by_scope[paths[0][0]]
    articles = [path[-1] for path in paths if path[-1].tag == "article"]
    articles.sort(key=lambda article: article.link_chars - article.chars)

    def has_enough_prose(scope: _Part) -> bool:
        return (
            body_lengths[longest_by_scope[scope]]
            >= _MIN_PROSE_RATIO * body_lengths[longest_body]
        )

    fallback_body = next(
        (
            longest_by_scope[article]
            for article in articles
            if has_enough_prose(article)
        ),
        longest_body,
    )

    def find_nearest_body(headline: _Path) -> _Path:
        for scope in reversed(headline[1:]):
            if (
                has_enough_prose(scope)
                or scope.tag == "article"
                and headline[-1].tag == "h1"
            ):
                return longest_by_scope[scope]
        return fallback_body

    positions = {path: index for index, path in enumerate(paths)}

    def count_common_ancestors(headline: _Path) -> int:
        return len({*find_nearest_body(headline)} & {*headline[1:]})

    def score_headline(headline: _Path) -> tuple[float, bool, int]:
        body = find_nearest_body(headline)
        return (
            body_lengths[body],
            positions[headline] <= positions[body] + 1,
            count_common_ancestors(headline),
        )

    # Unlike an `h1`, a fallback headline must share a non-root ancestor with the body.
    headlines = [
        path
        for path in _find_headlines(paths)
        if path[-1].tag == "h1" or count_common_ancestors(path)
    ]
    headline = max(headlines, key=score_headline, default=())
    return headline, find_nearest_body(headline)


def _is_continuation(part: _Part, container: _Part) -> bool:
    """Check whether a sibling of the main container holds more of the article's paragraphs."""
    paragraph_terms = (
        term for term in part.term.body if term.label == "p" and term.repeated
    )
    prose_chars = (
        sum(
            text.chars - text.link_chars
            for term in paragraph_terms
            for text in term.body
        )
        / part.term.pages
    )
    return not part.term.repeated and prose_chars > _MIN_PROSE_RATIO * container.prose()


def _expand_to_article(body: _Path, headline: _Path) -> list[_Part]:
    """Expand the selection from the main container to the whole article."""
    *ancestors, container = (part for part in body if part.tag != GROUP)
    if articles := [part for part in body if part.tag == "article"]:
        return articles[:1]
    if not ancestors:
        # The article is directly under the root, so leading and trailing containers are boilerplate.
        parts = list(container.elements())
        non_container_indices = [
            index for index, part in enumerate(parts) if part.tag not in _CONTAINERS
        ]
        has_paragraphs = any(part.tag == "p" for part in parts)
        return (
            parts[non_container_indices[0] : non_container_indices[-1] + 1]
            if has_paragraphs
            else [container]
        )
    if container in headline:
        return [container]
    if container.term.repeated or container.tag == "section":
        return [ancestors[-1]]
    is_named = container.term.label != container.tag
    first_sibling_term = ancestors[-1].term.body[0]
    follows_headline = len(ancestors) > 1 and any(
        part.term is first_sibling_term for part in headline
    )
    return [
        part
        for part in ancestors[-1].elements()
        if part is container
        or (is_named and part.term.label == container.term.label)
        or (follows_headline and _is_continuation(part, container))
    ]


def _is_record_list(part: _Part) -> bool:
    """Check whether a part is, or mostly contains, repeated multi-field records (e.g. comments)."""
    num_instances = part.term.instances
    is_record_element = (
        part.tag in ("article", "div") or part.tag == "li" and part.has("div")
    )
    has_multiple_fields = (
        sum(min(field.instances, num_instances) for field in part.term.body)
        > num_instances
    )
    if is_record_element and part.term.repeated and has_multiple_fields:
        return not part.has("h2", "h3", "figcaption")
    return any(
        2 * child.chars > part.chars and _is_record_list(child)
        for child in part.children
    )


def _iter_content_blocks(part: _Part, protected: set[_Part]) -> Iterator[int]:
    """Yield the block indices in an article part, skipping link lists and record lists."""
    if part not in protected and part.tag not in HEADINGS:
        if part.is_linked() or _is_record_list(part):
            return
    if part.tag in HEADINGS or part.tag == "table" and part not in protected:
        yield from part.blocks()
        return
    yield from part.term.blocks
    for child in part.children:
        yield from _iter_content_blocks(child, protected)


def _extract_content(aligned_wrapper: Term, texts: Sequence[str]) -> _Part | None:
    """Build the page's content tree, excluding boilerplate identified by markup or captions."""
    page = _prune_empty_slots(aligned_wrapper)
    page = page and _remove_boilerplate(page, enclosing_chars=0)
    page = page and _remove_captioned_boilerplate(page, texts, page.chars)
    # Second pass: a part that really wraps the article must hold most of the remaining text.
    return page and _remove_boilerplate(page, enclosing_chars=page.chars / 2)


def body_labels(aligned_wrapper: Term, texts: Sequence[str]) -> list[str]:
    """Return the element labels on the path to the article's main container, excluding the root."""
    page = _extract_content(aligned_wrapper, texts)
    if not page:
        return []
    _, body = _find_article(list(_strip_site_template(page).paths()))
    return [part.term.label for part in body[1:] if part.tag != GROUP]


def article_blocks(aligned_wrapper: Term, texts: Sequence[str]) -> list[int]:
    """Return the indices of the article's blocks in `texts`, given a wrapper aligned to the page.

    The article is the `article` element around the container with the most prose. If there is none,
    it is that container plus any siblings that continue it. The headline is the first
    non-boilerplate `h1`, falling back to the closest page-specific `h2` or title that precedes the
    longest body.
    """
    page = _extract_content(aligned_wrapper, texts)
    if not page:
        return []
    headline, body = _find_article(list(_strip_site_template(page).paths()))
    parts = [*_expand_to_article(body, headline), *headline[-1:]]
    protected = {*body, *headline}
    content_blocks = {
        block for part in parts for block in _iter_content_blocks(part, protected)
    }
    # Ads are injected by scripts, so often only the caption appears between the paragraphs.
    headline_blocks = {block for part in headline[-1:] for block in part.blocks()}
    return sorted(
        index
        for index in content_blocks
        if index in headline_blocks or texts[index].lower() != "advertisement"
    )
