"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites" (2001). Each page starts as an expression that matches only itself. Aligning two
expressions produces one that matches both. Text mismatches become slots. Tag mismatches become
repeated groups if the extra terms resemble their neighbours, and optional groups otherwise.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from operator import add
from typing import NamedTuple

from xxhash import xxh3_64_intdigest, xxh32_intdigest

TEXT = "#text"
GROUP = "#group"

# Path ID of the root element, which is present on every page.
ROOT = 0

_MAX_REPEAT_PERIOD = 4
_MAX_DIGESTS = 16

# Alignment score for two elements that have only their label in common.
_SAME_LABEL_SCORE = 0.1

# Sibling lists whose score matrix would exceed this size are aligned greedily.
_MAX_ALIGNMENT_CELLS = 10_000

_CountFn = Callable[[int, int], int]


class Term(NamedTuple):
    """A text block, an element with its `body`, or a group of consecutive terms.

    A term also aggregates match statistics: the number of `pages` and `instances` and, for text,
    the total `chars` and `link_chars` and the k smallest hashes of its values (`digests`).
    `blocks` holds the indices of the current page's text blocks that match this term.
    """

    label: str
    body: tuple["Term", ...] = ()
    chars: int = 0
    link_chars: int = 0
    digests: tuple[int, ...] = ()
    blocks: tuple[int, ...] = ()
    pages: int = 1
    instances: int = 1
    optional: bool = False
    repeated: bool = False

    def variety(self) -> float:
        """Count distinct matched texts, using a k-minimum-values estimate at high cardinality."""
        if len(self.digests) < _MAX_DIGESTS:
            return len(self.digests)
        return (_MAX_DIGESTS - 1) * 2**32 / self.digests[-1]


def text_term(text: str, link_chars: int, blocks: tuple[int, ...]) -> Term:
    """Create a term for a single text block."""
    digest = xxh32_intdigest(text.encode())
    return Term(TEXT, (), len(text), min(link_chars, len(text)), (digest,), blocks)


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _similarity(one: Term, other: Term) -> float:
    """Return 0 if the labels differ, else a score up to 1 from child overlap and the first child."""
    if one.label != other.label:
        return 0
    labels_a = set(_labels(one.body))
    labels_b = set(_labels(other.body))
    if labels_a == labels_b:
        return 1
    same_first_label = _labels(one.body[:1]) == _labels(other.body[:1])
    return max(
        (len(labels_a & labels_b) / len(labels_a | labels_b) + same_first_label) / 2,
        _SAME_LABEL_SCORE,
    )


def are_similar(left: Sequence[Term], right: Sequence[Term]) -> bool:
    """Return whether two term sequences could be instances of the same group."""
    return len(left) == len(right) and all(
        _similarity(*pair) > 0.5 for pair in zip(left, right)
    )


def _group(terms: Sequence[Term]) -> Term:
    """Wrap consecutive terms in a group. A single term is returned unchanged."""
    if len(terms) == 1:
        return terms[0]
    label = " ".join([GROUP, *_labels(terms)])
    return Term(label, tuple(terms), pages=terms[0].pages, instances=terms[0].instances)


def _regroup(terms: Sequence[Term], reference_terms: Sequence[Term]) -> Sequence[Term]:
    """Apply the groups in `reference_terms` to `terms` so that a single instance can match them."""
    for group in (other for other in reference_terms if other.label.startswith(GROUP)):
        labels, grouped, pos = _labels(group.body), [], 0
        while pos < len(terms):
            size = (
                len(labels) if _labels(terms[pos : pos + len(labels)]) == labels else 1
            )
            grouped.append(_group(terms[pos : pos + size]))
            pos += size
        terms = grouped
    return terms


def _greedy_matches(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[int, int]]:
    labels, pos = _labels(left), 0
    last_index_by_label = {label: i for i, label in enumerate(labels)}
    for j, term in enumerate(right):
        if last_index_by_label.get(term.label, -1) >= pos:
            pos = labels.index(term.label, pos) + 1
            yield pos - 1, j


def _best_matches(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[int, int]]:
    """Yield, in order, the index pairs of the alignment that maximizes total similarity."""
    similarity = [[_similarity(one, other) for other in right] for one in left]
    dp = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            dp[i][j] = max(
                similarity[i][j] + dp[i + 1][j + 1], dp[i + 1][j], dp[i][j + 1]
            )
    i = j = 0
    while dp[i][j]:
        if similarity[i][j] and dp[i][j] == similarity[i][j] + dp[i + 1][j + 1]:
            yield i, j
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1


def merge_repeats(repeats: Sequence[Term]) -> Term:
    """Merge consecutive terms into one repeated term, using divide and conquer on long runs."""
    if len(repeats) == 1:
        return repeats[0]
    mid = len(repeats) // 2
    parts = (
        [merge_repeats(repeats[:mid]), merge_repeats(repeats[mid:])]
        if mid > 16
        else repeats
    )
    return reduce(partial(generalize, count_pages=max), parts)._replace(repeated=True)


class _AlignmentColumn(NamedTuple):
    """An alignment position: its term and, if unmatched, the side it came from."""

    term: Term
    only_in: str | None = None

    def settled(self) -> Term:
        return self.term._replace(optional=True) if self.only_in else self.term


def _merge_columns(columns: Sequence[_AlignmentColumn]) -> _AlignmentColumn:
    if len({column.only_in for column in columns}) == 1:
        return _AlignmentColumn(
            _group([column.term for column in columns]), columns[0].only_in
        )
    return _AlignmentColumn(_group([column.settled() for column in columns]))


def _collapse_tandem_repeats(
    columns: list[_AlignmentColumn], period: int
) -> Iterator[_AlignmentColumn]:
    """Collapse each run of similar segments into a repeated group if it has an unmatched term."""
    terms, start = [column.term for column in columns], 0
    while start < len(terms):
        end = start + period
        while are_similar(terms[start : start + period], terms[end : end + period]):
            end += period
        if end == start + period:
            end = start + 1
            yield columns[start]
        elif not any(column.only_in for column in columns[start:end]):
            yield from columns[start:end]
        else:
            repeats = [
                _merge_columns(part).settled()
                for part in batched(columns[start:end], period)
            ]
            is_optional = all(repeat.optional for repeat in repeats)
            yield _AlignmentColumn(
                merge_repeats(repeats)._replace(optional=is_optional)
            )
        start = end


def _align(
    left: Sequence[Term], right: Sequence[Term], count_pages: _CountFn
) -> tuple[Term, ...]:
    labels = _labels(left)
    if labels == _labels(right) and (
        len(set(labels)) == len(labels) or are_similar(left, right)
    ):
        return tuple(
            [generalize(one, other, count_pages) for one, other in zip(left, right)]
        )
    left, right = _regroup(left, right), _regroup(right, left)
    matcher = (
        _best_matches
        if len(left) * len(right) <= _MAX_ALIGNMENT_CELLS
        else _greedy_matches
    )
    columns, next_i, next_j = [], 0, 0
    for i, j in [*matcher(left, right), (len(left), len(right))]:
        columns += [_AlignmentColumn(term, "left") for term in left[next_i:i]]
        columns += [_AlignmentColumn(term, "right") for term in right[next_j:j]]
        if i < len(left):
            columns.append(_AlignmentColumn(generalize(left[i], right[j], count_pages)))
        next_i, next_j = i + 1, j + 1
    for period in range(1, _MAX_REPEAT_PERIOD + 1):
        columns = list(_collapse_tandem_repeats(columns, period))
    return tuple(column.settled() for column in columns)


def generalize(one: Term, other: Term, count_pages: _CountFn = add) -> Term:
    """Merge two expressions with the same label into one that matches everything either does."""
    return Term(
        one.label,
        _align(one.body, other.body, count_pages) if one.body or other.body else (),
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        tuple(sorted({*one.digests, *other.digests})[:_MAX_DIGESTS]),
        one.blocks + other.blocks,
        count_pages(one.pages, other.pages),
        one.instances + other.instances,
        one.optional or other.optional,
        one.repeated or other.repeated,
    )


def term_count(term: Term) -> int:
    """Count the terms in an expression tree."""
    return 1 + sum(map(term_count, term.body))


def place_within(parent: int, label: str) -> int:
    """Hash an element's label path into a path ID. Only terms with the same path ID can align."""
    return xxh3_64_intdigest(label.encode(), parent) >> 1


def iter_path_ids(term: Term, path_id: int = ROOT) -> Iterator[int]:
    """Yield the path IDs of an expression's elements, possibly with duplicates."""
    yield path_id
    for child in term.body:
        if child.label.startswith(GROUP):
            yield from iter_path_ids(child, path_id)
        elif child.label != TEXT:
            yield from iter_path_ids(child, place_within(path_id, child.label))


def pattern(term: Term) -> str:
    """Format an expression for display, with `#fixed` for constant text and `#slot` otherwise."""
    if term.label == TEXT:
        inner = "#slot" if len(term.digests) > 1 else "#fixed"
    else:
        inner = "".join(map(pattern, term.body))
        inner = inner if term.label.startswith(GROUP) else f"<{term.label}>{inner}</>"
    quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper as nested JSON arrays of term fields."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialize a wrapper produced by `to_json`."""

    def build_term(fields: list) -> Term:
        term = Term(
            *(tuple(field) if isinstance(field, list) else field for field in fields)
        )
        return term._replace(body=tuple(map(build_term, term.body)))

    return build_term(json.loads(text))
