"""Extract element names from HTML attributes and detect those that indicate boilerplate."""

import re

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"\w[\w-]*")
# Hashes, UUIDs and serial numbers vary between pages and would prevent alignment.
_GENERATED_ID_PATTERN = re.compile(
    r"[-_]?(?<![a-z0-9])(?![a-f]{2}\d+\b)[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+)*+(?![a-z])"
    r"|[-_]\d+\b|\d{3,}"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
# Modifiers such as "has-sidebar" or "tag-cookies" don't identify the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ADVERT_ATTRIBUTE_PATTERN = re.compile(r"data-ad(-?(client|slot|unit))?")
# These indicate a widget only as ARIA roles. As a class or id, they could name an article section.
_WIDGET_ROLES = frozenset("alertdialog dialog search toolbar".split())

# Boilerplate keywords, and the prefixes and suffixes commonly attached to them.
_BOILERPLATE_WORDS = (
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "gdpr header masthead menu modal nav navigation newsletter notice pagination popup promo "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored submenu "
    "subnav subscribe widget"
).split()
_POSITION_PREFIXES = "bottom left main page right side site top user".split()
_CONTAINER_SUFFIXES = "area bar block box container form links list panel section slot unit wrap wrapper".split()
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])(?:{})?({})(?:{})?\d*(?![a-z0-9])".format(
        *map("|".join, (_POSITION_PREFIXES, _BOILERPLATE_WORDS, _CONTAINER_SUFFIXES))
    )
)


def element_names(tag: str, attributes: str) -> list[str]:
    """Return an element's normalized names, with generated ids stripped.

    Names come from its class, id, role and single-word `aria-label`, plus `hidden`, `widget` or
    `ad` where attributes imply them. A heading's id is ignored, as it only repeats the heading text.
    """
    names = []
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = (
            name.lower(),
            _CAMEL_CASE_BOUNDARY.sub("-", raw_value.strip("\"'")).lower(),
        )
        if (
            (name, value) == ("aria-hidden", "true")
            or name == "role"
            and value in _WIDGET_ROLES
        ):
            names.append("widget")
        elif name in ("class", "role") or name == "id" and tag not in HEADINGS:
            names += _NAME_PATTERN.findall(_GENERATED_ID_PATTERN.sub("", value))
        elif name == "aria-label" and value.isalpha():
            names.append(value)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.append("hidden")
        elif _ADVERT_ATTRIBUTE_PATTERN.fullmatch(name):
            names.append("ad")
    return sorted({name for name in names if not name.startswith(_MODIFIER_PREFIXES)})


def find_boilerplate_markers(names: str) -> set[str]:
    """Return the boilerplate keywords found in `names`, e.g. "ad" for "topadbox2"."""
    return set(_BOILERPLATE_NAME_PATTERN.findall(names))
