"""Column expressions for URL host extraction and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: scheme, host, port, path and query. Credentials and the fragment are ignored.
_URL = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::0*(\d*))?([^?#]*)(?:\?([^#]*))?"
)
_TRACKING_PARAMETER = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
_ESCAPE = "(?=%[0-9A-Fa-f]{2})"


def _url_component(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.rtrim(url), _URL, group)


def host_of(url: Column | str) -> Column:
    """Return the lowercase host, or null if the URL is not absolute."""
    return F.nullif(F.btrim(F.lower(_url_component(url, 2)), F.lit(".")), F.lit(""))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_part(part: Column, index: Column) -> Column:
        escape = F.upper(F.left(part, F.lit(3)))
        character = F.decode(F.unhex(F.right(escape, F.lit(2))), "ISO-8859-1")
        prefix = F.when(character.rlike(r"[A-Za-z0-9._~-]"), character).otherwise(
            escape
        )
        return F.when(index == 0, part).otherwise(
            F.concat(prefix, F.substr(part, F.lit(4)))
        )

    parts = F.transform(F.split(F.concat(F.lit(" "), text), _ESCAPE), normalize_part)
    return F.substr(F.array_join(parts, ""), F.lit(2))


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), resolve_segment
    )


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if the URL is not absolute.

    Applies the normalizations of RFC 3986, section 6, drops credentials, the fragment and tracking
    parameters, and sorts the remaining query parameters. The scheme and any `www.` are kept.
    """
    scheme = F.lower(_url_component(url, 1))
    port = _url_component(url, 3)
    is_default_port = (port == "") | F.concat_ws(":", scheme, port).isin(
        "http:80", "https:443"
    )
    parameters = F.filter(
        F.split(_normalize_percent_encoding(_url_component(url, 5)), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&"))
    return F.concat(
        scheme,
        F.lit("://"),
        host_of(url),
        F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
        _remove_dot_segments(_normalize_percent_encoding(_url_component(url, 4))),
        F.regexp_replace(query, r"^\?\z", ""),
    )
