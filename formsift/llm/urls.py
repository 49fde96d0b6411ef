"""Column expressions for parsing URLs, resolving links and extracting alias links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.llm.corpus import null_to_empty
from formsift.llm.expressions import ascii_lower

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to be skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""

# Tracking parameters and desktop/mobile host prefixes, which do not affect a page's identity.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*&?"
_HOST_PREFIX = r"^(?:www|m)\.(?=[^./]+\.)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS, 2)


def url_to_address(url: Column | str) -> Column:
    """Convert a URL to the address that identifies its page: host, path and query.

    User info, default ports and the host's trailing dot are stripped. Returns null if there is no host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"^.*@|\.?(?::80|:443)?\z", ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(host, path, F.regexp_extract(url, _URL_PARTS, 3))


def normalize_address(address: Column | str) -> Column:
    """Strip any ``www.`` or ``m.`` prefix, tracking parameters, ``index.html`` and trailing slash from an address."""
    stripped = F.regexp_replace(
        F.regexp_replace(address, f"{_HOST_PREFIX}|{_TRACKING_PARAMS}", ""),
        r"[?&]\z",
        "",
    )
    without_index = F.regexp_replace(stripped, r"^([^?]*/)index\.html?(?=\?|\z)", "$1")
    return F.regexp_replace(without_index, r"^([^/]*/[^?]+)/(?=\?|\z)", "$1")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def resolve_link(base_address: Column, link: Column) -> Column:
    """Resolve a link against ``base_address``. Returns null if the link does not point to a web page."""
    path, query = (
        F.regexp_extract(link, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    host, directory, filename = (
        F.regexp_extract(base_address, r"^([^/]*)([^?]*/)([^?]*)", group)
        for group in (1, 2, 3)
    )
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(directory, path)
    )
    return (
        F.when(
            link.rlike(r"(?i)^(?:https?:)?//"),
            url_to_address(F.regexp_replace(link, "^//", "://")),
        )
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | link.startswith("#"), None)
        .when(path == "", F.concat(host, directory, filename, query))
        .otherwise(F.concat(host, _remove_dot_segments(absolute_path), query))
    )


def extract_alias_links(html: Column | str) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _CANONICAL, 1), F.regexp_extract(tag, _REFRESH, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(null_to_empty(html), F.lit(_TAGS))
    return F.array_remove(F.transform(F.array_remove(tags, ""), extract_target), "")
