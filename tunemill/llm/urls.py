"""Column expressions for parsing, normalising and resolving URLs, and for extracting alias URLs from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemill.llm.expressions import or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)|^\z"

# Link and meta tags, except those inside comments and scripts.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_URL_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s]+)"""
_CANONICAL_LINK_PATTERN = (
    rf"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref{_URL_VALUE_PATTERN}"""
)
_META_REFRESH_PATTERN = rf"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[\s;,]url{_URL_VALUE_PATTERN}"""


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the scheme, default port, fragment and tracking parameters, and sort the query. Null if it has no host."""
    parameters = F.sort_array(
        F.filter(
            F.split(_extract_url_part(url, 3), "&"),
            lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    authority = F.regexp_replace(host(url), r":(80|443)\z", "")
    normalised = F.concat(
        authority,
        F.regexp_replace(path(url), r"^\z", "/"),
        F.lit("?"),
        F.array_join(parameters, "&"),
    )
    return F.when(_extract_url_part(url, 1) != "", normalised)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` and return the absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    ref_path, suffix = F.regexp_extract(reference, "^[^?#]*", 0), F.regexp_extract(
        reference, "(?s)[?#].*", 0
    )
    base_dir = F.regexp_replace(path(base), r"/[^/]*\z", "")
    merged_path = F.when(ref_path == "", path(base)).when(
        ref_path.startswith("/"), ref_path
    )
    merged_path = merged_path.otherwise(F.concat(base_dir, F.lit("/"), ref_path))
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .when(
            base.contains("://"),
            F.concat(
                scheme,
                F.lit("://"),
                host(base),
                _remove_dot_segments(merged_path),
                suffix,
            ),
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh tags as absolute URLs."""

    def extract_reference(tag: Column) -> Column:
        reference = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(reference, F.lit("&amp;"), F.lit("&"))

    references = F.transform(
        F.regexp_extract_all(or_empty(html), F.lit(_HEAD_TAG_PATTERN), 1),
        extract_reference,
    )
    return F.transform(
        F.filter(references, lambda ref: ref != ""), lambda ref: resolve_url(url, ref)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, group)


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    relative_path = F.regexp_replace(
        F.substr(absolute_path, F.lit(2)), r"((?:^|/)\.\.?)\z", "$1/"
    )
    return F.aggregate(F.split(relative_path, "/"), F.lit(""), apply_segment)
