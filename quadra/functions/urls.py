"""Relative link resolution against the page a link was found on.

All forms are resolved with built-in functions inside the JVM: absolute links,
scheme-relative ``//host/...``, root-relative ``/path``, query-only and fragment-only
links, and relative paths with or without dot segments (``./``, ``../``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_BASE_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*:)(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"
_DOT_SEGMENT = r"(^|/)\.\.?(/|$)"


def without_dot_segments(path: Column) -> Column:
    """A path that starts with '/', with ``.`` and ``..`` applied; ``..`` stops at the root."""
    steps = F.split(path, "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    as_folder = F.element_at(steps, -1).isin(".", "..")
    return F.concat(F.array_join(kept, "/"), F.when(as_folder, "/").otherwise(""))


def resolve_url(base: Column, href: Column) -> Column:
    """Absolute URL of ``href`` found on page ``base``, by the standard relative-URL rules."""
    scheme = F.regexp_extract(base, _BASE_PARTS, 1)
    authority = F.regexp_extract(base, _BASE_PARTS, 2)
    path = F.regexp_extract(base, _BASE_PARTS, 3)
    query = F.regexp_extract(base, _BASE_PARTS, 4)
    origin = F.concat(scheme, authority)
    # Directory of the base path: everything up to its last slash ("/" for an empty path).
    directory = F.when(path.contains("/"), F.regexp_extract(path, r"^(.*/)", 1)).otherwise(F.lit("/"))
    own_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    rest = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    joined = F.when(href.startswith("/"), own_path).otherwise(F.concat(directory, own_path))
    resolved = (
        F.when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, href))
        .when(href == "", F.concat(origin, path, query))
        .when(href.startswith("?"), F.concat(origin, path, href))
        .when(href.startswith("#"), F.concat(origin, path, query, href))
        .when(joined.rlike(_DOT_SEGMENT), F.concat(origin, without_dot_segments(joined), rest))
        .otherwise(F.concat(origin, joined, rest))
    )
    return F.when(base.isNull() | href.isNull(), F.lit(None).cast("string")).otherwise(resolved)


def listing_ref(url: Column) -> Column:
    """Text after the last '-' of the last '/' segment (the whole segment without '-')."""
    return F.substring_index(F.substring_index(url, "/", -1), "-", -1)
