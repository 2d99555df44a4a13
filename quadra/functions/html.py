"""HTML expressions for fetched pages: map coordinates, anchors, tags and titles.

Pages are matched with Java regular expressions inside the JVM, so a job over
millions of pages never moves HTML through Python. Comments and script bodies
are cut out before tags are matched, so anchors inside them do not count.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map notations of the agencies' detail pages, in priority order. Each gives
# latitude then longitude, both with a decimal point.
MAP_PATTERNS = [
    r"lat=(-?\d+\.\d+)&(?:amp;)?lng=(-?\d+\.\d+)",
    r"setView\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)",
    r"L\.marker\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)",
    r"!3d(-?\d+\.\d+)!4d(-?\d+\.\d+)",
    r"data-lat=[\"'](-?\d+\.\d+)[\"'][^>]*data-ln?g=[\"'](-?\d+\.\d+)[\"']",
]

# Class terms that mark a listing container, and href terms that mark a listing link,
# as used when profiling an agency index page.
CONTAINER_TERMS = ["imovel", "property", "card", "listing", "anuncio", "imóvel"]
LINK_TERMS = ["imovel", "property", "anuncio", "listagem", "detalhes", "properties"]

# Comments and scripts, whichever opens first; an open one reaches to the end of the page.
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>.*?(?:</script\s*>|\z)"
_COMMENT_OR_SCRIPT_BODY = r"(?is)<!--.*?(?:-->|\z)|<script\b[^>]*>(.*?)(?:</script\s*>|\z)"
_ATTR_VALUE = r"(\"[^\"]*\"|'[^']*'|[^\s>\"']+)"


def _attribute(tags: str, name: str) -> str:
    """Pattern of attribute ``name`` of the named tags, whose other attributes may hold '>' in quotes.

    White space may lack between a closing quote and the next attribute, as browsers allow.
    """
    gap = r"(?:\s+|(?<=[\"']))"
    others = rf"(?:{gap}(?!{name}\s*=)[^\s=>\"']+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"']+))?)*+"
    return rf"(?is)<(?:{tags}){others}{gap}{name}\s*=\s*{_ATTR_VALUE}"


_ANCHOR_HREF = _attribute("a", "href")
_CONTAINER_CLASS = _attribute("div|section|article", "class")
_FORM_CONTROL = r"(?i)<(?:form|select|input)\b"
_TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
_NAMED_ENTITIES = {name: chr(code) for name, code in html.entities.name2codepoint.items()}


def first_map_point(html: Column) -> Column:
    """Struct ``(lat, lng)``: the first accepted point over the map notations in order.

    For each notation only its first match counts; a pair with a zero moves on
    to the next notation. NULL when no notation gives a pair. Add it as one
    column and read its fields, so the patterns run once per page.
    """
    candidates = []
    for pattern in MAP_PATTERNS:
        a = F.regexp_extract(html, pattern, 1).try_cast("double")
        b = F.regexp_extract(html, pattern, 2).try_cast("double")
        accepted = a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)
        candidates.append(F.when(accepted, F.struct(a.alias("lat"), b.alias("lng"))))
    return F.coalesce(*candidates)


def without_comments_and_scripts(html: Column) -> Column:
    return F.regexp_replace(html, _COMMENT_OR_SCRIPT, " ")


def _strip_quotes(v: Column) -> Column:
    return F.regexp_replace(v, r"(?s)^\"(.*)\"$|^'(.*)'$", "$1$2")


def anchor_hrefs(clean_html: Column) -> Column:
    """Every anchor href of a page with comments and scripts removed, quotes
    stripped and ``&amp;`` decoded, in page order."""
    return F.transform(
        F.regexp_extract_all(clean_html, F.lit(_ANCHOR_HREF), 1),
        lambda v: F.regexp_replace(_strip_quotes(v), "&amp;", "&"),
    )


def container_classes(clean_html: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(clean_html, F.lit(_CONTAINER_CLASS), 1), _strip_quotes
    )


def form_control_count(clean_html: Column) -> Column:
    return F.regexp_count(clean_html, F.lit(_FORM_CONTROL))


def script_bodies(html: Column) -> Column:
    """Bodies of the scripts outside comments; comments give empty texts."""
    return F.regexp_extract_all(html, F.lit(_COMMENT_OR_SCRIPT_BODY), 1)


def decode_entities(text: Column) -> Column:
    """``text`` with named and numeric character references replaced; unknown ones stay."""
    names = F.create_map(*(F.lit(x) for pair in _NAMED_ENTITIES.items() for x in pair))

    def decoded(part: Column, i: Column) -> Column:
        name, rest = F.regexp_extract(part, r"^(#?\w+);", 1), F.regexp_replace(part, r"^#?\w+;", "")
        code = F.when(name.rlike("^#[xX][0-9a-fA-F]{1,5}$"), F.conv(F.substring(name, 3, 5), 16, 10)).when(name.rlike("^#[0-9]{1,6}$"), F.substring(name, 2, 6))
        character = F.coalesce(F.try_element_at(names, name), F.decode(F.unhex(F.lpad(F.hex(code.cast("long")), 8, "0")), "UTF-32"))
        return F.when(i == 0, part).when(character.isNotNull(), F.concat(character, rest)).otherwise(F.concat(F.lit("&"), part))

    return F.when(text.contains("&"), F.array_join(F.transform(F.split(text, "&"), decoded), "")).otherwise(text)


def title_text(clean_html: Column) -> Column:
    """Text of the first title element, possibly empty; '?' when the page has none."""
    text = decode_entities(F.regexp_extract(clean_html, _TITLE, 1))
    return F.when(clean_html.rlike(_TITLE), text).otherwise(F.lit("?"))


def contains_any(text: Column, terms: list[str]) -> Column:
    """Whether lower-cased ``text`` contains one of ``terms``."""
    lowered = F.lower(text)
    cond = F.lit(False)
    for t in terms:
        cond = cond | lowered.contains(t.lower())
    return cond
