"""Link extraction and page profiles against a standard-library HTML parser run
over every agency index page of the tables."""

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest

from quadra.plans import links
from tests.helpers import assert_same_rows, data_dir

CONTAINER_TERMS = ["imovel", "property", "card", "listing", "anuncio", "imóvel"]
LINK_TERMS = ["imovel", "property", "anuncio", "listagem", "detalhes", "properties"]


class Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs, self.classes, self.forms, self.scripts = [], [], 0, []
        self.title, self._in_title, self._in_script = None, False, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a" and "href" in a and a["href"] is not None:
            self.hrefs.append(a["href"])
        if tag in ("div", "section", "article") and a.get("class"):
            self.classes.append(a["class"])
        if tag in ("form", "select", "input"):
            self.forms += 1
        if tag == "title" and self.title is None:
            self._in_title, self.title = True, ""
        if tag == "script":
            self._in_script = True
            self.scripts.append("")

    def handle_endtag(self, tag):
        if tag == "title":
            self._in_title = False
        if tag == "script":
            self._in_script = False

    def handle_data(self, data):
        if self._in_title:
            self.title += data
        if self._in_script:
            self.scripts[-1] += data


def _parse(html):
    p = Page()
    p.feed(html)
    p.close()
    return p


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def index_pages(request):
    base = data_dir(request.param)
    pages = pd.read_parquet(f"{base}/fetched_pages.parquet")
    agencies = pd.read_parquet(f"{base}/agencies.parquet")
    towns = pd.read_parquet(f"{base}/municipalities.parquet").set_index("id")
    return base, pages, agencies, towns


def test_listing_links(spark, index_pages):
    base, pages, agencies, towns = index_pages
    found = {}
    for ag in agencies.itertuples():
        slug = towns.loc[ag.municipality_id, "slug"]
        for url in ag.index_urls:
            for pg in pages[(pages.url == url) & (pages.http_status == 200) & pages.html.notna()].itertuples():
                for href in _parse(pg.html).hrefs:
                    if any(p.lower() in href.lower() for p in ag.link_patterns):
                        absolute = urljoin(url, href)
                        if slug in absolute.lower():
                            found.setdefault((ag.source, absolute), set()).add(pg.page_id)
    expected = pd.DataFrame([(s, u, len(p)) for (s, u), p in found.items()], columns=["source", "url", "pages"])
    got = links.extract_listing_links(spark, base).toPandas()
    assert_same_rows(got, expected)


def test_profiles(spark, index_pages):
    base, pages, agencies, _ = index_pages
    owner = {}
    for ag in agencies.sort_values("source_order").itertuples():
        for url in ag.index_urls:
            owner.setdefault(url, ag.source)
    rows = []
    for pg in pages[pages.url.isin(owner)].itertuples():
        if pg.http_status == 0:
            rows.append((pg.page_id, owner[pg.url], pg.url, None, None, None, None, None, None, None, "error"))
            continue
        if pg.http_status != 200:
            continue
        p = _parse(pg.html)
        containers = sum(1 for c in p.classes if any(t in c.lower() for t in CONTAINER_TERMS))
        examples = sorted({h for h in p.hrefs if h and any(t in h.lower() for t in LINK_TERMS)})[:5]
        api = any("fetch" in s or "api" in s.lower() for s in p.scripts)
        difficulty = "easy" if containers or examples else ("medium" if p.forms else "hard")
        title = "?" if p.title is None else (p.title or None)
        rows.append((pg.page_id, owner[pg.url], pg.url, len(pg.html), title, containers, len(examples), examples,
                     p.forms, api, difficulty))
    cols = ["page_id", "source", "url", "html_length", "title", "containers", "links", "example_links",
            "form_controls", "api_hint", "difficulty"]
    got = links.profile_pages(spark, base).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=cols))
