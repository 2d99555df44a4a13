"""Links, titles and scripts in markup that simple patterns misread; all pages are made up for the tests."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from quadra.functions import html as H
from quadra.functions.urls import resolve_url


def _page(spark, html, column):
    return spark.createDataFrame([(html,)], "html string").select(column.alias("v")).first()["v"]


@pytest.mark.parametrize(("html", "hrefs"), [
    ("<script>var a = '<!--';</script><a href=/one>x</a>", ["/one"]),
    ("<a title='a > b' href='/two'>x</a>", ["/two"]),
    ("<!-- <script> <a href=/no> --><a href='/three'>x</a>", ["/three"]),
    ("<script>a('<a href=/no>')</script>", []),
    ('<a class="x"href="/four">x</a><a class="x"id=\'y\'href=/five>x</a>', ["/four", "/five"]),
    ('<a data-href="/no" title="href=/no">x</a>', []),
])
def test_links(spark, html, hrefs):
    assert _page(spark, html, H.anchor_hrefs(H.without_comments_and_scripts(F.col("html")))) == hrefs


@pytest.mark.parametrize(("html", "title"), [
    ("<title>Im&oacute;veis &#233; &amp;lt; &unknown;</title>", "Imóveis é &lt; &unknown;"), ("<title></title>", ""), ("<p>", "?"),
])
def test_titles(spark, html, title):
    assert _page(spark, html, H.title_text(F.col("html"))) == title


def test_commented_out_script_text_counts_as_a_body(spark):
    assert _page(spark, "<script><!-- fetch(1) //--></script><!-- <script>api</script> -->", H.script_bodies(F.col("html"))) == ["<!-- fetch(1) //-->", ""]


def test_links_resolve_like_the_standard_library(spark):
    bases = ["http://h.com/a/b/c.html?q=1", "http://h.com", "https://h.com/a/"]
    hrefs = ["../x", "./y?z=1", "../../../k", "g/.", "..", "/a/../b/./c", "x", "/r", "//o.com/../p", "?q", "#f", "", "a?x=../y", "http://o.com/a/../b"]
    rows = spark.createDataFrame([(b, h) for b in bases for h in hrefs], "base string, href string")
    for r in rows.withColumn("url", resolve_url(F.col("base"), F.col("href"))).collect():
        assert r.url == urljoin(r.base, r.href)
