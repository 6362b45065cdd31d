"""Tests for HTML field extraction. All pages, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import lit

from reelwise.functions import urls
from reelwise.functions.markup import Rule, Selector
from reelwise.operators.extraction import extract_fields
from tests.building import make_df

BOX_SELECTORS = (Selector("div", "box"),)


def _extract(spark, rule: Rule, pages) -> dict:
    pages_df = make_df(
        spark, "page string, html string", [(page, page) for page in pages]
    )
    return dict(extract_fields(pages_df, [rule]).collect())


def test_extracts_text_only_from_parsed_elements_in_first_container(spark):
    expected = {
        "<div class=box><div><div></div></div><h1> a <i>b</i><br>c </h1></div>": " a bc ",
        "<DIV data-x='a>b' CLASS='wide\nbox'><H1>&amp;lt; &eacute;&#x27;&#127916;</H1>": "&lt; é'🎬",
        '<div class="box"><h1></h1></div>': "",
        '<div class="box"><h1>a<!-- b --><script>c</script>d</h1></div>': "ad",
        '<div class="box"><h1>never closed</div>outside': "never closed",
        '<div class="box"></span><h1>after a stray end tag': "after a stray end tag",
        '<div class="box"></div><h1>outside</h1><div class="box"><h1>second</h1></div>': None,
        '<div class="box-like Box"><h1>other classes</h1></div>': None,
        '<div class="a" class="box"><h1>repeated attribute</h1></div>': None,
        '<!-- <div class="box"><h1>comment</h1></div> -->': None,
        """<script>x = '<div class="box"><h1>script</h1></div>'</script>""": None,
        "<![broken <<>> &#xD800; </": None,
        f'<p>&#{"9" * 5_000};<div class="box"><h1>&#{"0" * 5_000}65;&#{"9" * 5_000}b': "A\ufffdb",
        '<div class="box"><h1>any heading ends it</h2><a>1999</a>': "any heading ends it",
        '<div class="box"><h1>so does the next<h2>other</h2>': "so does the next",
        '<div class="box"/><h1/>slash<script/>x</script>': "slash",
        '<div class="box"><svg><h1/></svg>closed in XML': "",
        '<![if old]><div class="box"><![odd]><h1>past sections</h1>': "past sections",
        "": None,
        None: None,
    }
    assert (
        _extract(spark, Rule("field", Selector("h1"), BOX_SELECTORS), expected)
        == expected
    )


def test_list_items_and_paragraphs_close_implicitly(spark):
    items = {
        '<div class="box"><ul><li>a<li><b>b<li>c</ul>d</div>': ["a", "b", "c"],
        '<div class="box"><ul><li>a<ol><li>b</ol>c</li></ul></div>': ["abc", "b"],
        '<div class="box"></div>': [],
        "<ul><li>no container</ul>": None,
    }
    assert (
        _extract(spark, Rule("field", Selector("li"), BOX_SELECTORS, pick="all"), items)
        == items
    )
    paragraphs = {"<p>a<p>b": "a", "<p>a<div>b</div>": "a", "<ul><li><p>a<li>b": "a"}
    assert _extract(spark, Rule("field", Selector("p")), paragraphs) == paragraphs


def test_extracts_attributes_only_from_selected_element(spark):
    expected = {
        "<a href=1><a HREF='?a&amp;b'>": "?a&b",
        "<a href=1><a>": None,
        "<a href>": "",
    }
    rule = Rule("field", Selector("a"), pick="last", attribute="href")
    assert _extract(spark, rule, expected) == expected


def test_parses_large_deeply_nested_page_without_truncation(spark):
    page = "<span>filler" * 30_000 + '<div class="box"><h1>end</h1></div>'
    assert _extract(spark, Rule("field", Selector("h1"), BOX_SELECTORS), [page]) == {
        page: "end"
    }


def test_rejects_invalid_pick_option():
    with pytest.raises(ValueError, match="first, last or all"):
        Rule("field", Selector("p"), pick="second")


@pytest.mark.parametrize("external_id", ["0000011", "12345678", ""])
def test_external_id_round_trips_through_urls(spark, external_id):
    url_cols = [
        build_url(lit(external_id)) for build_url in (urls.title_url, urls.plot_url)
    ]
    id_cols = [
        parse_id(url)
        for url in url_cols
        for parse_id in (urls.id_from_url, urls.id_on_site)
    ]
    assert set(spark.range(1).select(*id_cols).first()) == {external_id}


def test_poster_is_last_url_in_srcset(spark):
    srcsets = ("a,1.jpg 190w, b,2.jpg 380w", "a.jpg")
    result_df = spark.range(1).select(
        *[urls.last_srcset_url(lit(srcset)) for srcset in srcsets]
    )
    assert tuple(result_df.first()) == ("b,2.jpg", None)
