"""Main text of web pages that are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.llm import main_text
from strata.llm.page_blocks import Page


def text(html: str | None) -> str:
    return "\n".join(b.text for b in Page(html).blocks)


@pytest.mark.parametrize(("html", "want"), [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two<br>three</p>four", "one\ntwo three\nfour"),
    ("<p>a<b>b</b>c <i>d\n\t e</i></p>", "abc d e"),
    ("<ul><li>one<li>two<ul><li>three</ul></ul>end", "one\ntwo\nthree\nend"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
    ("<!-- <p>no --><p>yes<!-- never closed <p>no", "yes"),
    ("<script>var t = '</p><p>no';</script><style>p{}</style><title>no</title>yes", "yes"),
    ("<SCRIPT>no</SCRIPT ><P>YES", "YES"),
    ("<p title='a > b' class=x>yes</p><p class=\"ad\">no</p><p class='adult'>yes</p>", "yes\nyes"),
    ("<header>no</header><article><header><h1>Title</h1></header>yes<footer>no</footer></article>", "Title\nyes"),
    ("<div class='page has-sidebar'>yes<div id=left-sidebar>no</div></div>", "yes"),
    ("<form><main>yes<form>no</form></main>no</form>", "yes"),
    ("<section id=comments><article>no</article></section><div hidden>no</div><div role=navigation>no</div>yes", "yes"),
    ("a &lt;b&gt; &#233;&#x20AC; &copy &am; 1 < 2 <3", "a <b> é€ © &am; 1 < 2 <3"),
    ("<p>cut in a tag <a href='x", "cut in a tag"),
    ("</div></p>yes</span>", "yes"),
    ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ("<p>" + "long " * 200_000, ("long " * 200_000).strip()),
])
def test_blocks_of_a_page(html, want):
    assert text(html) == want


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, site string, node long, text string").repartition(3)


def test_sites_show_what_their_pages_repeat(spark):
    def page(i: int, body: str) -> str:
        slogan = "We are open on Sundays" if i % 10 else "Closed today"
        return f"<h1>Story {i}</h1><div class='box'>{slogan}</div><p>{body}</p><p>Write to the editor.</p>"

    rows = [(i, f"https://a.example.org/{i}", page(i, f"What happened on day {i}."), None, None, None) for i in range(40)]
    # The same notice on another site's only page stays, and so do copies of one article.
    rows += [(100, "//b.example.org", page(1, "Alone."), None, None, None)]
    rows += [(200 + i, "http://c.example.org/x", page(1, "A copy."), None, None, None) for i in range(9)]
    rows += [(300, None, page(1, "Nowhere."), None, None, None), (301, "http://a.example.org/", None, None, None, None), (301, "http://a.example.org/", "", None, None, None)]
    got = main_text.extract_main_text(pages_of(spark, rows))
    assert got.columns == ["page_id", "url", "text"] and got.count() == len(rows)
    found = {r.page_id: r.text for r in got.collect()}
    for i in range(40):
        assert found[i].split("\n") == [f"Story {i}", f"What happened on day {i}."]
    kept = "Story 1\nWe are open on Sundays\n{}\nWrite to the editor."
    assert found[100] == kept.format("Alone.") and found[300] == kept.format("Nowhere.") and found[301] == ""
    assert all(found[200 + i] == kept.format("A copy.") for i in range(9))


def test_a_node_that_takes_turns_is_cut_whole(spark):
    rows = [
        (i, f"http://a.example.org/{i}", f"<h1>Story {i}</h1><p>Day {i}.</p><div class=box>Notice {i % 3}</div>", None, None, None) for i in range(90)
    ]
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages_of(spark, rows)).collect()}
    assert found == {i: f"Story {i}\nDay {i}." for i in range(90)}


def test_empty_table_and_odd_hosts(spark):
    assert main_text.extract_main_text(pages_of(spark, [])).count() == 0
    urls = [("HTTP://Me:pw@Example.ORG:80/a?b#c", "example.org"), ("//x.y", "x.y"), ("no host", None), ("", None), (None, None)]
    got = spark.createDataFrame([u[:1] for u in urls], "url string").select(main_text.host_of(F.col("url")))
    assert [r[0] for r in got.collect()] == [h for _, h in urls]
