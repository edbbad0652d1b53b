"""File-name extraction from listing pages."""

from almanac.functions import html as H
from almanac.plans import mirror

# Made-up anchors covering each quoting style and the navigation links.
CASES = [
    ('<a href="/pub/x/a.txt">', ["a.txt"]),
    ('<a href="a.txt?v=2">', ["a.txt"]),
    ('<a href="x.data.0.Current">', ["x.data.0.Current"]),
    ('<a href="b.txt#top">', ["b.txt#top"]),
    ('<a href="http://h.example">', ["h.example"]),
    ('<a href="../">', []),
    ('<a href="?C=N;O=D">', []),
    ('<a href="v1.2/">', []),
    ('<a href="NOTES">', []),
    ('<a href="c.txt?p=/x/y">', []),
    ('<a href="..">', []),
    ('<A HREF="UP.TXT">', ["UP.TXT"]),
    ("<a href='single.txt'>", ["single.txt"]),
    ("<a href=bare.txt>", ["bare.txt"]),
    ("<a href=bare2.txt title=x>", ["bare2.txt"]),
    ('<a name="nohref">x</a>', []),
    ('<a href="q.txt?a=1&amp;b=2">', ["q.txt"]),
    ('<a href="amp&amp;x.txt">', ["amp&x.txt"]),
    ('<!-- <a href="hidden.txt"> -->', []),
    ('<script>document.write(\'<a href="js.txt">\')</script>', []),
    ('<SCRIPT type="x"><a href="js2.txt"></SCRIPT><a href="after.txt">', ["after.txt"]),
    ('<a title="see href=bad.txt" href="good.txt">', ["good.txt"]),
    ('<a title="href=only.txt">', []),
    ('<abbr href="abbr.txt">', []),
    ('<a\n  href = "spaced.txt" >', ["spaced.txt"]),
    ('<a href="dup.txt"><a href="/other/dup.txt">', ["dup.txt"]),
    ('<a href="Case.TXT"><a href="case.txt">', ["Case.TXT", "case.txt"]),
]


def test_listed_names_cases(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(CASES)], "id int, html string")
    got = {r.id: r.n for r in df.select("id", H.listed_names("html").alias("n")).collect()}
    for i, (html, want) in enumerate(CASES):
        assert got[i] == want, html


def test_listing_names_skip_failed_and_null_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u/", "d", 200, '<a href="a.txt"><a href="a.txt">'), (2, "u/", "d", 503, '<a href="b.txt">'),
         (3, "u/", "d", 200, None), (4, "u/", "d", 200, "<p>no links</p>")],
        "page_id bigint, base_url string, dest string, http_status int, html string")
    got = [tuple(r) for r in mirror.listing_names(pages).collect()]
    assert got == [(1, "u/", "d", "a.txt")]
