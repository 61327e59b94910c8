"""Page operators on small invented pages and addresses."""

import hashlib
import random

from pyspark.sql import functions as F

from orrery.llm import html_text, url_filter, warc
from orrery.llm.url_filter import Rule

PAGES = "page_id long, url string, html string, text string"
FRAME = "<div>Daily News</div><ul><li>Home<li>World</ul>"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, page, "own") for i, (url, page) in enumerate(rows)], PAGES)


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(10))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        shared = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == lengths[-1][-1] and all(a[i] in rest for i in sorted(shared))


def test_main_text(spark):
    article = "<nav>a</nav><article><h1>T &lt;1&gt;</h1><p>one <b>two</b>three<br>x&amp;y</p><div class='ad-box'>buy</div></article><footer>f</footer>"
    rows = [("http://a.org/n/1", f"{FRAME}<p>First   story, told at some length.</p>"), ("http://a.org/n/2", f"{FRAME}<p>Second story, told at some length.</p>"),
            ("http://b.org/1", article), ("http://b.org/2", article), ("http://c.org/", "<p>alone<script>var t='</p>'</script>"),
            (None, None), ("x", ""), ("http://d.org", "a < b <"), ("http://e.org", "<p>" + "long text " * 50_000)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages(spark, rows)).coalesce(1).collect()}
    kept = "T <1> one twothree x&y"
    assert [found[i] for i in range(8)] == ["First story, told at some length.", "Second story, told at some length.", kept, kept, "alone", "", "", "a < b <"]
    assert len(found[8]) == 499_999
    assert html_text.extract_main_text(pages(spark, rows).limit(0)).count() == 0


def test_comparison_decides_outside_a_marked_article():
    page = "<p>Daily News</p><p>{0}</p><article><p>Quoted.</p><p>Story {0}.</p></article><p>All rights reserved</p>"
    first, second = (html_text.page_lines(page.format(name)) for name in ("Foreword one", "Foreword two"))
    assert html_text.main_text(first, [second]) == "Foreword one Quoted. Story Foreword one."
    assert html_text.main_text(second, [first]) == "Foreword two Quoted. Story Foreword two."


def test_names_alone_do_not_make_a_frame():
    page = ("<div class='content has-sidebar'><div id='header'><p>Top {0}</p><article><header><h1>Title {0}</h1></header>"
            "<h2 id='related-work'>Related work</h2><p>Text {0}.</p>{1}</article></div></div><div class='sidebar'>Side {0}</div>")
    first, second = (html_text.page_lines(page.format(*own)) for own in (("one", "<p class='notice promo'>Mind this.</p>"), ("two", "")))
    assert html_text.main_text(first, [second]) == "Top one Title one Related work Text one. Mind this."
    teasers = "<aside><article>Teaser</article></aside><article>The story itself</article>"
    assert html_text.main_text(html_text.page_lines(teasers), []) == "The story itself"


def test_lines_on_every_page_leave_the_article():
    page = "<main><p>Sign up for our letter</p><h1>{0}</h1><p>Quoted by two.</p><p>All about {0}.</p></main>"
    first, second = (html_text.page_lines(page.format(name)) for name in ("apples", "pears"))
    third = html_text.page_lines(page.format("plums").replace("Quoted by two.", "Own words."))
    assert html_text.main_text(first, [second, third]) == "apples Quoted by two. All about apples."
    assert html_text.main_text(first, [first, second]) == "Sign up for our letter apples Quoted by two. All about apples."


def test_a_long_menu_does_not_make_copies():
    menu = "".join(f"<li>Section {i}" for i in range(100))
    short = [html_text.page_lines(f"<ul>{menu}</ul><p>{story}</p>") for story in ("Rain today.", "Team wins cup.")]
    assert html_text.main_text(short[0], [short[1]]) == "Rain today."
    story = "A long story that is told word for word on both of these pages, " * 5
    copies = [html_text.page_lines(f"<p>{story}{day}</p>") for day in ("Monday", "Tuesday")]
    assert html_text.main_text(copies[0], [copies[1]]) == f"{story}Monday"


def test_runs_of_copies_are_compared_with_the_pages_around_them(spark):
    story = "A long story that stands under many addresses of the site, word for word. " * 3
    rows = [(f"http://a.org/{i:02}", f"{FRAME}<p>{story if 0 < i < 19 else f'Tale number {i} of its own.'}</p>") for i in range(20)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages(spark, rows)).collect()}
    assert found == {i: story.strip() if 0 < i < 19 else f"Tale number {i} of its own." for i in range(20)}


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/")]
    cases = {
        "http://a.com/casino": ("a.com", "/casino", "com/", "allow"), "http://b.SHOP.com/en/1?x": ("b.shop.com", "/en/1", "shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"), "http://a.com?/x": ("a.com", "", None, "allow"),
        "http://acom/casino-x": ("acom", "/casino-x", None, "block"), "http://a.org/casinova": ("a.org", "/casinova", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"), "http://free.org/bets#casino": ("free.org", "/bets", None, "block"),
        "no scheme casino": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = pages(spark, [(url, None) for url in cases]).select("url", url_filter.judge_url(F.col("url"), rules).alias("j")).collect()
    assert {row.url: tuple(row.j) for row in rows} == cases


def test_vocabulary_on_addresses_of_many_kinds(spark):
    cases = {"http://best-casinos.org/": "block", "http://x.org/find?q=porn": "block", "http://x.org/find?q=free%20porn": "block",
             "http://spiele.org/spielautomaten": "block", "http://x.org/poker/betting": "block", "http://x.org/bet/bets": "allow",
             "https://tracker.debian.org/download": "allow", "http://x.org/free": "allow", "http://x.org/what-is-phishing": "allow"}
    rows = pages(spark, [(url, None) for url in cases]).select("url", url_filter.judge_url(F.col("url"))["verdict"].alias("v")).collect()
    assert {row.url: row.v for row in rows} == cases


def test_archives_give_back_every_page(spark, tmp_path):
    same = "é" * 600
    rows = [("http://b.org/x", same), ("http://a.org/1", "short"), ("http://a.org/2", "short"), ("http://a.org/0?q\r\nX: 1", same),
            (None, None), ("http://b.org/x", same), ("http://c.org/", "line\r\n\r\nWARC/1.1\r\n\r\n")]
    table = pages(spark, rows)
    warc.write_archives(table.repartition(3), str(tmp_path / "archives"))
    found = warc.capture_history(spark, str(tmp_path / "archives")).collect()
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    assert {(int(r.id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == {
        (i, len((page or "").encode()), digest(page), *(("revisit", "5") if page == same and i != 5 else ("response", None)))
        for i, (_, page) in enumerate(rows)}
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_losers_tree_merges_sorted_runs():
    draw = random.Random(2)
    for n in range(9):
        runs = [sorted(draw.choices(range(20), k=draw.randrange(12))) for _ in range(n)]
        assert list(warc.merge_runs([iter(run) for run in runs], key=int)) == sorted(sum(runs, []))
