import os
import random
import re

from flatreg.llm import html_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_article_without_its_frame(spark):
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav>Menu</nav><header>Top</header>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One\n  two<br>three <b>bold</b>ly</p><aside>See also</aside>
    <form>Mail <input> <button>Go</button></form><p>Last&nbsp;one &lt;3</p><section id="comments"><p>First!</p></section></article>
    <div class="sidebar"><div>Side</div></div><footer>&copy; us</footer>"""
    got = texts(spark, [(1, "http://a.com/x", page), (2, None, None), (3, "http://a.com/x", ""), (4, "http://b.com", "<p>open <b>text")])
    assert got == {1: "A & B One two three boldly Last one <3", 2: "", 3: "", 4: "open text"}


def test_left_out_elements_without_end_tag():
    pages = {
        '<article><p class="promo">Ad<p>One<p>Two</article>': "One Two",
        '<article><ul><li class="promo">Ad<ul><li>More ad</ul><li>One<li>Two</ul>Three</article>': "One Two Three",
        '<article><div><p class="promo">Ad <b>now</b></div>One</article>': "One",
        '<article><div><span class="promo">Ad</div>One</article><p>After': "One",
        '<article><a class="promo"><div>Ad</a></div>One</article>': "One",
        '<article><p class="promo">Ad</article><p>After': "",
        '<article><div class="promo"><p>Ad<p>More<div>Ad</div></div><p>One</article>': "One",
    }
    assert {page: " ".join(line for line, inside in html_text.page_lines(page) if inside) for page in pages} == pages


def test_pages_without_article_lose_what_their_neighbour_shares(spark):
    frame = "<div>Shop of the town</div><div>Call us today</div>{}<div>All rights reserved</div>"
    rows = [(i, f"http://a.com/{i}", frame.format(f"<p>Story number {i}</p><p>It ends {i} times</p>")) for i in range(4)]
    assert texts(spark, rows) == {i: f"Story number {i} It ends {i} times" for i in range(4)}


def test_pages_with_an_article_are_compared_too(spark):
    """Their own title stands outside the article, and two articles share a paragraph."""
    page = "<div>Shop of the town</div><h1>Title {0}</h1><article><p>Story number {0} is told here</p><p>Both say this</p></article><div>All rights reserved</div>"
    rows = [(i, f"http://a.com/{i}", page.format(i)) for i in range(3)] + [(3, "http://b.com/3", page.format(3))]
    want = {i: f"Title {i} Story number {i} is told here Both say this" for i in range(3)}
    assert texts(spark, rows) == want | {3: "Story number 3 is told here Both say this"}


def test_left_out_end_of_head():
    pages = {
        "<html><head><title>t</title><body><article><p>Hi there</p></article>": "Hi there",
        "<head><meta charset=utf-8><title>t</title><p>Hi": "Hi",
        "<head><title>t</title>Hi <b>there": "Hi there",
        "<head><title>t</title></head>Hi": "Hi",
    }
    assert {page: " ".join(line for line, _ in html_text.page_lines(page)) for page in pages} == pages


def test_names_count_only_as_a_whole():
    page = '<article><h1 class="page-title">A</h1>{}</article>'
    text = '<div class="share-price-table">B</div><p class="notice-period">C</p><p id="menuhin">D</p>'
    marked = '<ul class="comment-list"><li>x</ul><div class="big ad-slot-3">x</div><div role="navigation">x</div><p class="Cookie-Notice">x</p>'
    assert [line for line, _ in html_text.page_lines(page.format(text + marked))] == list("ABCD")


def test_copies_of_a_page_do_not_delete_its_text(spark):
    """Print versions and repeated rows stand next to a page by path."""
    frame = "<div>Shop of the town</div>{}<div>All rights reserved</div>"
    story = "".join(f"<p>Part {i} of a story that is told at some length</p>" for i in range(9))
    text = " ".join(f"Part {i} of a story that is told at some length" for i in range(9))
    rows = [(1, "http://a.com/s/1", frame.format(story)), (1, "http://a.com/s/1", frame.format(story)), (2, "http://a.com/s/1/print", frame.format(story)), (3, "http://a.com/s/1/x", frame.format(story + "<p>Printed</p>"))]
    alone = f"Shop of the town {text} All rights reserved"
    assert texts(spark, rows[:3]) == {1: alone, 2: alone}
    other = (4, "http://a.com/other", frame.format("<p>Other words</p>"))
    assert texts(spark, [*rows, other]) == {1: text, 2: text, 3: f"{text} Printed", 4: "Other words"}


def brute_force(rows):
    """The text of each page by comparing it with the pages around it in one sorted list; made for pages of <div> and <p> only."""
    pages = {i: (url.split("/")[2], url.split("/", 3)[3], re.findall("<(?:p|div)>([^<]+)", html), re.findall("<p>([^<]+)", html) if "<article" in html else []) for i, url, html in rows}
    distinct = {}
    for host, path, lines, article in pages.values():
        key = host, tuple(lines), bool(article)
        distinct[key] = min(path, distinct.get(key, path))
    order = sorted((host, path, lines, article) for (host, lines, article), path in distinct.items())
    out = {}
    for i, (host, _, lines, article) in pages.items():
        path = distinct[host, tuple(lines), bool(article)]
        at, kept = order.index((host, path, tuple(lines), bool(article))), lines
        near = [(-len(os.path.commonprefix([path, order[j][1]])), abs(j - at), j) for j in range(max(0, at - 4), min(len(order), at + 5)) if j != at and order[j][0] == host]
        for *_, j in sorted(near):
            rest = [line for k, line in enumerate(lines) if k not in html_text.common_lines(lines, list(order[j][2]))]
            if 0.2 * len("".join(lines)) < len("".join(rest)) < len("".join(lines)):
                kept = rest
                break
        out[i] = " ".join(article or kept)
    return out


def test_any_partitions_give_the_texts_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(html_text, "BLOCK", 7)
    draw = random.Random(4)
    rows = []
    for i in range(120):
        host, story = draw.choice("aaab"), "".join(f"<p>{draw.choice('uvw')} {draw.randrange(40)}</p>" for _ in range(draw.randrange(6)))
        body = f"<article>{story}</article>" if i % 5 == 0 else story
        rows.append((i, f"http://{host}.com/{draw.randrange(9)}/{i:03}", f"<div>Frame of {host}</div>{body}<div>End</div>"))
    pages, want = spark.createDataFrame(rows, SCHEMA), brute_force(rows)
    for n in (1, 8):
        assert {r.page_id: r.text for r in html_text.extract_text(pages.repartition(n)).collect()} == want


def test_common_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    draw = random.Random(2)
    for _ in range(300):
        a, b = (draw.choices("abcd", k=draw.randrange(12)) for _ in range(2))
        found = sorted(html_text.common_lines(a, b))
        places = iter(b)
        assert len(found) == longest(a, b) and all(a[i] in places for i in found)


def test_long_page_repeated_rows_and_no_rows(spark):
    page = "<article>" + "<p>word</p>" * 100_000 + "</article>"
    got = html_text.extract_text(spark.createDataFrame([(1, "http://a.com/x", page)] * 2, SCHEMA)).collect()
    assert [r.n_chars for r in got] == [499_999] * 2
    rows = [(i, f"http://a.com/{i}", "<p>top</p>" + f"<p>a</p><p>{i}</p>" * 20_000) for i in range(2)]
    assert {i: text.split().count(str(i)) for i, text in texts(spark, rows).items()} == {0: 20_000, 1: 20_000}
    clashing = spark.createDataFrame([("k", "http://a.com", "<p>x", "y", 1, 2)], "page_id string, url string, html string, text string, host int, content int")
    assert [tuple(r) for r in html_text.extract_text(clashing).collect()] == [("k", "http://a.com", "x", 1)]
    assert texts(spark, [(1, "u", "x")]) == {1: "x"}
    assert html_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
