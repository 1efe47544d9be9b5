"""Page extraction and web archives, on made-up pages."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa

from ledgerlens.llm import page_text, web_archive

SCHEMA = "page_id long, url string, html string, payload string"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="menu"><nav><ul><li>Home</li></ul></nav><!-- <p>ad</p> --><div class="ad top">Buy <div>now</div></div>
<article><h1>A &amp; B</h1><p><b>First   line<br><p>Second &eacute;&#33; <a title="x > y" href=/q>link</a></p>
<form><p>Mail</p></form><div id="comments"><p>Me too</p></div><p>Last</p></article><footer>&copy; site</footer></body></html>"""


def site(n, own):
    lines = ["Welcome to the site", "Search here", *own, "Write to us", f"Page {n}"]
    return "<html><body>" + "".join(f"<div>{x}</div>" for x in lines[:-1]) + "</body></html>"


def pages():
    return [(1, "http://a.example/x/1", ARTICLE, "clash"), (2, "http://a.example/x/2", None, None),
            (3, None, "", None), (4, "http://[bad", "just text", None),
            (10, "http://www.b.example/n/1?x=1", site(1, ["Own one", "Own two"]), None),
            (11, "http://b.example/n/2", site(2, ["Another text", "With more", "Lines"]), None),
            (12, "http://b.example/n/3", site(3, ["Third page", "Has this"]), None),
            (13, "http://c.example/only", site(4, ["Alone"]), None),
            (13, "http://c.example/only", site(4, ["Alone"]), None)]


def test_text_of_articles_and_of_bare_pages(spark):
    rows = page_text.extract_pages(spark.createDataFrame(pages(), SCHEMA).repartition(3)).collect()
    text = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == len(pages()) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert text[1] == "A & B\nFirst line\nSecond é! link\nLast"
    assert text[2] == text[3] == "" and text[4] == "just text"
    assert text[10] == "Own one\nOwn two" and text[11] == "Another text\nWith more\nLines"
    assert text[12] == "Third page\nHas this"
    # A page beside copies of itself alone keeps all its blocks.
    assert text[13] == "Welcome to the site\nSearch here\nAlone\nWrite to us"
    assert page_text.extract_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def article(page):
    declared, blocks = page_text.page_blocks(page)
    return [text for text, _ in blocks] if declared else []


def test_left_out_elements_end_without_their_closing_tags():
    assert article('<article><p class="ad">Buy <b>now<p>Text</p>More</article>') == ["Text", "More"]
    assert article('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul>Two</article>') == ["One", "Two"]
    assert article('<article><section><div class="ad">Buy</section>Text</article>') == ["Text"]
    assert article('<article><table><tr><td class="ad">Buy<td>A<tr><td>B</table>C</article>') == ["A", "B", "C"]
    assert page_text.page_blocks("<head><title>T</title><body>Text") == (False, [("Text", False)])


def test_articles_stay_whatever_the_names_on_and_around_them():
    assert article('<article class="post category-social"><p>Text</article>') == ["Text"]
    assert article('<article class="social">Text</article>') == ["Text"]
    assert article('<div class="content has-sidebar"><article>Text</article></div>') == ["Text"]
    assert article('<form><div class="sidebar">Menu<article>Text</article></div></form>') == ["Text"]
    assert article('<form>Search<main>Text</main></form>') == ["Text"]
    # Teasers beside an article and comments in it are not its text.
    assert article('<aside><article>Teaser</article></aside><article>Text<div class="cookie-banner">Agree</div>'
                   '<article class="comment">Me too</article></article>') == ["Text"]


def test_adverts_and_comments_go_and_titles_stay():
    for name in ("ad-container", "ad-slot", "comments-area", "comment-list", "share-buttons"):
        assert article(f'<article>Text<div class="{name}">Other</div></article>') == ["Text"]
    assert article('<article><header><h1>Title</h1></header>Text<footer>Tags</footer></article>') == ["Title", "Text"]
    assert article('<main>Go on reading<article>A longer text</article></main>') == ["A longer text"]
    assert article('<main><p>A text much longer than its teaser<article>Teaser</article></main>') == [
        "A text much longer than its teaser", "Teaser"]


def test_lines_that_articles_share_with_both_neighbours_go(spark):
    # Made-up pages of one site: a frame line in every article, a passage copied
    # between two of them, and one URL that all pages of another host have.
    def page(n, copied=""):
        return (f"<article><h1>News</h1><div>Read more on our site</div><p>Report {n}</p><p>Detail {n}</p>"
                f"<div>{copied}</div></article>")

    rows = [(i, f"http://d.example/n/{i}", page(i, "A copied passage" if i in (3, 4) else ""), None) for i in range(1, 8)]
    rows += [(i, "http://e.example/", page(i), None) for i in range(100, 140)]
    text = {r["page_id"]: r["text"] for r in
            page_text.extract_pages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert text[3] == "News\nReport 3\nDetail 3\nA copied passage" and text[5] == "News\nReport 5\nDetail 5"
    assert text[1] == "News\nRead more on our site\nReport 1\nDetail 1"  # the first page has one neighbour only
    assert all(text[i] == f"News\nReport {i}\nDetail {i}" for i in range(101, 139))


def test_common_lines_are_a_longest_subsequence():
    a, b = list("abcabdxyab"), list("xabcdyaabb")

    def longest(i, j):
        if i == len(a) or j == len(b):
            return 0
        return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

    found = sorted(page_text.common_lines(a, b))
    assert len(found) == longest(0, 0)
    rest = iter(b)
    assert all(a[i] in rest for i in found)
    assert page_text.common_lines([], b) == page_text.common_lines(a, []) == set()


def test_pages_come_back_from_their_archives(spark):
    copies = [(20, "u", "same é", None), (25, "v", "same é", None), (22, None, "same é", None), (None, "w", "same é", None)]
    rows = pages() + copies
    got = web_archive.archive_pages(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    heads = {}
    for i, _, text, _ in rows:
        heads[text or ""] = max(heads.get(text or "", -1), -1 if i is None else i)

    def expected(i, text):
        data = (text or "").encode()
        head = heads[text or ""]
        return (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "response" if i == head else "revisit", None if i == head else head)

    plain = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got]
    assert sorted(plain, key=str) == sorted((expected(i, t) for i, _, t, _ in rows), key=str)
    full = web_archive.archive_pages(spark, spark.createDataFrame(rows, SCHEMA), min_revisit_bytes=100)
    assert {r["record_type"] for r in full.collect() if r["payload_bytes"] < 100} == {"response"}
    assert web_archive.archive_pages(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_members_are_found_with_and_without_zip64(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # a low limit makes the writer use 64-bit entries
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("first.txt", b"x" * 50)
            z.writestr("second.txt", b"hello there, reader")
            z.comment = b"PK made up"
        size = len(data.getvalue())
        file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
        at, length = web_archive.zip_members(file, size)["second.txt"]
        assert data.getvalue()[at:at + length] == b"hello there, reader"
