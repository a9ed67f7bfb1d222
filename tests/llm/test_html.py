import pytest

from eventlake.llm.html_blocks import blocks
from eventlake.llm.html_extraction import main_text


def shown(html: str) -> list[str]:
    return [text for _, _, text in blocks(html)]


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><p>Own text</p></body>",
    "<body class='search'><p>Own text</p></body>",
    "<div id='search-page'><p>Own text</p></div>",
    "<div class='no-sidebar comments-closed'><article><p>Own text</p></article></div>",
    "<div class='related'><article class='notice'><p>Own text</p></article></div>",
    "<div class='header'><main><p>Own text</p></main></div>",
    "<form id='aspnetForm'><nav>Home</nav><article><p>Own text</p></article></form>",
    "<form id='aspnetForm'><div class='menu'>Home and a long list of other places</div><p>Own text</p></form><p>Foot</p>",
])
def test_what_holds_the_page_is_not_hidden(page):
    assert "Own text" in shown(page)
    assert "Home" not in " ".join(shown(page))


def test_surroundings_stay_hidden():
    page = ("<div class='sidebar'>Side</div><article><p>Own text</p><div class='share'>Share</div></article>"
            "<form><label>Your name</label></form><div class='related'><article>Other text</article></div>"
            "<section id='comments'><article>A comment</article></section><div role='search'>Find</div>")
    assert shown(page) == ["Own text"]


def test_an_unclosed_menu_ends_at_the_article():
    assert shown("<nav><a href='/'>Home</a><article><p>Own text</p></article>") == ["Own text"]


def texts(spark, pages):
    frame = spark.createDataFrame([(i, f"http://{host}/{i}", html, "x") for i, (host, html) in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in main_text(frame).collect()}


def test_templates_of_several_layouts(spark):
    """Menus without a telling name, on a host with two layouts and on one with four pages."""
    def news(i):
        standard = "<p>Prices include tax.</p>" if i % 2 else ""
        return (f"<body><div class='top'><p>Start</p><p>Products</p></div><div><p>News {i}</p>{standard}<p>More about {i}</p></div>"
                "<div class='end'><p>Terms of use</p></div></body>")

    def shop(i):
        return (f"<body><div class='bar'><p>Basket</p><p>Your account</p></div><div><p>Item {i}</p></div>"
                "<div class='end'><p>Terms of use</p></div></body>")

    pages = [("a.test", news(i)) for i in range(12)] + [("a.test", shop(i)) for i in range(12, 16)] + [("b.test", shop(i)) for i in range(16, 20)]
    found = texts(spark, pages)
    for i in range(12):
        assert found[i] == f"News {i}\n" + ("Prices include tax.\n" if i % 2 else "") + f"More about {i}"
    assert all(found[i] == f"Item {i}" for i in range(12, 20))


def test_comments_without_a_telling_name(spark):
    def page(i):
        remarks = "".join(f"<div class='c'><p class='t'>Remark {i} {n}</p><p class='r'>Reply</p></div>" for n in range(1 + i % 4))
        return f"<body><div><p>Story {i}</p><p>It goes on {i}</p></div><div>{remarks}</div></body>"

    found = texts(spark, [("c.test", page(i)) for i in range(8)])
    assert found == {i: f"Story {i}\nIt goes on {i}" for i in range(8)}


def test_odd_pages(spark):
    same = "<body><p>The only text</p></body>"
    found = texts(spark, [("d.test", same)] * 4 + [("e.test", None), ("e.test", ""), ("e.test", "<p>One\n two")])
    assert found == {0: "The only text", 1: "The only text", 2: "The only text", 3: "The only text", 4: "", 5: "", 6: "One two"}
    assert texts(spark, []) == {}
