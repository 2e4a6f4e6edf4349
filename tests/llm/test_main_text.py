"""The pages are made up; each has one trap that web pages are known for."""

import pytest

from skyledger.llm.html_blocks import page_blocks
from skyledger.llm.main_text import article_blocks, best_container, extract_main_text, page_texts, text_at

STORY = ["The first paragraph of the story, long enough to count.", "The second one goes on &amp; on, as stories do."]
TEXT = "The first paragraph of the story, long enough to count.\n\nThe second one goes on & on, as stories do."
BODY = "".join(f"<p>{p}</p>" for p in STORY)
LINKS = "".join(f'<li><a href="/{i}">A link to some other story {i}</a></li>' for i in range(9))


def text_of(page):
    return text_at(article_blocks(page), None)


@pytest.mark.parametrize(
    "page",
    [
        f"<body><nav><ul>{LINKS}</ul></nav><article>{BODY}</article><footer>&copy; us</footer></body>",
        f'<body><ul class="x">{LINKS}</ul><div class="post-17">{BODY}</div>',
        f'<div class="content no-sidebar">{BODY}</div><div id="comments"><p>{"I disagree. " * 40}</p></div>',
        f'<main>{BODY}<div class="ad-slot">Buy it now</div><form>Your mail <input name="m"></form></main>',
        f'<div class="cookieNotice">We use cookies</div><section>{BODY}</section><aside>{BODY}</aside>',
        f'<article><script>if (a<b) document.write("<p>no</p>")</script><style>p{{}}</style>{BODY}</article>',
        f"<article><!-- <p>old</p> -->{BODY}</article><!-- no end <p>more</p>",
        f"<ARTICLE>{BODY.replace('p>', 'P>')}</ARTICLE>",
        "<article><p>" + "<p>".join(STORY),
        "<article><p><b>" + "<br></i><p><i>".join(s.replace(" ", "\n\t ") for s in STORY) + '<p class="',
        f'<article title="a > b" data-x=\'<p>\'>{BODY}</article>',
        "<article>" + BODY.replace("story", "<a href='/s'>sto</a>ry") + "</article>",
        f"<div><div>{BODY.replace('</p><p>', '</p><hr></span><p>')}</div></div>",
    ],
)
def test_only_the_article_is_left(page):
    assert text_of(page) == TEXT


def test_headings_and_sections_belong_to_the_article():
    assert text_of(f"<div><h1>A title</h1><div>{BODY}</div></div>") == "A title\n\n" + TEXT
    sections = "".join(f"<section><h2>Part {i}</h2>{BODY}</section>" for i in range(3))
    assert text_of(f"<article><h1>A title</h1>{sections}</article>").count(TEXT) == 3


def test_list_items_table_cells_and_character_references():
    page = "<article><ul><li>one<li>two</ul><table><tr><td>x&lt;y<td>&#8364;&nbsp;5 &copy<tr><td>z</table></article>"
    assert [b.text for b in page_blocks(page)] == ["one", "two", "x<y", "€ 5 ©", "z"]


def test_pages_without_an_article():
    for page in ("", "   ", "<p", "<html></html>", "<nav>menu</nav>", "<!--", "<script>x"):
        assert text_of(page) == ""
    assert text_of("plain text, a < b") == "plain text, a < b"


def test_numbers_in_classes_do_not_split_a_site():
    paths = {best_container(article_blocks(f'<div class="post post-{i}a7">{BODY}</div>')).path for i in range(5)}
    assert len(paths) == 1


def test_pages_follow_their_host(spark, tmp_path):
    """On one page of the host a long remark outweighs the article."""
    page = '<div class="story"><p>{}</p></div><div class="remarks"><p>{}</p></div>'
    rows = [(i, f"https://User@Site.example:80/{i}", page.format(f"Story {i} " * 9, "Nice.")) for i in range(4)]
    rows.append((4, "http://site.example?x", page.format("Short story.", "No, never! " * 50)))
    rows.append((5, "http://other.example/", page.format("Short story.", "No, never! " * 50)))
    rows += [(6, None, f"<article>{BODY}</article>"), (7, "http://site.example/7", None), (8, "not a url", "")]
    rows += [(9, "http://site.example/9", f"<article>{BODY}</article>")] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert texts[0] == ("Story 0 " * 9).strip() and texts[4] == "Short story."
    assert texts[5].startswith("No, never!")
    assert texts[6] == texts[9] == TEXT and texts[7] == texts[8] == ""


def test_clashing_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([("old", "http://a.example", f"<p>{STORY[0]}</p>", 1)], "text string, url string, html string, path int")
    found = extract_main_text(pages)
    assert found.columns == pages.columns
    assert found.first().text == STORY[0]
    assert extract_main_text(pages.limit(0)).count() == 0
