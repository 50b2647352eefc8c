"""Test main text extraction on pages with a known article. All pages and comments are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.corpus import read_corpus
from reelmart.llm.html_blocks import parse_page
from reelmart.llm.main_text import TagPaths, extract_main_text, with_main_text
from tests.llm.samples import generate_text
from tests.support import make_df, collect_rows, get_sample_dir, collect_tuples

LAYOUTS = {
    "semantic": """
        <header><h1>Site</h1><p>{notice}</p></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}
        <section>{replies}</section></article></main>
        <aside><p>{about}</p></aside><form><p>{notice}</p></form><footer>{legal}</footer>""",
    "labelled": """
        <div id="cookie-notice">{notice}</div><div class="top menu">{menu}</div>
        <div class="page with-sidebar"><div class="post"><div class="post-header"><h2>{title}</h2>
        </div><div class="text">{first}<p class="ad">{advert}</p>{rest}</div>
        <div id="comments">{comments}</div></div><div class="sidebar"><p>{about}</p></div></div>
        <div class="footer">{legal}</div>""",
    "meaningless classes": """
        <div class="c1"><p>{notice}</p></div><div class="c2">{menu}</div>
        <div class="c3"><div class="c4"><h1>{title}</h1>{first}<div class="c5">{advert}</div>{rest}
        {menu}</div><div class="c6">{comments}</div><div class="c7"><p>{about}</p></div></div>
        <div class="c8"><p>{legal}</p></div>""",
    "no classes": """
        <div><p>{notice}</p></div><div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div>{comments}</div><div><p>{about}</p></div><div><p>{legal}</p></div>""",
    "table in a form": """
        <form><table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td><p>{about}<tr><td>{comments}<tr><td>{legal}</table></form>""",
    "headline apart": """
        <div><p>{notice}</p></div><div><h1>{title}</h1></div><div>{first}{rest}</div>
        <div>{comments}</div><div><p>{about}</p></div>""",
    "no headline": """
        <div>{notice}</div>{menu}<div><p>{title}</p>{first}{rest}</div><div>{comments}</div>
        <div>{legal}</div>""",
}


def generate_sentence(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split()).rstrip(".") + "."


def build_page(layout: str, seed: int) -> tuple[str, str]:
    """Return ``(html, article_text)`` for a page with more comment text than article text."""
    title = generate_sentence(seed, 6)
    paragraphs = [generate_sentence(seed + n, 20 + 15 * n) for n in range(1, 6)]
    replies = [
        f"<div>reader{n}</div><p>{generate_sentence(seed + 50 + n, 35)}</p>"
        for n in range(12)
    ]
    links = "".join(
        f'<li><a href="/{n}">{generate_sentence(n, 4)}</a>' for n in range(30)
    )
    body = LAYOUTS[layout].format(
        title=title,
        first="<p>{}</p><h2>Part two</h2><p>{}".format(*paragraphs),
        rest="""<ul><li>salt<li>flour</ul><p>{}</p><blockquote><p>No.</p></blockquote><p>{}</p>
            <div class="wide"><table><tr><th>Year<td>1999</table></div><p>{}</p>
            <p>End</p>""".format(
            *paragraphs[2:]
        ),
        menu=f"<ul>{links}</ul>",
        comments="".join(f"<div>{reply}</div>" for reply in replies),
        replies="".join(f"<article>{reply}</article>" for reply in replies),
        notice=generate_sentence(seed + 10, 25),
        advert=generate_sentence(seed + 11, 12),
        about=generate_sentence(seed + 12, 50),
        legal=generate_sentence(seed + 13, 30),
    )
    p1, p2, p3, p4, p5 = paragraphs
    lines = [
        title,
        p1,
        "Part two",
        p2,
        "salt",
        "flour",
        p3,
        "No.",
        p4,
        "Year",
        "1999",
        p5,
    ]
    page = f"<html><head><title>{title} | Site</title></head><body>{body}</body></html>"
    return page, "\n".join([*lines, "End"])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    for seed in range(0, 2000, 100):
        page, article = build_page(layout, seed)
        assert extract_main_text(page) == article


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="page has-sidebar"><div class="post">{}</div></div>',
        '<article class="post tag-social category-ads">{}</article>',
        '<main class="content-with-sidebar">{}</main>',
        '<div class="entry no_comments">{}</div>',
    ],
)
def test_modifier_css_classes_do_not_mark_article_as_boilerplate(wrapper):
    lines = [generate_sentence(1, 20), generate_sentence(2, 30)]
    boilerplate = f"<p>{generate_sentence(3, 200)}</p>"
    page = wrapper.format("".join(f"<p>{line}</p>" for line in lines))
    page += f'<div class="sidebar has-border">{boilerplate}</div><div class="casino-ad">{boilerplate}</div>'
    assert extract_main_text(page) == "\n".join(lines)


def test_keeps_heading_with_boilerplate_keyword_in_anchor_id():
    text = generate_sentence(1, 30)
    page = f"""<article><p>{text}</p><h2 id="side-effects">Side effects</h2><p>{text}</p>
        <h2 id="comments">Comments</h2><h2 id="reply-title">Have your say</h2></article>"""
    assert extract_main_text(page) == f"{text}\nSide effects\n{text}"


def test_removes_inline_ads():
    page = """<article><p>One <span class="ad-slot">Buy.</span><span class="lead added">two</span>.
        </p><ins class="wide advert">Buy <b>now</b>.</ins><p>Three.</p></article>"""
    assert extract_main_text(page) == "One two.\nThree."


def test_computes_text_and_punctuation_ratios_per_block_and_container():
    page = parse_page(
        "<div class=a><p>One, two.</p><p>Six<a href=x>link.</a></p></div>"
        + "<div class=b><h4>Who</h4><p>Hey!</p></div>" * 2
    )
    paths = TagPaths(page.elements, page.blocks, None)
    block_ratios = [
        [ratio[paths.of(block)] for ratio in paths.ratios()] for block in page.blocks
    ]
    assert block_ratios[0] == block_ratios[1] == [6, 12, 2, 4]
    assert block_ratios[3] == block_ratios[5] == [4, 4, 2, 2]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("  just\n text ", "just text"),
        (
            "<p>a &lt;p&gt; &amp;amp; &#233;&#x1F600; &xyz; 1 < 2",
            "a <p> &amp; é😀 &xyz; 1 < 2",
        ),
        (
            "<p>in<b>li</b>ne <a href=x>link</a>&nbsp; and more</p>",
            "inline link and more",
        ),
        ("<P><B>one<BR><P>two</B> three<br/>four", "one\ntwo three\nfour"),
        (
            "<script>a='</p><p>'</SCRIPT ><style>p{}</style><!-- <p>x --><p title='a>b'>y",
            "y",
        ),
        (
            "<p>shown<span hidden>not</span><i style='display: none'>not</i><svg/>!",
            "shown!",
        ),
        ("<p>text <button>Buy</button><select><option>a</select>only", "text only"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>kept</p><script>never closed", "kept"),
        ("<p>&#xD800;&#" + "9" * 5000 + ";&#0000000065;", "��A"),
        (
            "<nav><a href=x>Home</a></nav><div class=ad>Buy.</div><footer>Bye.</footer>",
            "",
        ),
        ("<a href=x>Home</a> | <a href=y>About</a>", ""),
        (
            "<div>A far longer notice, with marks.</div><article><p>Hi</p></article>",
            "Hi",
        ),
        (
            "<div class=a><p>Same.</p></div><div class=a><p>Same.</p></div>",
            "Same.\nSame.",
        ),
    ],
    ids=lambda value: value[:24],
)
def test_html_parsing_matches_browser_rendering(html, text):
    assert extract_main_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            re.findall(
                r"\S+|\s",
                """
    <p> </p> <div> </div> <a href=x> </a> <b> </b> <li> <ul> </ul> <td> <tr> <table> </table> <h1>
    </h2> <article> </article> <nav> <title> </title> <!-- --> < > " = &#1 &amp word, é <br>""",
            )
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>", "</i>", "<a id='", "<!--", "<", "<h2>x", "&#"]
)
def test_pathological_html_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_with_main_text_extracts_full_text_for_every_row(spark):
    lines = [generate_sentence(n, 40) for n in range(5000)]
    long_html = "<article>" + "".join(f"<p>{line}</p>" for line in lines)
    html_inputs = [None, "", "<p>😀</p>", "<p>😀</p>", long_html]
    schema = "page_id long, html string, text int, n_chars string"
    pages = make_df(spark, schema, [{"html": html, "text": 1} for html in html_inputs])
    expected_texts = ["", "", "😀", "😀", "\n".join(lines)]
    assert [
        (row["text"], row["n_chars"]) for row in collect_rows(with_main_text(pages))
    ] == [(text, len(text)) for text in expected_texts]
    assert with_main_text(make_df(spark, schema, [])).isEmpty()
    invalid_utf8_df = spark.sql("SELECT X'3C703E61FF' AS html")
    assert collect_tuples(with_main_text(invalid_utf8_df), "text") == {("a�",)}


def test_query_extracts_sample_articles_without_shuffle(spark):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    data_dir = get_sample_dir("sf0.1")
    pages = collect_rows(read_corpus(spark, data_dir, "pages"))
    expected = (
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    )
    extracted = queries.page_texts(spark, data_dir)
    assert collect_tuples(extracted) == {(*row, len(row[-1])) for row in expected}
    assert "Exchange" not in extracted._jdf.queryExecution().executedPlan().toString()
