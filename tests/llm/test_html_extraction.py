"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blottermap.llm import queries
from blottermap.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_landmarks,
)
from blottermap.llm.html_tokens import tokenize
from tests.llm.samples import collect_multiset, prose, table

SCHEMA = "page_id long, url string, html string"
FIRST = prose("first", 40)
SECOND = prose("second", 30)
NOISE = prose("noise", 25)
ARTICLE = f"Title {FIRST} {SECOND}"
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul>'
FRAGMENTS = [
    *"<p> </p> <li> <td> <h1> <nav> </nav> <main> </a> <a <![ <!-- &#x ; > x < <script>".split(),
    " ",
]

PAGES = {
    f"""<html><head><title>Site</title><script>var p = "</p><p>no";</script><body class="has-sidebar">
    <header><h1>Site</h1><nav>{MENU}</nav></header><div id="cookieNotice"><p>{NOISE}</p></div>
    <main><article><header><h1>Title</h1></header><p>{FIRST}<aside><p>{NOISE}</p></aside><p class="ad">{NOISE}
    <p>{SECOND}</p><form><label>Mail</label><input><button>Go</button></form><footer>Tags</footer></article>
    <article><h2>Teaser</h2><p>{NOISE}</p></article>
    <section id="comments"><article><p>{prose("comment", 500)}</p></article></section></main>""": ARTICLE,
    f"""<form><div class="with-sidebar"><div>{MENU}</div><div><h1>Title</h1><p>{FIRST}</p><div hidden>{NOISE}</div>
    <p>{SECOND}</p></div><div><div><a href="/c">About us</a></div></div></div></form>""": ARTICLE,
    "<article><h1>A</h1><p><b>un<i>bro</i>ken<!-- <p>no -->\n\t word<br>next</p><ul><li><a>end</a></ul>": (
        "A unbroken word next end"
    ),
    "<main><p title='a > b'>&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy; 1 < 2&nbsp;!</p>": "<b> &amp; é😀 © 1 < 2\xa0!",
    '<article><pre><span class="comment"># kept</span></pre><table><tr><td>1<td>2</table></article>': "# kept 1 2",
    "<article>" + "<div>" * 20_000 + f"<p>{FIRST}" * 2_000: " ".join([FIRST] * 2_000),
    f"<P CLASS = x>&#{'0' * 5_000}65;&#{'9' * 5_000};&#xD800;<!-->b<SCRIPT/>c<P Class=ad>no": "A\ufffd\ufffdbc",
    "open tags" + "<a " * 200_000: "open tags",
    "open comments" + "<!--" * 200_000: "open comments",
    "just  text": "just text",
    f"<nav>{MENU}</nav><style>p {{}}</style><![odd]><svg/><script>never closed": "",
    "": "",
    None: "",
}

# The same page in four layouts. Only the first has landmark elements, and the last two have no descriptive ids or classes.
LAYOUTS = {
    "landmarks": """<header>Site<nav>{menu}</nav></header><div class="x0">{notice}</div><article>{title}{body}</article>
        <div class="x1">{comments}</div><aside>{sidebar}</aside><footer>{notice}</footer>""",
    "names": """<div id="top"><h1>Site</h1>{menu}</div><div class="cookie">{notice}</div><div id="content">{title}
        <div class="text">{body}</div><div id="comments">{comments}</div></div><div class="side">{sidebar}</div>""",
    "anonymous": """<div>{menu}</div><div><p>{notice}</p></div><div><div>{title}{body}<div>{comments}</div></div>
        <div>{sidebar}</div></div><div>{notice}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{sidebar}<td>{title}{body}<tr><td><td>{comments}</table>""",
}


def make_page_with_layout(layout: str, seed: int) -> tuple[str, str]:
    """Return HTML and expected text for an article with a list, a table and links, surrounded by boilerplate prose."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return prose(rng.random(), rng.randint(min_words, max_words))

    blocks = [
        f"<p>{make_text(10, 60)} <a href='/'>{make_text(1, 3)}</a> {make_text(1, 30)}</p>"
        for _ in range(rng.randint(1, 6))
    ]
    blocks += [
        f"<ul><li>{make_text(1, 3)}<li>{make_text(1, 9)}</ul>",
        f"<table><tr><td>{make_text(1, 2)}<td>7</table>",
    ]
    title = f"<h1>{make_text(2, 8)}</h1>"
    body = "".join(rng.sample(blocks, len(blocks)))
    comments = "".join(
        f"<div class='x2'><b>{make_text(1, 1)}</b><p>{make_text(5, 80)}</div>"
        for _ in range(rng.randrange(4))
    )
    boilerplate = {
        "menu": MENU,
        "notice": make_text(8, 30),
        "sidebar": f"<h3>More</h3>{MENU}<p>{make_text(10, 70)}</p>",
    }
    page = LAYOUTS[layout].format(
        title=title, body=body, comments=comments, **boilerplate
    )
    return page, " ".join(re.sub("<[^>]*>", " ", title + body).split())


def make_page_without_landmarks(seed: int, notice_words: int) -> tuple[str, str]:
    """Return HTML and expected text for a page with no landmarks: content in table cells, boilerplate in paragraphs."""
    cells = [
        prose((seed, index), 3 + (seed * 7 + index * 11) % 40)
        for index in range(1 + seed % 5)
    ]
    rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
    notice = f"<div><p>{prose(seed, notice_words + seed % 30)}</p></div>"
    return f"<div>{MENU}</div>{notice}<table>{rows}</table>{notice}", " ".join(cells)


def count_exact_matches(
    spark, labelled_pages: list[tuple[str, str]], weights: TokenWeights
) -> int:
    pages = table(
        spark,
        [(page_id, None, page) for page_id, (page, _) in enumerate(labelled_pages)],
        SCHEMA,
    )
    return sum(
        row.text == labelled_pages[row.page_id][1]
        for row in extract_main_text(pages, weights).collect()
    )


@given(st.lists(st.integers(-9, 9), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -5, 2]) == slice(1, 2)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_tokenize_normalizes_whitespace_for_any_markup(fragments):
    assert all(
        token.text == " ".join(token.text.split())
        for token in tokenize("".join(fragments))
    )


def test_extracts_articles_from_edge_case_pages(spark):
    rows = [(page_id, None, page) for page_id, page in enumerate(PAGES)] + [
        (None, "u", "just  text")
    ] * 2
    pages = table(spark, rows, SCHEMA)
    expected = Counter(
        (page_id, url, PAGES[page], len(PAGES[page])) for page_id, url, page in rows
    )
    assert collect_multiset(extract_main_text(pages, TokenWeights())) == expected


@pytest.mark.parametrize("notice_words", [10, 150])
def test_fitted_weights_generalize_to_held_out_pages(spark, notice_words):
    pages = [make_page_without_landmarks(seed, notice_words) for seed in range(200)]
    weights = fit_weights(
        table(spark, [*pages[:60], (None, None)], "html string, text string")
    )
    assert (
        weights.weight(("sparse", "words", "p", "4"))
        > 0
        > weights.weight(("dense", "layout tag", "td", "0"))
    )
    assert count_exact_matches(spark, pages[100:], weights) >= 95


def test_default_weights_misclassify_long_boilerplate_as_article(spark):
    assert (
        count_exact_matches(
            spark,
            [make_page_without_landmarks(seed, 150) for seed in range(100, 200)],
            TokenWeights(),
        )
        < 50
    )


@pytest.fixture(scope="module")
def landmark_weights(spark):
    pages = [
        (page_id, None, make_page_with_layout("landmarks", page_id)[0])
        for page_id in range(200)
    ]
    return fit_weights(label_by_landmarks(table(spark, pages, SCHEMA)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_landmark_weights_generalize_to_other_layouts(spark, landmark_weights, layout):
    assert (
        count_exact_matches(
            spark,
            [make_page_with_layout(layout, seed) for seed in range(200, 400)],
            landmark_weights,
        )
        >= 190
    )


def test_training_sample_size_is_bounded(spark):
    pages = table(
        spark,
        [(page_id, None, "<article>a b</article>") for page_id in range(2_000)],
        SCHEMA,
    )
    assert (
        60
        < label_by_landmarks(pages, max_pages=100).filter("text = 'a b'").count()
        < 140
    )


def test_empty_input_returns_no_texts(spark):
    pages = table(spark, [], SCHEMA)
    assert (
        extract_main_text(pages, fit_weights(label_by_landmarks(pages))).collect() == []
    )


def test_extracts_sample_articles_with_and_without_landmarks(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = {}
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(queries.main_texts(spark, data_dir).select("page_id", "text").collect())
        == expected
    )

    weights = fit_weights(
        label_by_landmarks(
            table(spark, [tuple(page.values()) for page in pages[::2]], SCHEMA)
        )
    )
    landmark_re = re.compile('(?<=[</])(article|nav|footer|div class="ad")>')
    unmarked_df = table(
        spark,
        [
            (page["page_id"], None, landmark_re.sub("div>", page["html"]))
            for page in pages[1::2]
        ],
        SCHEMA,
    )
    exact_matches = [
        row.text == expected[row.page_id]
        for row in extract_main_text(unmarked_df, weights).collect()
    ]
    assert sum(exact_matches) >= 0.95 * len(exact_matches)
