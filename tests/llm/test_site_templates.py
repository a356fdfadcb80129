"""Tests for main text extraction. All pages and hosts are synthetic, and some are deliberately malformed."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coinherit.llm.html_page import Page, TemplateHashes
from coinherit.llm.site_templates import extract_main_text
from tests.llm import brute_force, made_up


def extract_main_texts(spark, pages, **options) -> list[str]:
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    extracted_df = extract_main_text(
        made_up.with_colliding_columns(pages_df), **options
    )
    return [row.text for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a \t\n b<b>c</b><br>d</p><p>e&amp;f &#233;&lt;p&gt;&nbsp;",
            "a bc d\n\ne&f é<p>\xa0",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c -->a<noscript>n</noscript>",
            "a",
        ),
        (
            "<nav>n</nav><div>x</div><article><h1>t</h1><p><b>a<p>b</article><footer>f",
            "t\n\na\n\nb",
        ),
        (
            "<header>site</header><main><header>t</header>a<aside>s</aside>b</main>",
            "t\n\na\n\nb",
        ),
        (
            "<div class='top-ad'>x</div><div id=cookieNotice>y</div><div class=shadow>a</div>",
            "a",
        ),
        (
            "<article>a</article><section class=comments><article>reader</article></section>",
            "a",
        ),
        (
            "<form><div class=with-sidebar><main>a<form>f<input></form></main></div></form>",
            "a",
        ),
        (
            "<p>a <span class=ad>x</span>b<button>go</button><p hidden>h<p style='display: none'>h",
            "a b",
        ),
        (
            "<li><a href=/>Home</a><li><a href=/b>Blog</a><p>see <a href=/c>this</a> here",
            "see this here",
        ),
        (
            "<table><tr><td class=menu>m<td>a<tr><td>b</table></div></p><h2 id=how-to-share>c",
            "a\n\nb\n\nc",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![if x]>a < b", "a < b"),
        ("<nav>only</nav>", ""),
        (
            "<div class='content has-sidebar'><article><h2>t</h2><p>a</article></div>",
            "t\n\na",
        ),
        (
            "<div class=sidebar-layout><h2>t</h2><p>story</p><div class=sidebar>s</div></div>",
            "t\n\nstory",
        ),
        (
            "<article class='post category-social tag-ads promo'><h2>t</h2><p>a</article>",
            "t\n\na",
        ),
        ("<form><div class=menu>m</div><div>a story</div></form>", "a story"),
        (
            "<main><h1>t</h1><p>Long body</p><article>teaser</article></main>",
            "t\n\nLong body\n\nteaser",
        ),
        ("See <a class='related' href=x>this study</a> now", "See this study now"),
        (
            "<div class=ad><p>a long advert<p>in two parts</div><article>a</article><form>sign up</form>",
            "a",
        ),
    ],
)
def test_extracts_main_text_using_markup_only(html, text):
    assert Page(html, None).main_text()[:2] == (text, 0)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <nav> <a </ <!-- <![ > &# x <script> <div>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    page = Page("".join(fragments), 1)
    full_page_template = TemplateHashes(
        page.subtrees(), page.subtrees(), [slot for slot, _, _ in page.slots()]
    )
    assert bool(page.main_text(full_page_template)[0]) == bool(page.main_text()[0])


def test_subtree_removal_matches_brute_force(spark):
    rng, trees = random.Random(4), []
    for i in range(40):
        list_blocks = [
            ("div", *(("li", f"item {rng.randrange(40)}") for _ in range(2)))
            for _ in range(3)
        ]
        trees.append(
            (
                f"//host{i % 3}",
                [*list_blocks, ("section", ("p", made_up.random_text(rng, 30)))],
            )
        )
    pages = [(host, "".join(map(brute_force.as_html, page))) for host, page in trees]
    actual = extract_main_texts(spark, pages, min_repeat_share=1, use_markup=False)
    assert (
        actual
        == brute_force.remove_templates(trees, 3)
        != brute_force.remove_templates(trees, 99)
    )


def test_removes_rotating_ads_even_when_text_is_unique(spark):
    rng = random.Random(5)
    articles = [
        (made_up.random_text(rng, 4), made_up.random_text(rng, 2 if i == 7 else 40))
        for i in range(20)
    ]
    pages = [
        (
            "//a",
            f"<div>Buy our fine product number {i % 16} today</div><h1>{title}</h1><div><p>{body}</div>",
        )
        for i, (title, body) in enumerate(articles)
    ]
    assert extract_main_texts(spark, pages) == [*map("\n\n".join, articles)]


def test_preserves_text_shared_by_article_revisions(spark):
    rng = random.Random(6)
    paragraphs = [made_up.random_text(rng, count) for count in (30, 40, 30)]
    dated_revisions = [[f"Updated {i} May", *paragraphs] for i in range(5)]
    edited_revisions = [
        [paragraphs[0], f"{paragraphs[1]} {i}", paragraphs[2]] for i in range(5)
    ]
    pages = [
        ("//a", f"<div>{blocks[0]}</div><p>{'<p>'.join(blocks[1:])}")
        for blocks in dated_revisions
    ]
    pages += [
        ("//b", f"<article><p>{'<p>'.join(blocks)}</article>")
        for blocks in edited_revisions
    ]
    assert extract_main_texts(spark, pages) == [
        *map("\n\n".join, dated_revisions + edited_revisions)
    ]


def test_detects_templates_per_host_without_semantic_markup(spark):
    rng = random.Random(1)
    bodies = [made_up.random_text(rng, 60) for _ in range(16)]

    def make_page_html(page_id: int) -> str:
        offer = f"<div id=x{page_id}><div>Offer {page_id % 3}</div></div>"
        return f"<div>Welcome</div>{offer}<div><p>{bodies[page_id]}<div>Print this</div></div><div>(c) us</div>"

    hosts = (
        ["https://big.example/"] * 6
        + ["HTTP://user@BIG.example:80/?"] * 6
        + ["//small.example/"] * 2
    )
    urls = [f"{host}{i}" for i, host in enumerate(hosts)] + [None, "no url"]
    actual = extract_main_texts(
        spark, [(url, make_page_html(i)) for i, url in enumerate(urls)]
    )
    assert actual[:12] == bodies[:12]
    assert actual[12:] == [
        f"Welcome\n\nOffer {i % 3}\n\n{bodies[i]}\n\nPrint this\n\n(c) us"
        for i in range(12, 16)
    ]


def test_preserves_article_text_repeated_only_on_some_pages_or_in_duplicates(spark):
    rng = random.Random(2)
    articles = [
        [made_up.random_text(rng, 20), *["A favourite saying."] * (i < 5)]
        for i in range(10)
    ]
    articles += [articles[0]] * 50 + [[made_up.random_text(rng, 50_000)]]
    pages = [
        (
            f"http://a.example/{i}",
            f"<nav>{i}</nav><article><p>{'<p>'.join(blocks)}<p>Follow us!</article>",
        )
        for i, blocks in enumerate(articles)
    ]
    assert extract_main_texts(spark, pages) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_returns_one_output_row_per_input_row(spark):
    rows = [(1, "//a", "<p>x")] * 4 + [
        (None, None, None),
        (2, "//a", ""),
        (None, "//a", "y"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    actual = [row[:3] for row in extract_main_text(pages_df).collect()]
    expected = [(1, "//a", "x")] * 4 + [
        (2, "//a", ""),
        (None, "//a", "y"),
        (None, None, ""),
    ]
    assert sorted(actual, key=str) == expected
    assert extract_main_texts(spark, []) == []
