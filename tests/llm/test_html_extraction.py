"""Test that article text is extracted exactly from synthetic HTML pages."""

import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
)
from tests.support.rows import column, make_df
from tillwatch.llm import html_extraction
from tillwatch.llm.html_extraction import WrapperSettings, extract_main_text
from tillwatch.llm.kernels.dom import NodeLabel, Node
from tillwatch.llm.kernels.tree_matching import simple_tree_matching
from tillwatch.llm.kernels.wrappers import extract_articles

PAGES_SCHEMA = "page_id long, url string, html string"
BOX_TEMPLATES = {
    "example": "<div class='example'><div class='title'>{0}</div><pre>{1}</pre></div>",
    "figure": "<div class='figure'><div class='frame'><div class='label'>{0}</div><p>{1}</p></div></div>",
    "named quote": "<div class='quote' id='{name}'><blockquote>{0}</blockquote><div class='by'>{1}</div></div>",
}


def article(n):
    """Return the title and paragraphs of synthetic article ``n``."""
    return make_text(5, f"title {n}"), [
        make_text(25, f"body {n} {part}") for part in range(2 + n % 3)
    ]


def wrap_in_tag(tag, parts):
    return "".join(f"<{tag}>{part}</{tag.split()[0]}>" for part in parts)


def make_link_items(n):
    return wrap_in_tag(
        "li",
        [
            f"<a href='/{k}'>{make_text(3, f'link {n} {k}')}</a>"
            for k in range(3 + n % 2)
        ],
    )


def semantic_page(n):
    title, body = article(n)
    return f"""<!DOCTYPE html><html><head><title>{title}</title><script>x = "</p><p>no";</script></head><body>
    <header><h1>Site</h1><nav><ul>{make_link_items(n)}</ul></nav></header><div class="cookie-notice">{make_text(40, -n)}</div>
    <div class="page has-sidebar"><main><article><header><h1>{title}</h1><p>By someone {n}</p></header>
    <p>{body[0]}<div class="adSlot">{make_text(9, f"ad {n}")}</div>{wrap_in_tag("p", body[1:])}<footer>Tags {n}</footer>
    </article><section id="comments">{wrap_in_tag("article", [make_text(90, f"reader {n}")])}</section></main>
    <aside>{make_text(200, f"side {n}")}</aside></div><form><label>Search {n}</label><input></form></body></html>"""


def opaque_page(n):
    """Build a page without semantic tags or class names, so boilerplate is only detectable by comparing pages."""
    title, body = article(n)
    comments = [
        f"<div class='u'>Reader {n} {k}</div><p>{make_text(40, f'reader {n} {k}')}</p>"
        for k in range(n % 4)
    ]
    banner = f"<div class='qz'>{make_text(8, f'offer {n}')}</div>" * (n % 2)
    return f"""<div class="w"><div class="k"><ul>{make_link_items(n)}</ul></div>{banner}
    <div class="t">{make_text(120, "terms")}</div><div class="c"><h1>{title}</h1>{wrap_in_tag("p", body[:1])}
    <div class="z">Join us today!</div>{wrap_in_tag("p", body[1:])}<p>Thanks for reading.</p>
    <div class="r"><ul>{make_link_items(-n)}</ul></div></div><div class="m">{wrap_in_tag("div class='e'", comments)}</div></div>"""


def table_page(n):
    title, body = article(n)
    return f"""<TABLE><TR><TD>{make_text(20, "welcome")}<TR><TD><UL>{make_link_items(n)}</UL><TD><H1>{title}</H1>
    <DIV>{"<BR><BR>".join(body)}</DIV><TD>{make_text(15, f"teaser {n}")}</TABLE><DIV>{make_text(20, "imprint")}"""


def div_page(n):
    """Build a page whose paragraphs are plain divs, with reader comments as their siblings."""
    title, body = article(n)
    comments = [
        f"<div class='u'>Reader {n} {k}</div><p>{make_text(60, f'reader {n} {k}')}</p>"
        for k in range(n % 4)
    ]
    return f"""<div class="header"><h1>Site</h1></div><div class="a">{make_text(35, f"offer {n}")}</div>
    <div class="post-header"><h1>{title}</h1>{n} May</div>
    <div class="b no-sidebar">{wrap_in_tag("div", body)}{wrap_in_tag("div class='e'", comments)}</div>"""


def sectioned_page(n):
    title, (lead, *body) = article(n)
    return f"""<article>{make_text(6, f"teaser {n}")}</article><div><h1>{title}</h1><div class="i">By someone {n}</div>
    <div class="j">{lead}</div><div class="k">{wrap_in_tag("section", [f"<p>{part}</p>" for part in body])}</div></div>"""


def make_page_with_boxes(n, n_boxes, box_template=BOX_TEMPLATES["example"], ending=""):
    """Return the HTML and expected text of an article that alternates paragraphs with two-part boxes."""
    title = make_text(5, f"title {n}")
    markup = []
    texts = []
    for k in range(n_boxes):
        paragraph, *parts = (
            make_text(size, f"box {n} {k} {size}") for size in (20, 4, 9)
        )
        markup.append(
            f"<p>{paragraph}</p>{box_template.format(*parts, name=parts[0].replace(' ', ''))}"
        )
        texts += [paragraph, *parts]
    return f"<article><h1>{title}</h1>{''.join(markup)}{ending}</article>", " ".join(
        [title, *texts]
    )


def expected_article_text(n):
    title, body = article(n)
    return " ".join([title, *body])


@pytest.mark.parametrize(
    "layout", [semantic_page, opaque_page, table_page, div_page, sectioned_page]
)
def test_infers_template_from_pages_of_same_host(layout):
    assert extract_articles([layout(n) for n in range(8)]) == [
        expected_article_text(n) for n in range(8)
    ]


def test_supports_multiple_layouts_per_host():
    layouts = [semantic_page, opaque_page, table_page]
    assert extract_articles([layouts[n % 3](n) for n in range(24)]) == [
        expected_article_text(n) for n in range(24)
    ]


@pytest.mark.parametrize("box", BOX_TEMPLATES)
@pytest.mark.parametrize("sizes", [[10], [24], [200], [10, 24, 200, 23]], ids=str)
def test_preserves_all_boxes_regardless_of_article_length(sizes, box):
    pages, texts = zip(
        *(
            make_page_with_boxes(n, n_boxes, BOX_TEMPLATES[box])
            for n, n_boxes in enumerate(sizes)
        )
    )
    assert extract_articles(list(pages)) == list(texts)


def test_removes_template_text_links_and_comments_from_long_articles():
    def make_ending(n):
        comments = [
            f"<div class='u'>Reader {n} {k}</div><p>{make_text(30, f'reader {n} {k}')}</p>"
            for k in range(n % 4)
        ]
        return (
            f"<div class='z'>Join us!</div><div class='r'>{make_link_items(n)}</div>"
            + wrap_in_tag("div class='e'", comments)
        )

    pages, texts = zip(
        *(
            make_page_with_boxes(n, n_boxes, ending=make_ending(n))
            for n, n_boxes in enumerate([5, 30, 2000, 60, 1900])
        )
    )
    assert extract_articles(list(pages)) == list(texts)


# Article content that resembles comments, boilerplate or template text. Each {} is filled with per-page text.
BOILERPLATE_LIKE_BODIES = {
    "adjacent sections": "<div class='section'><h2 class='heading'>{}</h2><p>{}</p></div>"
    * 3,
    "unnamed sections": "<div class='s'><h2 class='h'>{}</h2><p>{}</p></div>" * 3,
    "adjacent boxes": "<div class='example'><div class='title'>{}</div><pre>{}</pre></div>"
    * 2,
    "constant box titles": "<div class='b'><div class='t'>Example</div><pre>{}</pre></div>"
    * 2,
    "topic in a heading": "<h2 id='related-work'>{}</h2><p>{}</p><h2 id='comments'>{}</h2><p>{}</p>",
    "topic in a section": "<section id='social-impact'><h2>{}</h2><p>{}</p></section>",
    "topic in a paragraph": "<p class='market-share'>{}</p><div class='cookie-recipe'><p>{}</p></div>",
    "section named by its title": "<section id='navigation'><h2>{}</h2><p>{}</p><pre class='c'>go()</pre></section>",
    "unsigned records": "<div class='row'><div class='n'>{}</div><p>{}</p></div>" * 3,
    "comment in code": "<p>{} <code><span class='token comment'>{}</span></code></p>",
    "constant table": "<table><tr><th>Size<th>Price<tr><td>S<td>1</table>",
    "constant heading": "<h2>Ingredients</h2><p>{}</p><div class='h'><h2>Method</h2></div><p>{}</p>",
    "shared header row": "<table><tr class='header'><th>Name<th>Value</tr>"
    + "<tr><td>{}<td>{}</tr>" * 2
    + "</table>",
    "header row of plain cells": "<table><thead><tr><td>Name<td>Value</thead><tr><td>{}<td><a href=x>{}</a></table>",
}
BOILERPLATE_LIKE_CONTAINERS = {
    "plain": "<article><h1>{}</h1>%s</article>",
    "category": "<article class='post category-social'><h2>{}</h2>%s</article>",
    "layout name": "<div class='content-sidebar-wrap'><article><header><h2>{}</h2></header>%s</article></div>",
    "states": "<div class='page nav-open'><article class='post comments-open'><h2>{}</h2>%s</article></div>",
    "doubtful furniture": "<form><div class='sidebar-right'><div><h2>{}</h2>%s</div></div></form>",
    "no landmark": "<div class='content-sidebar-wrap'><h2>{}</h2>%s</div>",
}


def make_page_from_layout(n, layout):
    """Return a page containing an article built from ``layout``, and the full text of that article."""
    article_html = layout.format(
        *(make_text(9, f"part {n} {k}") for k in range(layout.count("{}")))
    )
    comments = wrap_in_tag(
        "div class='comment'",
        [f"<b>Reader</b><p>{make_text(30, f'reader {n} {k}')}</p>" for k in range(2)],
    )
    text = " ".join(re.sub("<.*?>", " ", article_html).split())
    return (
        f"<nav>{make_link_items(n)}</nav>{article_html}{comments}<footer>Imprint</footer>",
        text,
    )


@pytest.mark.parametrize("part", BOILERPLATE_LIKE_BODIES)
@pytest.mark.parametrize("outside", BOILERPLATE_LIKE_CONTAINERS)
def test_preserves_boilerplate_like_content_regardless_of_page_count(outside, part):
    for ending, n_pages in product(
        ["<p>{}</p>", ""], [1, 5, 6, 200 if outside == "plain" else 20]
    ):
        layout = BOILERPLATE_LIKE_CONTAINERS[outside] % (
            "<p>{}</p>" * 3 + BOILERPLATE_LIKE_BODIES[part] + ending
        )
        pages, texts = zip(*(make_page_from_layout(n, layout) for n in range(n_pages)))
        assert extract_articles(list(pages)) == list(texts)


@pytest.mark.parametrize("layout", [semantic_page, opaque_page])
@pytest.mark.parametrize(
    "unclosed",
    ["<div>", "<div class='w'><span hidden>x</span>", "<section><nav>menu</nav>"],
)
def test_removes_boilerplate_under_deeply_nested_unclosed_tags(layout, unclosed):
    for depth in (90, 101, 500):
        assert extract_articles([unclosed * depth + layout(n) for n in range(8)]) == [
            expected_article_text(n) for n in range(8)
        ]
    assert extract_articles(
        [f"<p>seen</p><div hidden>{unclosed * 500}unseen", "<nav>" * 5000 + "menu"]
    ) == ["seen", ""]


def test_removes_link_list_with_its_constant_heading():
    pages, texts = zip(
        *(
            make_page_with_boxes(
                n, 2, ending=f"<h3>Read on</h3><div>{make_link_items(n)}</div>"
            )
            for n in range(2)
        )
    )
    assert extract_articles(list(pages)) == list(texts)


def test_preserves_short_lead_and_removes_byline():
    layout = "<div><h1>{}</h1>%s<div class='j'>{}</div><div class='k'><p>{} {}</p><p>{} {}</p><p>{}</p></div></div>"
    pages = [
        make_page_from_layout(n, layout % f"<div class='i'>{n} May</div>")[0]
        for n in range(4)
    ]
    assert extract_articles(pages) == [
        make_page_from_layout(n, layout % "")[1] for n in range(4)
    ]


def reference_tree_matching(left, right):
    """Return the score and matching for two nodes' descendants, using the full dynamic programming table."""
    dp = [[(0, {})] * (len(right.children) + 1)]
    for i, a in enumerate(left.children):
        dp.append([(0, {})])
        for j, b in enumerate(right.children):
            candidates = [dp[i][j + 1], dp[-1][j]]
            if a.label == b.label or a.label.names & b.label.names:
                (child_score, child_pairs), (prev_score, prev_pairs) = (
                    reference_tree_matching(a, b),
                    dp[i][j],
                )
                candidates.append(
                    (
                        prev_score + child_score + 1 + (a.label == b.label),
                        prev_pairs | {j: (i, child_pairs)},
                    )
                )
            dp[-1].append(max(candidates, key=lambda candidate: candidate[0]))
    return dp[-1][-1]


LABELS = st.frozensets(st.sampled_from("ab")).map(lambda names: NodeLabel("div", names))
TREES = st.recursive(
    LABELS.map(Node),
    lambda children: st.tuples(LABELS, st.lists(children)).map(
        lambda pair: Node(*pair)
    ),
)


@given(
    st.lists(TREES, max_size=3),
    st.lists(TREES, max_size=12),
    st.lists(TREES, max_size=12),
)
def test_tree_matching_agrees_with_reference(prefix, left_suffix, right_suffix):
    left, right = (
        Node(NodeLabel("#page"), prefix + suffix)
        for suffix in (left_suffix, right_suffix)
    )
    assert simple_tree_matching(left, right) == reference_tree_matching(left, right)[1]


def test_detecting_template_text_requires_multiple_pages():
    assert "Join us today!" in extract_articles([opaque_page(2)])[0]
    assert extract_articles([semantic_page(1)]) == [expected_article_text(1)]


def test_duplicate_articles_are_not_treated_as_template_text():
    pages = [semantic_page(1).replace("Search", f"Visit {n}") for n in range(6)]
    assert extract_articles(pages * 2) == [expected_article_text(1)] * 12


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>old &#x1F600; &copy; 1 < 2</p>",
            "a &lt; bold 😀 © 1 < 2",
        ),
        (
            "<p title='a>b'> one \n\t two<br>three<p>four<!-- <p>no --></i></div>",
            "one two three four",
        ),
        (
            "<p>seen <span hidden>unseen</span> too<style>p{}</style><script>never closed",
            "seen too",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("plain text", "plain text"),
        pytest.param("&#" + "9" * 5000, "\ufffd", id="huge reference"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<article>" + "<div>w</div>" * 20_000, " ".join("w" * 20_000), id="wide"
        ),
    ],
)
def test_parses_html_like_a_browser(html, text):
    assert extract_articles([html]) == [text]


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> </p> <h1> </h1> <article> </article> <header> <main> <li> <td> <a> </a> "
                "<span\tclass=ad> </span> <section> <form> <p\tclass=x> <div\tclass=x> <!-- < > ' x y".split(
                    " "
                )
            ),
            max_size=25,
        ).map("".join),
        max_size=5,
    )
)
def test_malformed_html_yields_one_whitespace_normalised_text_per_page(pages):
    texts = extract_articles(pages)
    assert len(texts) == len(pages) and all(
        text == " ".join(text.split()) for text in texts
    )


@pytest.mark.usefixtures("small_batches")
def test_splits_large_host_and_preserves_edge_case_rows(spark):
    rows = [
        (f"https://Big.example/{n}", opaque_page(n), expected_article_text(n))
        for n in range(120)
    ]
    rows += [
        (f"https://small.example/{n}", table_page(n), expected_article_text(n))
        for n in range(3)
    ]
    rows += [
        ("https://copies.example/", semantic_page(4), expected_article_text(4))
    ] * 150
    rows += [
        (None, semantic_page(5), expected_article_text(5)),
        ("https://big.example/", None, ""),
        (None, "", ""),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(rows)]
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "cohort"),
        WrapperSettings(cohort_pages=30),
    )
    assert column(extracted_df, "text", "page_id") == [text for _, _, text in rows]
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_duplicate_pages_are_extracted_once_without_splitting_host(spark, monkeypatch):
    row_counts = []
    original_clustered = html_extraction.clustered

    def clustered_spy(df, *args):
        row_counts.append(df.count())
        return original_clustered(df, *args)

    monkeypatch.setattr(html_extraction, "clustered", clustered_spy)
    rows = [
        (f"https://a.example/{n}", opaque_page(n), expected_article_text(n))
        for n in range(10)
    ]
    rows += [rows[0]] * 1000 + [(None, None, "")] * 1000
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(rows)]
    )
    assert column(extract_main_text(pages_df), "text", "page_id") == [
        text for _, _, text in rows
    ]
    assert row_counts == [11]


def test_splitting_a_cohort_never_isolates_a_page(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://a.example/{n}", opaque_page(n)) for n in range(9)],
    )
    extracted_df = extract_main_text(pages_df, WrapperSettings(cohort_bytes=1))
    assert column(extracted_df, "text", "page_id") == [
        expected_article_text(n) for n in range(9)
    ]
