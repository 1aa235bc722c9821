"""Tests for wrapper inference and main text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm import queries, wrappers
from gaugeflow.llm.extraction import extract_main_text, infer_wrappers
from gaugeflow.llm.html_tokens import tokenize
from tests.llm.plain import generate_prose

MENU = "".join(f'<a href="/{n}">Section {n}</a> ' for n in range(6))
COOKIE_NOTICE = generate_prose(900, 6)

# Page templates with placeholders for a headline, paragraphs, a rotating ad and reader comments.
LAYOUTS = {
    "declared": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <div class="cookie-bar">{COOKIE_NOTICE}</div>
        <main><article><header><h1>{{title}}</h1><p>By someone</p></header>{{body}}
        <div class="ad">{{advert}}</div><form><p>Your mail</p></form>
        <section id="comments">{{comments}}</section></article></main><aside>{{advert}}</aside>""",
    "obscure": f"""<div class="k1">{MENU}</div><div class="qa">{COOKIE_NOTICE}</div><div class="zz">
        <h1>{{title}}</h1><div class="xb">{{body}}<div class="vv">{{advert}}</div></div>
        <div class="yc">{{comments}}</div></div><div class="wd">{COOKIE_NOTICE}</div>""",
    "chatty": f"""<div class="post share-enabled"><h1>{{title}}</h1>{{body}}</div>
        <div class="u">{{comments}}{{comments}}{{comments}}</div><div class="w">{MENU}</div>""",
    "nested": """<h1>{title}</h1><article>{body}
        <div class="t"><h3>Replies</h3>{comments}</div></article>
        <div class="s"><article><p>{advert}</p></article></div>""",
    "classless": f"""<div>{MENU}</div><div>{COOKIE_NOTICE}</div>
        <div><h1>{{title}}</h1>{{body}}</div><div>{{advert}}</div>""",
    "tables": f"""<form><table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td>{{advert}}
        <tr><td>{COOKIE_NOTICE}</table></form>""",
    "framed": f"""<form><div>{MENU}</div><div class="b"><h2>{{title}}</h2>{{body}}</div></form>""",
    "second-rank": """<header><h1>Site</h1></header><div class="content sidebar-right">
        <article><header><h2>{title}</h2></header>{body}</article></div>""",
    "appendix": """<div class="b"><h1>{title}</h1>{body}
        <h3>2 Comments</h3><ul><li>On {title}<li><h4>Someone</h4>{body}</ul></div>""",
    "inline": """<article><h1>{title}<span hidden>x <span>y</span> z</span></h1>
        <ins class="advert">On {title}</ins>{body}</article>""",
    "signed": "<article><h1>{title}</h1>{body}<p>Subscribe for more.</p></article>",
}


def infer_wrapper_pattern(*pages: str) -> str:
    wrapper, *others = (
        wrappers.build_wrapper(tokenize(page), n) for n, page in enumerate(pages)
    )
    for other in others:
        wrappers.generalize(wrapper, wrappers.from_json(wrappers.to_json(other)))
    return re.sub(r"\(#text\)\+|</?page>", "", str(wrapper))


def extract_page_texts(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    pages_df = pages_df.withColumns({"host": lit(1), "wrapper": lit(2), "text": lit(3)})
    extracted = extract_main_text(pages_df, infer_wrappers(pages_df)).collect()
    assert len(extracted) == len(rows) and all(
        row.n_chars == len(row.text) for row in extracted
    )
    return {row.page_id: row.text for row in extracted}


def test_mismatches_become_optional_or_repeated_groups():
    nav = "<nav>n</nav>"
    main = "<main>m</main>"
    entry = "<dt>t</dt><dd>d</dd>"
    assert infer_wrapper_pattern(nav + main, main) == "(<nav></nav>)?<main></main>"
    assert infer_wrapper_pattern(main, main * 3) == "(<main></main>)+"
    assert (
        infer_wrapper_pattern(nav + entry, nav + entry * 2)
        == "<nav></nav>(<dt></dt><dd></dd>)+"
    )
    assert (
        infer_wrapper_pattern(entry * 3 + main, main, entry + main)
        == "(<dt></dt><dd></dd>)*<main></main>"
    )


def test_wrapper_size_is_bounded_when_every_page_differs():
    wrapper = wrappers.build_wrapper(tokenize("<main>m</main>"), 0)
    for n, word in enumerate(generate_prose(1, 30).split()):
        page_wrapper = wrappers.build_wrapper(
            tokenize(f'<main>m</main><div class="{word}">d</div>'), n
        )
        wrappers.generalize(wrapper, page_wrapper)
        wrappers.prune(wrapper)
    assert len(wrapper.children) <= 48 and wrapper.children[0].label == "main"


def test_extracts_articles_from_all_layouts(spark, no_broadcasts):
    rows, expected = [], {}
    for site, layout in LAYOUTS.items():
        for page_num in range(12):
            seed = 10 * len(rows)
            blocks = [
                generate_prose(seed, 1, 4),
                *(generate_prose(seed + n, 4) for n in range(1, 3 + page_num % 3)),
            ]
            comment_template = '<div class="e"><div class="f">{}</div><p>{}</p></div>'
            page = layout.format(
                title=blocks[0],
                body="".join(f"<p>{block}" for block in blocks[1:]) + "</p>",
                advert=generate_prose(800 + page_num % 2, 2),
                comments="".join(
                    comment_template.format(
                        f"user{seed + n}", generate_prose(seed + 5 + n, 2)
                    )
                    for n in range(page_num % 4)
                ),
            )
            expected[len(rows)] = "\n".join(blocks)
            rows.append((len(rows), f"https://{site}.example/{page_num}", page))
    assert extract_page_texts(spark, rows) == expected


def count_mismatches(spark, pages, expected):
    actual = extract_page_texts(
        spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    )
    return sum(actual[n] != text for n, text in enumerate(expected))


def letters(number: int) -> str:
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


@pytest.mark.parametrize(("outer", "inner"), [(1, 60), (12, 12)], ids=["wide", "large"])
def test_removes_ads_when_host_layouts_exceed_wrapper_capacity(
    spark, request, outer, inner
):
    if outer > 1:
        request.getfixturevalue("no_broadcasts")
    pages, expected = [], []
    for n in range(8 * outer * inner):
        outer_suffix, inner_suffix = map(letters, divmod(n // 8, inner))
        title, *body = generate_prose(3 * n, 1, 4), *(
            generate_prose(3 * n + k, 4) for k in (1, 2)
        )
        page = LAYOUTS["obscure"].format(
            title=title,
            body="".join(f"<p>{block}</p>" for block in [*body, "Thanks for reading."]),
            advert=generate_prose(9000 + n % 2, 2),
            comments="",
        )
        pages.append(
            f'<div class="f-{outer_suffix}">'
            + page.replace('"zz"', f'"s-{inner_suffix}"')
        )
        expected.append("\n".join([title, *body]))
    assert count_mismatches(spark, pages, expected) == 0


def make_article_page(layout: str, title: str, body: list[str], advert: str) -> str:
    paragraphs = "".join(f"<p>{block}</p>" for block in body[1:])
    lead = f'<div class="ld">{body[0]}</div>'
    return LAYOUTS[layout].format(
        title=title, body=lead + paragraphs, advert=advert, comments=""
    )


@pytest.mark.parametrize("layout", ["declared", "obscure"])
def test_preserves_headlines_and_leads_when_one_article_is_heavily_duplicated(
    spark, layout
):
    pages, expected = [], []
    for n in range(350):
        seed = 20 * max(0, n - 299)
        title = generate_prose(seed, 1, 4)
        body = [generate_prose(seed + k, 2) for k in range(1, 12)]
        page = make_article_page(layout, title, body, generate_prose(9000 + n % 2, 2))
        pages.append(f"{page}<!-- advert {n} -->")
        expected.append("\n".join([title, *body]))
    assert count_mismatches(spark, pages, expected) == 0


def test_removes_only_recurring_slot_blocks_on_seen_and_unseen_pages(spark):
    rows, expected = [], {}
    for n in range(24):
        title = f"Report {n % 2}"
        body = [generate_prose(10 * n + k, 3) for k in range(4)]
        unique_blocks = [] if n % 8 else [generate_prose(10 * n + 5, 1)]
        page = make_article_page(
            "obscure", title, body, *(unique_blocks or ["Buy it now."])
        )
        rows.append((n, "http://a.example/", page))
        expected[n] = "\n".join([title, *body, *unique_blocks])
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result_df = extract_main_text(
        pages_df, infer_wrappers(pages_df.filter("page_id < 15"))
    )
    assert dict(result_df.select("page_id", "text").collect()) == expected


EDGE_CASE_PAGES = [
    (None, ""),
    ("", ""),
    ("<nav>Menu</nav><footer>End</footer>", ""),
    ("<article></article><div>Other</div>", ""),
    ("Just 1 < 2 &amp;amp; text", "Just 1 < 2 &amp; text"),
    (
        '<P title="a>b"> A\n\t<B>bo</B>ld &lt;p&gt; &#233;<BR/>next<!-- <p>no --></p></div>',
        "A bold <p> é\nnext",
    ),
    ('<title>T</title><script>"</p>"</script><p>x<button>Go</button><style>p{', "x"),
    ('<p>a <span class="ad">b <span class="comment">c</span></p>', "a b c"),
    ("<h2>Comments</h2><p>Use #.</p><h2>Loops</h2>", "Comments\nUse #.\nLoops"),
    (
        f"<h1>Top</h1><p>By me</p><div><p>{COOKIE_NOTICE}</div><section><p>{COOKIE_NOTICE * 2}</section>",
        f"Top\n{COOKIE_NOTICE}\n{COOKIE_NOTICE * 2}",
    ),
    ("<div>" * 5000 + "deep", "deep"),
    (
        "<article>" + "<p>many words</p><div>more</div>" * 5000,
        "\n".join(["many words", "more"] * 5000),
    ),
]


@pytest.mark.parametrize("url", [None, "https://site{}.example/"])
def test_handles_edge_case_pages(spark, url):
    rows = [
        (n, url and url.format(n), page) for n, (page, _) in enumerate(EDGE_CASE_PAGES)
    ]
    assert extract_page_texts(spark, rows * 2) == {
        n: text for n, (_, text) in enumerate(EDGE_CASE_PAGES)
    }


def test_separates_article_from_boilerplate_at_any_nesting_depth(spark):
    content = f"""<nav><div>Menu</div>More</nav><article><h1>Top</h1><div><p>{COOKIE_NOTICE}</p></div>
        <div class="ad">Buy</div><p>Last.</p></article><aside>Side</aside><footer>End</footer>"""
    prefixes = ["<div>" * depth for depth in (59, 60, 5000)] + [
        "<table><tr><td>" * 2000
    ]
    rows = [
        (n, f"http://site{n}.example/", prefix + content)
        for n, prefix in enumerate(prefixes)
    ]
    assert set(extract_page_texts(spark, rows).values()) == {
        f"Top\n{COOKIE_NOTICE}\nLast."
    }


def test_preserves_article_repeated_on_every_page_of_host(spark):
    rows = [
        (n, f"http://a.example/{n}", f"<nav>{n}</nav><div><p>{COOKIE_NOTICE}</p></div>")
        for n in range(9)
    ]
    assert set(extract_page_texts(spark, rows).values()) == {COOKIE_NOTICE}


def test_preserves_shared_paragraphs_in_near_duplicate_articles(spark):
    shared = [generate_prose(seed, 3) for seed in range(4)]
    blocks_by_page = {
        n: [*shared[:2], generate_prose(50 + n, 3), *shared[2:]] for n in range(12)
    }
    rows = [
        (n, "http://a.example/", "<p>" + "<p>".join(blocks))
        for n, blocks in blocks_by_page.items()
    ]
    assert extract_page_texts(spark, rows) == {
        n: "\n".join(blocks) for n, blocks in blocks_by_page.items()
    }


def test_preserves_recurring_headlines_and_removes_constant_heading(spark):
    texts = {n: f"Weekly report {n % 2}\n{generate_prose(n, 3)}" for n in range(12)}
    layout = "<article><h1>{}</h1><p>{}</p><h3>Share this</h3></article>"
    rows = [
        (n, "http://a.example/", layout.format(*text.split("\n")))
        for n, text in texts.items()
    ]
    assert extract_page_texts(spark, rows) == texts


def test_empty_input_returns_no_texts(spark):
    assert extract_page_texts(spark, []) == {}


def test_query_extracts_article_text_from_corpus(spark, corpus_dir):
    pages = {
        row.page_id: row.html
        for row in queries.table(spark, corpus_dir, "pages").collect()
    }
    for row in queries.main_texts(spark, corpus_dir).collect():
        article = re.search("(?s)<article>(.*)</article>", pages.pop(row.page_id))[1]
        blocks = (
            html.unescape(fragment.replace("<b>", "")).split()
            for fragment in re.split("</?(?:p|h1|br)>", article)
        )
        assert row.text == "\n".join(" ".join(block) for block in blocks if block)
    assert not pages
