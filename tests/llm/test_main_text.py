"""Tests for wrapper induction and main text extraction on synthetic sites with varied layouts."""

import random
import time
from collections import Counter

import pytest

from tallyhouse.llm.article import extract_article_text
from tallyhouse.llm.html_tokens import tokenize
from tallyhouse.llm.main_text import extract_main_text, infer_wrappers
from tallyhouse.llm.wrappers import Node, annotate, generalise, build_page_expression
from tallyhouse.session import BROADCAST_BYTES
from tests.llm.samples import PAGES_SCHEMA, generate_text, table
from tests.support import bag, collect_by_key

MENU_HTML = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
)
COOKIE_NOTICE = "This site stores small files on your device, and by reading on you agree to all that."
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{other}</div><footer>{other}
        </footer></article><section id="comments"><article>{other}</article></section></main>
        <aside>{other}</aside><form><label>Search</label></form>""",
    "classes": """<div class="page has-sidebar"><div id="top">{menu}</div><h1>{title}</h1>
        <div class="post post-{number}">{paragraphs}<p class="note">{notice}</p></div>
        <div class="sidebar"><p>{other}</p></div><div class="end">{notice}</div></div>""",
    "anonymous": """<div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{paragraphs}</div>
        <div>{comments}</div><div>{notice} {notice}</div>""",
    "opaque": """<div class="qx"><div class="zk">{other}</div><div class="vb"><h1>{title}</h1>
        {paragraphs}<ul><li><a href="/1">{other}</a></li></ul><div class="mw">{comments}</div>
        </div></div>""",
    "tables": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<tr><td>{notice}
        </table></form>""",
    "sections": """<div>{menu}</div><div class="story"><h1>{title}</h1>{sections}</div>
        <div class="base"><p>{notice}</p></div>""",
    "divs": """<div class="aa">{other} {other} {other} {other}</div><div class="bb"><h2>{title}</h2>
        {divs}</div><div class="cc">{comments}</div>""",
    "talkative": """<div class="k1"><h1>A site</h1>{menu}</div><div class="k2"><h1>{title}</h1>
        {paragraphs}</div><div class="k3"><h3>Readers say</h3>{remarks}</div>""",
    "rows": """<div class="row"><p>{other}</p></div><div class="row"><h1>{title}</h1>{paragraphs}
        </div><div class="row"><p>{other}</p><p>{notice}</p></div>""",
    "nested": """<div id="all"><div id="top">{menu}</div><div id="middle"><div class="t"><h1>
        <a href="/">{title}</a></h1></div><div class="b">{paragraphs}</div><div class="c">{comments}
        </div></div><div id="right"><h3>More</h3><p>{other}</p></div></div>""",
}


def generate_line(seed, n_words):
    return generate_text(seed, n_words).replace("\n", " ")


def make_page(site, page_number):
    """Return the HTML of a synthetic page for the given site and its expected article text."""
    title = generate_line((site, page_number), 5)
    blocks = [
        generate_line((site, page_number, n), 30) for n in range(2 + page_number % 3)
    ]
    comment_template = "<div><div>Reader {}</div><p>{}</p></div>"
    html = SITE_TEMPLATES[site].format(
        menu=MENU_HTML,
        notice=COOKIE_NOTICE,
        number=page_number,
        title=title,
        other=generate_line(("other", page_number), 10),
        paragraphs="".join(f"<p>{block}</p>" for block in blocks),
        sections="".join(f"<section><p>{block}</section>" for block in blocks),
        divs="".join(f"<div>{block}</div>" for block in blocks),
        remarks="".join(
            f"<p>{generate_line((n, page_number), 30)}</p>" for n in range(5)
        ),
        comments="".join(
            comment_template.format(n, generate_line((page_number, n), 20))
            for n in range(page_number % 4 * 3)
        ),
    )
    return html, "\n".join([title, *blocks])


def expression(html):
    return build_page_expression(tokenize(html))


@pytest.mark.parametrize("pages_per_site, broadcast_bytes", [(3, 1 << 20), (12, -1)])
def test_extracts_articles_from_all_site_templates(
    spark, configure, pages_per_site, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    pages_by_url = {
        f"https://{site}.example/{n}": make_page(site, n)
        for site in SITE_TEMPLATES
        for n in range(pages_per_site)
    }
    pages_df = table(
        spark, [(0, url, html) for url, (html, _) in pages_by_url.items()], PAGES_SCHEMA
    )

    texts = collect_by_key(extract_main_text(pages_df), "url", "text")

    assert texts == {url: article for url, (_, article) in pages_by_url.items()}


def test_removes_boilerplate_regardless_of_article_length(spark):
    rows, articles = [], {}
    for page_id, n_paragraphs in enumerate([3] * 11 + [3000]):
        title, *blocks = (
            generate_line((page_id, n), 12) for n in range(n_paragraphs + 1)
        )
        body = "".join(
            f"<p>{block}</p>" for block in [blocks[0], COOKIE_NOTICE, *blocks[1:]]
        )
        rows.append(
            (
                page_id,
                "http://news.example/",
                f"<article><h1>{title}</h1>{body}</article>",
            )
        )
        articles[page_id] = "\n".join([title, *blocks])

    assert (
        collect_by_key(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == articles
    )


def make_skewed_host(n_layouts, pages_per_layout, pages_per_slug):
    """Return page rows and expected articles for a host with heading IDs and per-layout notices."""
    rows, articles = [], {}
    for page_id in range(n_layouts * pages_per_layout):
        layout, slug = page_id // pages_per_layout, page_id // pages_per_slug
        title, *blocks = (generate_line((page_id, n), 30) for n in range(17))
        sections = enumerate(zip(blocks[::2], blocks[1::2]))
        body = "".join(
            f'<h2 id="s{slug}x{n}">{h}</h2><p>{p}</p>' for n, (h, p) in sections
        )
        footer = f'<div class="e{layout}">{COOKIE_NOTICE} Desk {layout}.</div>'
        html = f'<div class="k{layout}"><h1>{title}</h1>{body}{footer}</div>'
        rows.append((page_id, "http://big.example/", html))
        articles[page_id] = "\n".join([title, *blocks])
    return rows, articles


@pytest.mark.parametrize(
    "layouts, pages_per_layout, pages_per_slug, broadcast_bytes",
    [(100, 4, 1, 1 << 20), (600, 2, 1, -1), (150, 4, 2, 1 << 24)],
)
def test_infers_compact_wrappers_for_all_layouts_of_skewed_host(
    spark, configure, layouts, pages_per_layout, pages_per_slug, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    rows, articles = make_skewed_host(layouts, pages_per_layout, pages_per_slug)
    pages_df = table(spark, rows, PAGES_SCHEMA)

    wrappers_df = infer_wrappers(pages_df)
    texts = collect_by_key(extract_main_text(pages_df, wrappers_df), "page_id", "text")

    assert [
        page_id for page_id in articles if texts[page_id] != articles[page_id]
    ] == []
    assert (
        max(len(Node.from_json(row.wrapper).walk()) for row in wrappers_df.collect())
        < 1500
    )


def test_detects_boilerplate_in_container_with_page_specific_id(spark):
    rows, articles = [], {}
    for n in range(4):
        title = generate_line(("title", n), 5)
        text = generate_line(n, 30)
        html = f'<div id="story{n}"><h1>{title}</h1><p>{text}</p><div>{COOKIE_NOTICE}</div></div>'
        rows.append((n, "http://news.example/", html))
        articles[n] = f"{title}\n{text}"
    wrappers_df = infer_wrappers(table(spark, rows[:3], PAGES_SCHEMA))

    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), wrappers_df)

    assert collect_by_key(result_df, "page_id", "text") == articles


def test_random_block_order_yields_complete_articles_and_compact_wrapper():
    rng, pages = random.Random(1), []
    for page_number in range(600):
        tags = rng.choices(
            ["p", "p", "h2", "h3", "pre", "blockquote"], k=rng.randint(5, 60)
        )
        blocks = [generate_line((page_number, n), 6) for n in range(len(tags))]
        body = "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks))
        pages.append(
            (
                f'<article>{body}<div class="end">{COOKIE_NOTICE[:9]}</div>',
                "\n".join(blocks),
            )
        )

    wrapper = generalise(
        generalise(expression(html) for html, _ in pages[start::20])
        for start in range(20)
    )

    assert len(wrapper.walk()) < 2000
    for html, article in pages:
        annotate(page_expr := expression(html), wrapper)
        assert extract_article_text(page_expr) == article


def test_mismatches_generalise_to_optional_and_repeated_nodes():
    samples = [
        "<h1>a</h1><dl><dt>k<dd>v</dl><p>one</p>",
        "<h1>b</h1><h2>c</h2><dl><dt>k<dd>v<dt>l<dd>w<dt>m<dd>x</dl><p>one<p>two",
        "<h1>d</h1><p>three</p><pre>e</pre>",
    ]
    wrapper = generalise(map(expression, samples))
    assert str(wrapper) == (
        "page[h1[#text] h2[#text]? dl[(dt[#text] dd[#text])+]? p[#text]+ pre[#text]?]"
    )
    assert Node.from_json(wrapper.to_json()).to_json() == wrapper.to_json()


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (n, "http://Mixed.example:80/", make_page(site, n)[0])
        for site in SITE_TEMPLATES
        for n in range(5)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    assert bag(infer_wrappers(pages_df)) == bag(infer_wrappers(pages_df.repartition(7)))


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;\n\t c<b>d</b> <a href=x>e</a></p>",
            "a&b <i> é cd e",
        ),
        (
            "<p>one<br>two<p>three<!-- <p>no --><ul><li>four<li>five</ul>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            '<script>"</p>no"</script><style>p{}</style><P title="a>b">1 < 2</P>',
            "1 < 2",
        ),
        (
            "<p>kept</p><p hidden>no</p><button>no</button></div><script>never closed",
            "kept",
        ),
        ("<p>same</p><p>same</p>", "same\nsame"),
        ("<div>" * 5000 + "deep", "deep"),
        ("no markup &#" + "9" * 5000, "no markup \ufffd"),
        ("<nav>only furniture</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_converts_html_to_text_lines(html, text):
    assert extract_article_text(expression(html)) == text


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<svg>", "<", "<p>x<h2>y<pre>z</pre>"]
)
def test_pathological_html_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(expression(piece * 30_000))
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_edge_case_page(spark):
    html, article = make_page("semantic", 1)
    long_page_blocks = [generate_line(n, 12) for n in range(20_000)]
    cases = [
        *[((1, "http://copies.example/", html), article)] * 10,
        ((None, None, "<p>no address</p>"), "no address"),
        ((2, "not a url", None), ""),
        (
            (
                3,
                "http://long.example",
                "".join(f"<p>{block}" for block in long_page_blocks),
            ),
            "\n".join(long_page_blocks),
        ),
        ((4, "http://long.example", ""), ""),
    ]
    result_df = extract_main_text(table(spark, [row for row, _ in cases], PAGES_SCHEMA))
    assert bag(result_df) == Counter((*row[:2], text) for row, text in cases)
