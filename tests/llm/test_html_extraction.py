"""Check that inferred wrappers match their source pages and that articles are extracted without boilerplate.

All sites, articles and reader comments here are synthetic test data.
"""

import html
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmroom.llm import html_extraction, queries
from filmroom.llm.html_extraction import extract_main_text, infer_wrappers
from filmroom.llm.html_outlines import align, wrapper_to_outline, pack
from filmroom.llm.html_tokens import TEXT, parse
from filmroom.session import create_small_dataframe
from tests.llm.brute_force import to_multiset, generate_text

SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Daily</h1></header><nav>{menu}</nav>{notice}<main><article><header><h1>{title}</h1>
        <p>by someone</p></header>{body}<div class="share-bar">Share</div><footer>Filed under news</footer></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside><footer>Imprint</footer>""",
    "classes": """<form id="page"><div class="layout sidebar-left"><div id="topMenu">{menu}</div>{notice}
        <div class="post"><h1>{title}</h1>{body}<div class="adBox">{advert}</div></div>
        <div class="sidebar">{advert}</div><div class="comment-list">{comments}</div></div></form>""",
    "opaque": """<div class="qa">{menu}</div>{notice}<div class="qb"><div class="qc"><h1>{title}</h1>
        <div class="qd">{body}<p>Thanks for reading, and do come again.</p></div></div><div class="qe">{advert}</div>
        <div class="qf">{comments}</div></div><div class="qg">{terms}</div>""",
    "one box": """<div class="qa">{menu}</div><div class="qb"><h1>{title}</h1><div class="qe">{offer}</div>{body}
        {comments}</div><div class="qg">{terms}</div>""",
    "nameless": """<div>{menu}</div>{notice}<div><p>{title}</p>{body}</div><div>{advert}</div>
        <div><p>{terms}</p></div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><center>{terms}</center>""",
    "boxed headline": """<div id="header"><h1>Daily</h1>{menu}</div><div class="post"><div class="post-header">
        <h1>{title}</h1><p>by someone</p></div><div class="post-body">{body}</div></div><div>{terms}</div>""",
    "site name on top": """<div class="qa"><h1>Daily</h1></div><div class="qc"><h2>{title}</h2>{body}</div>
        <div class="qf"><h3>2 Kommentare</h3><ol><li>{terms}<li>{advert}</ol></div>""",
    "wrapped for a sidebar": """<nav>{menu}</nav><div class="content-sidebar-wrap"><article><header><h1>{title}</h1>
        </header>{body}</article><div class="sidebar"><h3>More</h3><p>{advert}</p></div></div>""",
    "page-wide form": """<form><div>{menu}</div><div><h2>{title}</h2>{body}</div><div class="ad">{advert}</div></form>
        <div class="qg">{terms}</div>""",
    "sidebar on the right": """<div class="sidebar-right"><h2>{title}</h2>{body}<div id="comments">{comments}</div>
        <div class="widget">{advert}</div></div>""",
    "open for comments": """<h1>{title}</h1><div class="post comments-open">{body}</div>
        <div class="qg">{terms}</div>""",
    "unclosed blocks": "<div>" * 130
    + "<nav>Start</nav><div><h1>{title}</h1>{body}<aside>{advert}</aside>{comments}",
}

# Article blocks that resemble boilerplate, as (markup, expected text). {0} is replaced with page-specific text.
CONTENT_BLOCKS = {
    "recurring subheadings": (
        "<h2>Results</h2><h3>In short</h3><p>{0}</p>",
        "Results In short {0}",
    ),
    "table": (
        "<table><tr><th>Name<th>Open<tr><td>{0}<td>yes</table>",
        "Name Open {0} yes",
    ),
    "dominant table": (
        "<table>" + "<tr><td>{0}<td>no" * 400 + "</table>",
        " ".join(["{0} no"] * 400),
    ),
    "definitions": ("<dl><dt>Price<dd>{0}</dl>", "Price {0}"),
    "section with a minor heading": (
        '<div class="qz"><h4>Step</h4><p>{0}</p></div>' * 2,
        "Step {0} Step {0}",
    ),
    "hidden and paid phrases": (
        '<p>a<span hidden>b<span>c</span>d</span> <b class="ad">e</b>{0}</p>',
        "a {0}",
    ),
    "heading with an anchor": (
        '<h3 id="related-work">Related work {0}</h3>',
        "Related work {0}",
    ),
    "heading over links": ('<h3>Read on</h3><ul><li><a href="/next">{0}</a></ul>', ""),
}


def page(
    layout: str,
    seed: int,
    content_block: tuple[str, str] = ("", ""),
    min_words: int = 40,
) -> tuple[str, str]:
    """Return a page's HTML and expected article text, prepending ``content_block`` (markup, text) to the article body."""
    rng = random.Random(seed)
    title = generate_text(100 * seed, 5)
    paragraphs = [
        generate_text(100 * seed + index, rng.randint(min_words, 2 * min_words))
        for index in range(1, rng.randint(2, 6))
    ]
    parts = {
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/{n}">Section {n}</a>' for n in range(rng.randint(3, 6))
        )
        + "</ul>",
        "notice": "<div><p>We use cookies to make this site work.</p></div>"
        * (seed % 3 == 1),
        "title": title,
        "body": content_block[0] + "".join(f"<p>{text}</p>" for text in paragraphs),
        "advert": generate_text(-seed - 1000, 8),
        "offer": generate_text(5000 + seed % 5, 12),
        "comments": "".join(
            f'<div class="qx"><div class="qy">reader {n}</div><p>{generate_text(7000 + 10 * seed + n, 50)}</p></div>'
            for n in range(rng.randint(0, 6))
        ),
        "terms": generate_text(999_999, 300),
    }
    source = f"<html><head><title>{title}</title></head><body>{LAYOUTS[layout].format(**parts)}"
    return source, " ".join(filter(None, [title, content_block[1], *paragraphs]))


def make_near_duplicate_pages(
    layout: str, copies: int, n_words: int
) -> list[tuple[str, str]]:
    """Return pages that differ only in one word appended to an opening paragraph of ``n_words`` words."""
    variants = (
        f"{generate_text(8000, n_words)} edit{index}" for index in range(copies)
    )
    return [page(layout, 41, (f"<p>{variant}</p>", variant)) for variant in variants]


def make_pages_with_content_block(
    layout: str, content_block: tuple[str, str]
) -> list[tuple[str, str]]:
    return [
        page(
            layout,
            seed,
            tuple(part.format(generate_text(9000 + seed, 6)) for part in content_block),
        )
        for seed in range(30)
    ]


def make_pages_from_template(template: str, *word_counts: int) -> list[tuple[str, str]]:
    """Return twelve pages with article parts sized by ``word_counts``. ``{noise}`` and ``{comments}`` hold boilerplate."""
    pages = []
    for seed in range(12):
        parts, noise = [
            generate_text(10 * seed + index, count)
            for index, count in enumerate(word_counts)
        ], generate_text(-1 - seed, 30)
        comments = "".join(
            f'<div class="qx"><b>reader {n}</b><p>{noise} {n}</p></div>'
            for n in range(3)
        )
        pages.append(
            (template.format(*parts, noise=noise, comments=comments), " ".join(parts))
        )
    return pages


def make_pages_with_unique_rotating_slot_value() -> list[tuple[str, str]]:
    (source, article), *other_pages = (page("one box", seed) for seed in range(30))
    unique_text = generate_text(6000, 12)
    title = generate_text(0, 5)
    return [
        (
            source.replace(generate_text(5000, 12), unique_text),
            article.replace(title, f"{title} {unique_text}"),
        ),
        *other_pages,
    ]


def make_pages_with_repeated_content() -> list[tuple[str, str]]:
    articles = [
        (
            generate_text(n % 3, 4),
            generate_text(10 + n % 3, 9),
            generate_text(20 + n, 4),
            generate_text(100 + n, 90),
        )
        for n in range(30)
    ]
    markup = "<article><h1>{}</h1><p>{}</p><h2>{}</h2><pre>{}</pre></article>"
    return [(markup.format(*parts), " ".join(parts)) for parts in articles]


# Article templates with three heading/paragraph pairs, all of which must be extracted regardless of length.
LENGTH_INDEPENDENT_TEMPLATES = {
    "in a form": "<form><nav>{noise}</nav><h1>{}</h1><p>{}<h4>{}</h4><p>{}<h4>{}</h4><p>{}</form>",
    "in sections": "<article><h1>{}</h1><p>{}</p>"
    + '<div class="qs"><h4>{}</h4><p>{}</p></div>' * 2,
    "before comments": "<div><h1>{}</h1><p>{}<h4>{}</h4><p>{}<h4>{}</h4><p>{}</p>{comments}</div>",
    "with anchors": """<article><h1>{}</h1><p>{}</p><section id="related-work"><h2>{}</h2><p>{}</p></section>
        <section id="discussion"><h2>{}</h2><p>{}</p></section><section id="comments">{comments}</section></article>""",
}

FRAGMENTS = [
    (
        "<article><p>a &amp;\n\t b&#233;<b>c</b><br>d<p>1 < 2 &lt;p&gt;",
        "a & béc d 1 < 2 <p>",
    ),
    (
        '<P title="a > b">x<script>var t="</p><p>no";</script><!-- <p>no --><style>p{}</style>y</div></P>',
        "xy",
    ),
    ("<nav>only a menu</nav><form><p>and a form</p></form>", ""),
    ("<article><p>seen</p><p hidden>unseen</p><p>cut off<a href='", "seen cut off"),
    (
        '<article class="post tag-social"><h2>a</h2><p>b</article><div class="social">c</div>',
        "a b",
    ),
    (
        "<article><p>a</p><section><h3>Comments (1)</h3><p>b</p></section></article>",
        "a",
    ),
    (
        "<article><p>a</p><section><h3>Final comments</h3><p>b</p></section></article>",
        "a Final comments b",
    ),
    (
        '<article><p>a</p><h3>See also</h3><ul><li><a href="/b">b</a></ul></article>',
        "a",
    ),
    ("<article><p>a</p><h3>The end</h3></article>", "a The end"),
    ("no markup", "no markup"),
    ("<div>" * 5000 + "deep", "deep"),
    ('<div class="post">' * 5000 + "<nav>a</nav><p>deep", "deep"),
    ("text" + "<a " * 100_000, "text"),
    (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;&#x{'f' * 5000};&#0;", "\ufffdA\ufffd\ufffd"),
    ('<article><p>a<span class="ad">never closed<p>b', "a b"),
    ('<div class="ad">nothing but an advert</div><article></article>', ""),
    (
        f'<article><h1>a</h1><p>b</article><div class="comments"><h3>Views</h3><p>{generate_text(1, 900)}<p>c</div>',
        "a b",
    ),
    (
        f'<div id="content"><h1>a</h1><p>b</div><div id="sidebar"><h2>More</h2><p>{generate_text(1, 900)}</div>',
        "a b",
    ),
    ('<div class="hero"><h1>a</h1></div><main><p>b</main>', "a b"),
    (
        "<div><ul>" + '<li><a href="/">a long menu</a>' * 99 + "</ul><h1>a</h1><p>b",
        "a b",
    ),
]

LAYOUTS_WITH_CONTENT_HINTS = ("semantic", "classes", "boxed headline")
LAYOUTS_WITHOUT_CONTENT_HINTS = (
    "opaque",
    "one box",
    "nameless",
    "table",
    "site name on top",
)

# (HTML, expected article text) pairs for each synthetic host.
SITES = {
    **{layout: [page(layout, seed) for seed in range(30)] for layout in LAYOUTS},
    **{
        f"{layout}, {block_name}": make_pages_with_content_block(
            layout, CONTENT_BLOCKS[block_name]
        )
        for layout, block_name in product(LAYOUTS, CONTENT_BLOCKS)
    },
    **{
        f"{layout}, one page {copies} times": [page(layout, 4)] * copies
        for layout, copies in product(
            ("semantic", "classes", "wrapped for a sidebar", "sidebar on the right"),
            (1, 9),
        )
    },
    **{
        f"{layout}, {copies} near copies of {n_words} words and {n_others} others": make_near_duplicate_pages(
            layout, copies, n_words
        )
        + [page(layout, seed) for seed in range(n_others)]
        for layout, (copies, n_others) in (
            *product(LAYOUTS_WITH_CONTENT_HINTS, [(4, 0), (40, 20), (100, 20)]),
            *product(LAYOUTS_WITHOUT_CONTENT_HINTS, [(130, 30)]),
        )
        for n_words in (10, 100, 500)
    },
    **{
        f"{name}, headings of {heading_words} and paragraphs of {body_words} words": make_pages_from_template(
            template, *(heading_words, body_words) * 3
        )
        for (name, template), heading_words, body_words in product(
            LENGTH_INDEPENDENT_TEMPLATES.items(), (1, 8, 10, 40), (3, 9, 30, 300)
        )
    },
    **{f"fragment {index}": [fragment] for index, fragment in enumerate(FRAGMENTS)},
    "a value of one page in a rotating slot": make_pages_with_unique_rotating_slot_value(),
    "recurring headlines and paragraphs": make_pages_with_repeated_content(),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, list[str]]:
    hosts = {f"https://{index}.example/": name for index, name in enumerate(SITES)}
    rows = [
        (page_id, url, source)
        for url, name in hosts.items()
        for page_id, (source, _) in enumerate(SITES[name])
    ]
    texts = {name: [] for name in SITES}
    for _, url, text in sorted(
        extract_main_text(
            create_small_dataframe(spark, rows, SCHEMA).repartition(4)
        ).collect()
    ):
        texts[hosts[url]].append(text)
    return texts


def induce_wrapper(sources: list[str]):
    return align(pack(parse(source), "")[1] for source in sources)[0]


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_text(extracted, site):
    assert extracted[site] == [article for _, article in SITES[site]]


def test_mismatches_become_slots_optionals_and_repeats():
    pages = [
        "<h1>a</h1><ul><li>b</ul>",
        "<h1>c</h1><aside>d</aside><ul><li>e<li>f</ul><dl><dt>g<dd>h<dt>i<dd>j",
    ]
    assert str(induce_wrapper(pages)) == (
        "<page><h1>#text</h1>(<aside>#text</aside>)?<ul>(<li>#text</li>)+</ul>"
        "(<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>)?</page>"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> <div\tid=a> </div> <p> <ul> <li> </ul> x y".split(" ")
            ),
            max_size=14,
        )
    )
)
def test_single_pass_and_merged_wrappers_match_all_source_pages(pages):
    def serialize(element):
        inner = "".join(map(serialize, element.children))
        return (
            TEXT
            if element.tag == TEXT
            else f"<{element.label}>{inner}</{element.label}>"
        )

    sources = ["".join(tokens) for tokens in pages]
    merged, _ = align(
        wrapper_to_outline(induce_wrapper(half))
        for half in (sources[::2], sources[1::2])
    )
    for wrapper, source in product((induce_wrapper(sources), merged), sources):
        assert re.fullmatch(str(wrapper), serialize(parse(source)))


def test_edge_case_rows(frame):
    paragraphs = [generate_text(seed, 10) for seed in range(20_000)]
    rows = [
        (1, None, None, ""),
        (2, "", "", ""),
        (None, "::not a url", "<p>one</p>", "one"),
        (3, "https://a.example/x", "<p>twice</p>", "twice"),
        (3, "https://a.example/x", "<p>twice</p>", "twice"),
        (
            4,
            "https://b.example",
            "<article><p>" + "<p>".join(paragraphs),
            " ".join(paragraphs),
        ),
    ]
    pages = frame([row[:3] for row in rows], "host", "text", "group", schema=SCHEMA)
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(frame([], schema=SCHEMA)).isEmpty()


def test_host_with_distinct_page_structures_is_aligned_in_bounded_groups(
    frame, monkeypatch
):
    def make_content_block(seed: int) -> tuple[str, str]:
        parts = [
            (
                ("pre", "h3", "p", "blockquote")[2 * (i % 2) + (seed >> i & 1)],
                f"{seed}.{i}",
            )
            for i in range(9)
        ]
        return "".join(f"<{tag}>{text}</{tag}>" for tag, text in parts), " ".join(
            text for _, text in parts
        )

    def align_with_limit(outlines):
        if len(outlines := list(outlines)) > 30:
            raise MemoryError
        return align(outlines)

    monkeypatch.setattr(html_extraction, "GROUP_SHAPES", 12)
    monkeypatch.setattr(html_extraction, "align", align_with_limit)
    rows = [
        (
            seed,
            f"http://user@HOT.example:80/{seed}",
            *page("opaque", seed, make_content_block(seed)),
        )
        for seed in range(400)
    ]
    pages = frame([row[:3] for row in rows], schema=SCHEMA)
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (seed, url, article) for seed, url, _, article in rows
    )
    assert to_multiset(infer_wrappers(pages).drop("wrapper")) == to_multiset(
        [("hot.example", 400)]
    )


def test_removes_boilerplate_from_pages_with_large_scripts(frame):
    script = f"<script>{'x' * 300_000}</script>"
    rows = [
        (seed, f"https://a.example/{seed}", *page("opaque", seed)) for seed in range(7)
    ]
    pages = frame(
        [(seed, url, script + source) for seed, url, source, _ in rows], schema=SCHEMA
    )
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (seed, url, article) for seed, url, _, article in rows
    )


@pytest.mark.parametrize("group_shapes", [3, 1 << 30])
def test_extracted_text_is_independent_of_group_size(frame, monkeypatch, group_shapes):
    monkeypatch.setattr(html_extraction, "GROUP_SHAPES", group_shapes)
    hosts = {
        f"https://{index}.example/": layout for index, layout in enumerate(LAYOUTS)
    }
    rows = [
        (seed, url, *page(layout, seed))
        for url, layout in hosts.items()
        for seed in range(30)
    ]
    pages = frame([row[:3] for row in rows], schema=SCHEMA)
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (seed, url, article) for seed, url, _, article in rows
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_duplicate_rows_are_preserved_without_affecting_extraction(
    frame, request, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rows = [
        (seed, f"https://a.example/{seed}", *page("opaque", seed)) for seed in range(20)
    ]
    rows += [rows[0]] * 500 + [rows[1]] + [(None, None, None, "")] * 9000
    pages = frame([row[:3] for row in rows], "hash", "count", schema=SCHEMA)
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        (seed, url, article) for seed, url, _, article in rows
    )
    assert to_multiset(infer_wrappers(pages).drop("wrapper")) == to_multiset(
        [("a.example", 521), ("", 9000)]
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert to_multiset(queries.html_extraction(spark, sample_dir)) == to_multiset(
        expected
    )
