"""Tests for wrapper inference and article extraction. Sites, articles and comments are synthetic."""

import random
import re
from functools import reduce
from html import escape, unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopefit.llm import jobs
from slopefit.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from slopefit.llm.html_names import element_names
from slopefit.llm.html_tokens import parse_page
from slopefit.llm.wrappers import (
    GROUP,
    TEXT,
    Term,
    from_json,
    generalize,
    pattern,
    to_json,
)
from slopefit.sources.tables import read_table, create_dataframe
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    generate_words,
    with_conflicting_columns,
)

LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header>{maybe_notice}<main><article>"
        "<header><h1>{title}</h1></header>{start}<aside>{advert}</aside>{end}"
        "<footer>{menu}</footer></article><section id=comments>{comments}</section></main>"
        "<footer>{advert}</footer>"
    ),
    "named": (
        "<form id=page><div id=header>{menu}</div><div class='wrap has-sidebar'><div class=post>"
        "<h1>{title}</h1><div class=entry>{start}<div class='ad-slot'>{advert}</div>{end}</div>"
        "</div><div class=sidebar><p>{advert}</div></div><div class=comment-list>{comments}</div>"
        "</form>"
    ),
    "opaque": (
        "<div class=qa>{menu}</div>{maybe_notice}<div class=qb><div class=qc><h1>{title}</h1>"
        "{start}<div class=qd>Sign up for our letter today</div><p class=qx>{slogan}</p>{end}"
        "<div class=qe><h4>More</h4>{menu}</div></div><div class=qf><p>{advert}</p></div></div>"
        "<div class=qg>{comments}</div>"
    ),
    "boxes": (
        "<div class=ka>{menu}</div><div class=kb><div class=kc>{title}</div>{boxes}</div>"
        "<div class=kd>{comments}</div><div class=ke>{advert} {advert} {advert} {advert}</div>"
    ),
    "sections": (
        "<div class=ka>{menu}</div><h1>{title}</h1><div class=kb><section>{start}</section>"
        "<span class=ad>{advert}</span><section>{end}</section></div><div class=kd>{comments}</div>"
    ),
    "numbered": (
        "<div class=c1>{menu}</div><div class=c2>{advert}</div><div class=c3><h1>{title}</h1>"
        "{start}{end}</div><div class=c4><p>{advert}</p></div><div class=c5>{comments}</div>"
    ),
    "bare": (
        "<div>{menu}</div>{maybe_notice}<div><h1>{title}</h1>{start}{end}</div>"
        "<div>{comments}</div><div>{advert}</div>"
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{start}{end}<td>{advert}"
        "<tr><td colspan=3>All rights reserved</table>"
    ),
    "camel": (
        "<div id=topNav>{menu}</div><h1 id=share-prices>{title}</h1><div class='text with-sidebar'>"
        "{start}<div class=adSlot>{advert}</div><div aria-label=Advertisement>{advert}</div>{end}"
        "</div><div class=userComments>{comments}</div>"
    ),
    "captioned": (
        "<div class=ka>{menu}</div><div class=kb><h1>{title}</h1>{start}{end}"
        "<div class=kc><h2>2 comments</h2><p>{advert}<p>{advert}</div></div>"
    ),
    "blog": (
        "<div class=ka><h1><a href=/>The Site</a></h1>{menu}</div><div class=kb><h2>{title}</h2>"
        "<div class=kc>{start}{end}</div></div><div class=kd>{comments}</div>"
    ),
    "headed": (
        "<header><h1>The Site</h1></header><div class=page-header><h1>{title}</h1></div>"
        "<div class=kb>{start}{end}</div>"
    ),
    "loose": (
        "<div>{menu}</div><h1>{title}</h1>{start}{end}<div>{comments}</div><div>{advert}</div>"
    ),
    "glued": (
        "<div id=topmenu>{menu}</div><div id=maincontent><h1>{title}</h1>{start}"
        "<div class=adbox2>{advert}</div>{end}<div class=commentlist><p>{advert}</div>"
        "<div id=respond><p>{advert}</div></div><div id=rightsidebar><p>{advert}</div>"
    ),
    "attributes": (
        "<article><h1>{title}</h1>{start}<div aria-hidden=true>{advert}</div><p>ADVERTISEMENT</p>"
        "<div data-ad-slot=4>{advert}</div>{end}<div role=dialog><p>{advert}</div></article>"
    ),
    "custom": (
        "<site-header>{menu}<p>{advert}</site-header><div><h1>{title}</h1><rich-text>{start}"
        "<inline-ad>{advert}</inline-ad>{end}</rich-text></div><site-footer>{advert}</site-footer>"
    ),
    "columns": (
        "<div class=content-sidebar-wrap><div class=content><h2>{title}</h2>{start}{end}</div>"
        "<div class=sidebar><p>{advert}</div></div>"
    ),
    "wrapped": "<div class=kb><h1>{title}</h1>{wrapped}</div><div class=kd>{comments}</div>",
}


def generate_site_pages(layout: str, count: int) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, expected article text) tuples for a single host."""
    rng = random.Random(layout)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def generate_page() -> tuple[str, str]:
        title = random_text(3, 6)
        blocks = [("p", random_text(20, 60) + " & <so> on")]
        for _ in range(rng.randrange(7)):
            tag = rng.choice(["p", "p", "p", "h2", "li", "blockquote"])
            blocks.append(
                (tag, random_text(2, 5) if tag == "h2" else random_text(5, 60))
            )
        elements = [f"<{tag}>{escape(text)}</{tag}>" for tag, text in blocks]
        elements = [
            f"<ul>{block}</ul>" if block.startswith("<li") else block
            for block in elements
        ]
        links = "".join(
            f"<li><a href=/x>{random_text(1, 2)}</a>" for _ in range(rng.randint(3, 6))
        )
        comments = [
            (random_text(1, 1), random_text(5, 50)) for _ in range(rng.randrange(9))
        ]
        html = LAYOUTS[layout].format(
            title=title,
            start="".join(elements[:2]),
            end="".join(elements[2:]),
            menu=f"<ul>{links}</ul>",
            advert=random_text(5, 15),
            maybe_notice="<div><p>We use cookies, as everybody does.</div>"
            * rng.randrange(2),
            slogan=rng.choice(["Buy more soap", "Visit the coast", "Try our tea"]),
            boxes="".join(f"<div class=kc>{escape(text)}</div>" for _, text in blocks),
            wrapped="".join(f"<div class=kc>{block}</div>" for block in elements),
            comments="".join(
                f"<div><div>{name}</div><p>{text}</div>" for name, text in comments
            ),
        )
        return html, "\n".join([title, *(text for _, text in blocks)])

    return [(f"https://{layout}.example/{i}", *generate_page()) for i in range(count)]


def pages(spark, rows):
    return create_dataframe(spark, rows, "url string, html string, article string")


def induce_wrapper(*markups: str) -> Term:
    return reduce(generalize, (parse_page(html)[0] for html in markups))


@pytest.mark.parametrize(
    "markups, expected",
    [
        (["<h1>a</h1><p>x", "<h1>b</h1><p>x"], "<h1>#slot</><p>#fixed</>"),
        (["<h1>a</h1><p>x", "<p>x"], "(<h1>#fixed</>)?<p>#fixed</>"),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "(<div>#slot</>)+"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>#fixed</><div>#slot</>",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<dt>g<dd>h", ""],
            "(<dt>#slot</><dd>#slot</>)*",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(markups, expected):
    wrapper = induce_wrapper(*markups)
    assert pattern(wrapper) == f"<html>{expected}</>"
    assert from_json(to_json(wrapper)) == wrapper


def as_regex(term: Term) -> str:
    inner = "x" if term.label == TEXT else "".join(map(as_regex, term.body))
    if term.label != TEXT and not term.label.startswith(GROUP):
        inner = f"<{term.label}>{inner}</{term.label}>"
    return f"(?:{inner}){['', '?', '+', '*'][term.optional + 2 * term.repeated]}"


def _elements(inner: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    tags = st.sampled_from(["div", "section", "figure"])
    return st.lists(
        st.builds("<{0}>{1}</{0}>".format, tags, inner), min_size=1, max_size=5
    ).map("".join)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.recursive(st.just("x"), _elements, max_leaves=8), min_size=1, max_size=5
    )
)
def test_wrapper_matches_all_source_pages(markups):
    regex = as_regex(induce_wrapper(*markups))
    assert all(re.fullmatch(regex, f"<html>{html}</html>") for html in markups)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a <b>bo</b>ld\n\t<a href='x>y'>link</a> here<br>next",
            "a bold link here\nnext",
        ),
        ("<p>&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy 1 < 2", "<p> &amp; 😀 © 1 < 2"),
        (
            "<title>t</title><SCRIPT>x='</p>'</script ><!-- <p>no --><p>yes<style>p{}",
            "yes",
        ),
        (
            "<p>one<span hidden>x<span>y</span>z</span> <button>Buy</button>two",
            "one two",
        ),
        ("<p>stray ends</div></p><a b='", "stray ends"),
        ("<div style='display: none'>secret</div><div>shown</div>", "shown"),
        ("no tags at all", "no tags at all"),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 5000 + "deep" + "</div>" * 5000, "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="endless reference"),
    ],
)
def test_html_parsing_matches_browser_behavior(html, expected):
    assert main_text(html) == expected


_PIECES = "< > </ <p> <li> <td> </tr> <h1> <article> <div> </div> <a> x & '".split()


@settings(deadline=None)
@given(st.lists(st.sampled_from(_PIECES)))
def test_handles_malformed_html(fragments):
    html = "".join(fragments)
    assert isinstance(
        main_text(html, induce_wrapper(html, "".join(reversed(fragments)))), str
    )


def test_extracts_exact_article_text_from_all_layouts(spark):
    rows = [row for layout in LAYOUTS for row in generate_site_pages(layout, 60)]
    actual = extract_main_text(pages(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [(row.url, row.text) for row in actual if row.text != row.article] == []


@pytest.mark.parametrize(
    "layout",
    ["semantic", "named", "camel", "captioned", "glued", "attributes", "custom"],
)
def test_semantic_hints_allow_extraction_without_wrapper(layout):
    for _, html, article in generate_site_pages(layout, 30):
        assert main_text(html) == article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_duplicated_article_is_not_treated_as_boilerplate(layout):
    rows = generate_site_pages(layout, 60)
    rows += [max(rows, key=lambda row: row[2].count("\n"))] * 30
    wrapper = induce_wrapper(*(html for _, html, _ in rows))
    assert [main_text(html, wrapper) for _, html, _ in rows] == [row[2] for row in rows]


@pytest.mark.parametrize(
    "attributes, expected",
    [
        ("id=item-5f3a9c0e class='post-12 storyBody'", ["item", "post", "story-body"]),
        ("id=123e4567-e89b-12d3-a456-426614174000", []),
        ("id=ad12345678 class='decade facade'", ["ad", "decade", "facade"]),
        ("id=search data-address=x aria-hidden=false", ["search"]),
    ],
)
def test_element_names_strips_only_generated_parts(attributes, expected):
    assert element_names("div", attributes) == expected


def test_aligns_pages_with_hashed_element_ids():
    rng = random.Random(0)
    rows = [
        (html.replace("class=qc", f"id=item-{rng.getrandbits(64):016x}"), article)
        for _, html, article in generate_site_pages("opaque", 60)
    ]
    wrapper = induce_wrapper(*(html for html, _ in rows))
    assert not any("Sign up" in main_text(html, wrapper) for html, _ in rows)
    assert all(
        main_text(html, wrapper).startswith(article[:40]) for html, article in rows
    )


def test_preserves_headline_shared_by_all_articles():
    markups = [
        f"<article><h1>Daily notes</h1><p>Day {day}</article>" for day in range(9)
    ]
    assert main_text(markups[0], induce_wrapper(*markups)) == "Daily notes\nDay 0"


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=ka>{start}</div><div><a href=/x>Buy soap</a></div><div class=kb>{end}</div>",
        "{start}<div><div>Advertisement</div><p>Buy soap</p></div>{end}",
        "{start}{end}<ol><li><div>Bo</div><p>Well said</li><li><div>Al</div><p>No</li></ol>",
    ],
)
def test_extracts_full_article_without_inline_ads_or_comments(layout):
    rng = random.Random(0)
    lines = [" ".join(generate_words(rng, 20)) for _ in range(4)]
    start, end = (
        "".join(f"<p>{line}</p>" for line in half) for half in (lines[:2], lines[2:])
    )
    html = f"<div><h1>Title</h1>{layout.format(start=start, end=end)}</div>"
    assert main_text(html) == "\n".join(["Title", *lines])


def test_preserves_article_section_titled_comments():
    html = "<article><h1>Syntax</h1><p>Names are free.<h2 id=comments>Comments</h2><p>Use a hash."
    assert main_text(html) == "Syntax\nNames are free.\nComments\nUse a hash."


def test_wrappers_count_all_pages_regardless_of_partitioning(spark):
    pages_df = pages(
        spark, generate_site_pages("opaque", 200) + generate_site_pages("table", 5)
    )
    single_partition, multi_partition = (
        sorted(infer_wrappers(pages_df.repartition(n), salts=4).collect())
        for n in (1, 9)
    )
    assert single_partition == multi_partition
    assert [(row.host, row.pages) for row in single_partition] == [
        ("opaque.example", 200),
        ("table.example", 5),
    ]


def test_pruned_wrapper_preserves_text(spark):
    pages_df = pages(spark, generate_site_pages("semantic", 40))
    actual = extract_main_text(
        pages_df, infer_wrappers(pages_df, max_terms=12)
    ).collect()
    assert all(row.text == row.article for row in actual)


def test_small_max_terms_does_not_change_extracted_text(spark):
    pages_df = pages(
        spark, [row for layout in LAYOUTS for row in generate_site_pages(layout, 60)]
    )
    nulls_df = pages(
        spark, [(None, "<p>x", "x"), ("https://opaque.example/none", None, "")]
    )
    result_df = extract_main_text(
        pages_df.union(nulls_df), infer_wrappers(pages_df, max_terms=12)
    )
    assert result_df.columns == [*pages_df.columns, "text"]
    assert [row.text == row.article for row in result_df.collect()] == [True] * (
        60 * len(LAYOUTS) + 2
    )


def test_multi_layout_host_yields_same_text_as_separate_hosts(spark):
    base_pages = generate_site_pages("opaque", 30)
    multi_host_rows = [
        (f"https://{name}.example/", html.replace("class=q", f"class=q{name}"), article)
        for i, name in enumerate(map("".join, product("bcfghjkmvw", repeat=2)))
        for _, html, article in base_pages[: 30 if i % 5 else 20]
    ]
    single_host_df = pages(
        spark, [("https://large.example/", *row[1:]) for row in multi_host_rows]
    )
    wrappers_df = infer_wrappers(single_host_df)
    actual = extract_main_text(single_host_df, wrappers_df).collect()
    expected = dict(
        extract_main_text(pages(spark, multi_host_rows))
        .select("html", "text")
        .collect()
    )
    assert (
        sum(row.text == expected[row.html] for row in actual)
        == len(actual)
        == len(multi_host_rows)
    )
    assert not any("Sign up" in row.text for row in actual)
    assert sorted(row.pages for row in wrappers_df.collect()) == [20] * 20 + [30] * 80


def test_pages_with_article_specific_container_ids_share_wrapper(spark):
    template = "<div class=ka><h1>The Site</h1></div><div class=kb><div id=q{0}><p>All of {0}</div>"
    names = map("".join, product("bcfgh", repeat=2))
    pages_df = pages(
        spark, [("http://a.example/", template.format(n), f"All of {n}") for n in names]
    )
    wrappers_df = infer_wrappers(pages_df, max_terms=2)
    assert [row.pages for row in wrappers_df.collect()] == [25]
    assert all(
        row.text == row.article
        for row in extract_main_text(pages_df, wrappers_df).collect()
    )


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    rows_by_id = {
        row.page_id: row for row in jobs.html_extraction(spark, sample_dir).collect()
    }
    for page in read_table(spark, sample_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(rows_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )


def test_handles_edge_case_pages(spark):
    lines = [f"paragraph {i}" for i in range(30_000)]
    rows = generate_site_pages("semantic", 1) * 6 + [
        (None, "<p>no address", "no address"),
        ("nonsense", "<p>x", "x"),
    ]
    rows += [
        ("http://a.example/", None, ""),
        ("http://a.example/", "", ""),
        (None, None, ""),
    ]
    rows.append(
        ("http://a.example/long", "<p>".join(["<article>", *lines]), "\n".join(lines))
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text", "wrapper")
    )
    assert_extra_columns_unchanged(result_df)
    assert [row.text == row.article for row in result_df.collect()] == [True] * len(
        rows
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).select("text").collect() == []
