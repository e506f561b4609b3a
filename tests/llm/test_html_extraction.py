"""Tests for HTML main-text extraction. All pages and hosts here are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfield.llm import queries
from tallyfield.llm.html_extraction import (
    extract_main_text,
    main_text,
    select_content_paths,
)
from tallyfield.sources.tables import create_local_df
from tests.llm.support import (
    collect_row_counts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

FRAGMENTS = "<div> </div> <p> </p> <li> <td> <tr> <b> </b> <br> <nav> <!-- --> < > &# = ' x \n".split(
    " "
)
PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>
<body class="sidebar"><header><h1>Site</h1></header><div role="navigation">Home</div><div id="cookieBar">Accept</div>
<div class="has-sidebar"><main><article><header><h1>Head&shy;line</h1><span>By someone</span></header>
<div class="text"><p>One   <b>bo</b>ld
 &amp;&nbsp;<a href="/a?b>c">linked</a> &#x41;&lt;i&gt;<p>Two<br>Three<div class="ad-slot">Buy</div>
<ul><li>a<li>b</ul><!-- <p>gone</p> --><p hidden>no<p style="display: none">no</p><form>Sign up</form></div>
<section class="comments"><article>First!</article></section></article></main><aside>More</aside></div>
<footer>Legal</footer>"""
ARTICLE_TEXT = "A sentence of the story. " * 10 + "The end."
COMMENT_TEXT = "What a reader says. " * 40


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def render_page(post_id, article_text, comment_text):
    return f'<div class="x post-{post_id}"><p>{article_text}</p></div><div class="y"><p>{comment_text}</p></div>'


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            PAGE_WITH_BOILERPLATE,
            "Head\N{SOFT HYPHEN}line\nOne bold & linked A<i>\nTwo\nThree\na\nb",
        ),
        ("1 < 2, just text", "1 < 2, just text"),
        ("<p><a href=/>Home</a></p><h1>Bare</h1><p>page</p>", "Bare\npage"),
        ("<TABLE><TR><TD>a<TD>b<TR><TD>c</TABLE>", "a\nb\nc"),
        (
            "<article><h1>T</h1><section><p>a</p></section></span><section><p><b>b<p>c",
            "T\na\nb\nc",
        ),
        ("<p>cut <a href='never closed", "cut"),
        (
            "<div>" * 5_000 + "deep &#" + "9" * 5_000 + ";",
            "deep \N{REPLACEMENT CHARACTER}",
        ),
        (
            "<h1>Title</h1><div>The story</div><div class=a>"
            + "<div class=b>Yes</div>" * 4,
            "Title\nThe story",
        ),
        ("<nav>only a menu</nav><script>open", ""),
    ],
    ids="furnished plain bare table unclosed truncated deep unmarked empty".split(),
)
def test_extracts_main_text_from_single_page(page, text):
    assert main_text(page)[0] == text


@pytest.mark.parametrize(
    "frame",
    [
        "<form id=page><div class=story><h1>Title</h1>",
        "<div class=fixed-header><div class=content-sidebar-wrap><article><header><h1>Title</h1></header>",
        "<article class='post comments-open'><h1>Title</h1>",
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(frame):
    inner_html = f"<p>{ARTICLE_TEXT}<div class=ad>Buy</div><form>Sign up</form><div id=comments><p>{COMMENT_TEXT}</div>"
    assert (
        main_text(f"<div class=header><h1>Site</h1>Motto</div>{frame}{inner_html}")[0]
        == f"Title\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<article>Brief.</article><div class=comments><h1>Replies</h1>{COMMENT_TEXT}",
            "Brief.",
        ),
        (f"<div>Brief.</div><div class=comments><article>{COMMENT_TEXT}", "Brief."),
        (f"<aside><div class=widget><h1>About</h1>{COMMENT_TEXT}", ""),
        (f"<div class=modal hidden><h1>Terms</h1>{COMMENT_TEXT}", ""),
        ("<div class=header><h1>Site</h1>Motto</div>", ""),
    ],
    ids="shown-article no-headline declared hidden little-prose".split(),
)
def test_excludes_boilerplate_with_long_text_or_heading(page, text):
    assert main_text(page)[0] == text


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text, _ = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_host_consensus_overrides_misleading_page_and_supports_two_templates(
    spark, any_size
):
    misleading = render_page(9, "Short story.", "Long unmarked chatter. " * 9)
    rows = [
        (
            n,
            f"https://www.a.example/{n}",
            render_page(n, "A story of some length.", "Hi"),
        )
        for n in range(4)
    ]
    rows += [
        (n, "http://a.example", "<section>Another layout entirely.</section>")
        for n in (4, 5)
    ]
    rows += [
        (6, "HTTP://user@A.example:80?q", misleading),
        (7, "http://b.example/", misleading),
        (8, None, misleading),
    ]
    pages = make_pages_df(spark, rows)
    assert dict(select_content_paths(pages).drop("repeated").collect()) == {
        "a.example": ["/section", "/div.post-#.x"]
    }
    actual = collect_by_key(extract_main_text(pages), "page_id")
    assert [actual[page_id].text for page_id in (5, 6)] == [
        "Another layout entirely.",
        "Short story.",
    ]
    assert [
        (actual[page_id].path, actual[page_id].by_consensus) for page_id in (7, 8)
    ] == [("/div.y", False)] * 2


@pytest.mark.parametrize("depth", [0, 23, 24, 3_000])
@pytest.mark.parametrize("names", [("", "", ""), (" class=a", " class=b", " class=c")])
def test_excludes_unmarked_menus_and_notices_at_any_depth(depth, names):
    parts = (
        "<a href=/>Home</a> <a href=/about>About</a>",
        f"<p>{ARTICLE_TEXT}",
        "Copyright 2020 Example",
    )
    page = "<div>" * depth + "".join(
        f"<div{name}>{part}</div>" for name, part in zip(names, parts)
    )
    assert main_text(page)[0] == ARTICLE_TEXT


@pytest.mark.parametrize(
    "part",
    [
        "<h2 id=related-work>Kept</h2>",
        "<h2 id=comments>Kept</h2>",
        "<section id=social-impact><p>Kept</p></section>",
        "<section class=market-share>Kept</section><div class=related-reading><a href=/x>More</a></div>",
        "<table><tr class=header><th>Kept</table>",
        "<pre><span class=comment>Ke</span><span class=hljs-comment>pt</span></pre>",
        "<p><span class=hljs-comment>Kept</span><span class=ad>Buy</span>",
        "<section><header><h2>Kept</h2><time>Today</time></header></section>",
        "<div class=entry-header><h2>Kept</h2></div><div class=wp-comments>Nice!</div><div id=comment-7>Yes</div>",
    ],
)
def test_keeps_article_elements_with_boilerplate_like_names(part):
    assert (
        main_text(f"<article><p>{ARTICLE_TEXT}</p>{part}</article>")[0]
        == f"{ARTICLE_TEXT}\nKept"
    )


def test_includes_intro_that_is_sibling_of_body():
    page = f"<div><a href=/>Home</a></div><h1>Title</h1><div class=intro>In brief</div><div class=body><p>{ARTICLE_TEXT}</div>"
    assert main_text(page) == (f"Title\nIn brief\n{ARTICLE_TEXT}", "/div.body")


def test_keeps_short_article_inside_form_given_headline_or_consensus_path():
    assert (
        main_text("<form><div class=story><h1>Title</h1>Brief.</div></form>")[0]
        == "Title\nBrief."
    )
    page_without_headline = (
        "<form><div class=story>Brief.<form>Sign up</form></div></form>"
    )
    assert [
        main_text(page_without_headline, content_paths)[0]
        for content_paths in ([], ["/div.story"])
    ] == ["", "Brief."]


def test_drops_ambiguous_lines_repeated_across_host_unless_pages_are_duplicates(spark):
    def render_article(number):
        return f"<article><p>{ARTICLE_TEXT} {number}<div class=social-call>Tell a friend</div></article>"

    rows = [(n, "//varied.example", render_article(n)) for n in range(4)] + [
        (n, "//same.example", render_article(0)) for n in range(4, 8)
    ]
    actual = collect_by_key(extract_main_text(make_pages_df(spark, rows)), "page_id")
    assert (actual[0].text, actual[4].text) == (
        f"{ARTICLE_TEXT} 0",
        f"{ARTICLE_TEXT} 0\nTell a friend",
    )


def test_consensus_matches_reference_vote_count_for_hosts_with_multiple_templates(
    spark,
):
    rng, rows, lengths = random.Random(5), [], {}
    for page_id in range(400):
        class_names = rng.choice(
            ["ab", "ab", "ab", "cd", "e", "af"][: 2 + page_id % 5]
            + ["g"] * (page_id < 12)
        )
        lengths[page_id] = {
            f"/div.{name}": rng.randrange(1, 60 - 25 * position)
            for position, name in enumerate(class_names)
        }
        divs = (
            f"<div class={path[5:]}>{'x' * length}</div>"
            for path, length in lengths[page_id].items()
        )
        rows.append(
            (page_id, f"https://host{page_id % 5}.example/{page_id}", "".join(divs))
        )

    expected = {}
    for host in range(5):
        host_pages = {
            page_id: path_lengths
            for page_id, path_lengths in lengths.items()
            if page_id % 5 == host
        }
        votes = Counter(
            max(path_lengths, key=path_lengths.get)
            for path_lengths in host_pages.values()
        )
        page_counts = Counter(
            path for path_lengths in host_pages.values() for path in path_lengths
        )
        ranked = sorted(
            (-n / page_counts[path], -n, path)
            for path, n in votes.items()
            if n >= 2 and 2 * n > page_counts[path]
        )
        for page_id, path_lengths in host_pages.items():
            path = next(
                (path for _, _, path in ranked if path in path_lengths),
                max(path_lengths, key=path_lengths.get),
            )
            expected[page_id] = path, "x" * path_lengths[path]
    assert {
        row.page_id: (row.path, row.text)
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    } == expected
    assert (
        sum(
            path != max(lengths[page_id], key=lengths[page_id].get)
            for page_id, (path, _) in expected.items()
        )
        > 50
    )


def test_edge_case_rows(spark):
    long_text = "word " * 400_000 + "end"
    rows = [
        (1, None, None),
        (None, "", ""),
        (3, "::", "<p>a"),
        (3, "::", "<p>a"),
        (4, "x", f"<p>{long_text}</p>"),
    ]
    expected = Counter(
        (page_id, url, text)
        for (page_id, url, _), text in zip(rows, ["", "", "a", "a", long_text])
    )
    assert (
        collect_row_counts(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "url", "text"
        )
        == expected
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, source):
    expected = Counter()
    for page_id, url, page in read_table_rows(
        source, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_row_counts(
            queries.page_main_text(spark, source), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
