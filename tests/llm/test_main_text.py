"""Tests for main text extraction on synthetic page layouts, and for the min-cut solver."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tillbook.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tillbook.llm.min_cut import solve_min_cut

HTML_FRAGMENTS = "<p> </p> <div> </div> <a <li> <h1> <b> > ' = x &# <!-- <br> <nav> <article>".split()
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{noise}</p></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{noise}</aside>{rest}<footer>{noise}</footer>
        <section id="comments">{comments}</section></article></main><footer>{noise}</footer>""",
    "named": """<div class="cookie-bar"><p>{noise}</p></div><div id="top-menu">{menu}</div>
        <div class="page has-sidebar"><div class="postContent"><h1>{title}</h1>{first}
        <div class="ad-slot"><p>{noise}</p></div>{rest}</div><div class="sidebar"><p>{noise}</div>
        <div class="comment-list">{comments}</div></div><div class="site-footer">{noise}</div>""",
    "nameless": """<div class="a1">{menu}</div><div class="b2"><div class="c3"><h1>{title}</h1>
        {first}<div class="d4"><a href="/buy">{noise}</a></div>{rest}</div><div class="e5">
        <p>{noise}</p>{menu}</div><div class="f6">{comments}</div></div><div>© {noise}</div>""",
    "sections": """<div>{menu}</div><div><h1>{title}</h1><section>{first}</section>
        <div class="promo">{noise}</div><section>{rest}</section></div><div>{comments}</div>""",
    "table in a form": """<form><table><tr><td>{menu}<td><h2>{title}</h2>{first}{rest}
        <td>{menu}<tr><td>{noise}</table></form>""",
    "unsigned comments": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><div><p>{noise}</div><div><p>{noise}</div><div><p>{noise}</div></div>
        <div><h3>Site</h3><p>{noise}<p>{noise}<p>{noise}</div>""",
    "headed comments": """<main><header><h1>{title}</h1></header><div>{first}{rest}
        <div><h3>3 Comments</h3><p>{noise}<p>{noise}</div></div></main>""",
    "misnamed": """<nav>{menu}</nav><div class="sidebar-layout"><div><h1>{title}</h1>{first}{rest}
        </div><div class="widget"><p>{noise}<p>{noise}</div></div>""",
    "split": """<div class="a1"><h1>{title}</h1>{first}</div><div><a href="/buy">{noise}</a></div>
        <div class="a1">{rest}</div><div class="b2"><p>{noise}<p>© {noise}<p>{noise}</div>""",
    "flat": """<div>We use cookies.</div>{menu}<h1>{title}</h1>{first}{rest}{comments}
        <form><p>{noise}<button>Send</button></form><div>© Site</div>""",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return a page's HTML and its article text. The comments are often longer than the article."""

    def generate_line(min_words: int, max_words: int) -> str:
        return " ".join(
            corpus.generate_prose(rng, rng.randint(min_words, max_words)).split()
        )

    title = generate_line(3, 8)
    lines = [
        generate_line(20, 60),
        *(generate_line(1, 60) for _ in range(rng.randint(3, 8))),
    ]
    paragraphs = [f"<p>{text}{rng.choice(['</p>', ''])}" for text in lines[:-1]]
    comments = (
        f"<div><div><b>user{n}</b></div><p>{generate_line(20, 90)}</p></div>"
        for n in range(6)
    )
    body = LAYOUTS[layout].format(
        title=title,
        first="".join(paragraphs[:2]),
        rest="".join(paragraphs[2:]) + f"<p>{lines[-1]}</p>",
        noise=generate_line(8, 20),
        menu=f"<ul>{''.join(f'<li><a href=/{word}>{word}</a>' for word in corpus.WORDS[:8])}</ul>",
        comments="".join(comments),
    )
    return f"<title>{title} | Site</title><body>{body}", "\n\n".join([title, *lines])


def test_min_cut_matches_brute_force():
    rng = random.Random(18)
    for _ in range(300):
        node_scores = [rng.randint(-6, 6) for _ in range(rng.randint(0, 8))]
        pairs = combinations(range(len(node_scores)), 2)
        edges = [(a, b, rng.randint(0, 5)) for a, b in pairs if rng.random() < 0.4]
        costs = {
            labels: sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
            - sum(score for score, label in zip(node_scores, labels) if label)
            for labels in product([False, True], repeat=len(node_scores))
        }
        best_labels = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert tuple(solve_min_cut(node_scores, edges)) == best_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_extracted_exactly(layout):
    rng = random.Random(19)
    for _ in range(40):
        html, article = generate_page(rng, layout)
        assert extract_page_text(html) == article


@pytest.mark.parametrize(
    ("html", "article"),
    [
        ("just text", "just text"),
        ("<html><body><p>Short</p></body></html>", "Short"),
        ("<nav><a href=/>Home</a></nav><article><p>Short</article>", "Short"),
        (
            "<header><h1>Site</h1><p>{0}</header><div class=ad>{0}</div><footer><p>{0}<p>{0}",
            "",
        ),
        ("<article></article><div class=comments><p>{0}<p>{0}</div>", ""),
        (
            "<div><p><a href=/>Home</a><p><a href=/a>About</a></div><div><p>Site.<p>Since 1999.",
            "",
        ),
    ],
)
def test_handles_short_or_missing_article(html, article):
    assert extract_page_text(html.format("A sentence of filler. " * 20)) == article


def test_handles_markup_entities_and_whitespace():
    html = """<article><h1> A &amp;\tB </h1><script>x = "</p><p>no"</script><!-- <p>no -->
        <p title="a > b">in<b>line</b> &lt;b&gt; 1 < 2 &#233;&#x1F600;<br>same<br><br>next
        <p hidden>no<p>See <a href="/x">this</a> now.<span style="display: none">no</span>
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table><STYLE>p {}</STYLE><p>End."""
    blocks = [
        "A & B",
        "inline <b> 1 < 2 é😀 same",
        "next",
        "See this now.",
        "one",
        "two",
        "a",
        "b",
    ]
    assert extract_page_text(html).split("\n\n") == [*blocks, "End."]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    assert "<p>" not in extract_page_text("".join(fragments))


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>", "<a x='", "<!--", "</i>", "<ul><li>x", "&#1"]
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    extract_page_text(piece * 30_000 + "1" * 5000)


def test_fitted_classifier_handles_all_layouts_and_edge_cases(spark):
    rng = random.Random(20)
    long_article = [" ".join(corpus.words(rng, 20)) for _ in range(5000)]
    cases = [generate_page(rng, layout) for layout in LAYOUTS for _ in range(10)]
    cases += [(None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""), cases[0]]
    cases.append(("<article><p>" + "<p>".join(long_article), "\n\n".join(long_article)))
    pages = spark.createDataFrame(cases, "html string, expected string").coalesce(2)
    pages = corpus.add_conflicting_columns(pages, "text")
    rows = extract_main_text(pages, fit_block_classifier(pages)).collect()
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert (
        extract_main_text(
            pages.limit(0), fit_block_classifier(pages.limit(0))
        ).collect()
        == []
    )
