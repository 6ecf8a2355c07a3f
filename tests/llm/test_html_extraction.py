"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re
from itertools import combinations, product

import numpy as np
import pytest

from linkfold.llm import queries
from linkfold.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from linkfold.llm.min_cut import source_side
from linkfold.sources.tables import read_table, create_local_table
from tests.llm.corpora import (
    random_text,
    assert_same_rows,
    read_table_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.concurrent

PRIOR = np.array(list(PRIOR_WEIGHTS.values()))
ONE, TWO, OTHER = (f"{random_text(45, seed)}." for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/a'>Home</a>" * 4 + "</ul>"
BODY_HTML = f"<p>{ONE}<p><a href=/more>Short link</a><p>Yes.<ul><li>first<li>second</ul><p>{TWO}</p>"
ARTICLE_HTML = f"<h1>A title</h1>{BODY_HTML}"
EXPECTED_TEXT = f"A title\n{ONE}\nShort link\nYes.\nfirst\nsecond\n{TWO}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <form><label>Mail</label></form><section id=comments><article><p>{OTHER * 9}</article>
        </section></article><aside><p>{OTHER}</aside></main><footer>Ours.</footer>""",
    "class names": f"""<body class="sidebar"><div class="cookieNotice"><p>{OTHER}</div>
        <div class="post has-comments">{ARTICLE_HTML}<div class='ad-slot'>Buy it.</div></div>
        <div id="side_bar"><p>{OTHER}</p></div><div>All rights reserved.</div>""",
    "no marks": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<div>Ours.</div>{MENU_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Ours <a href=x>Terms of use</a></table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "own header": f"<ARTICLE><header><h1>A title</h1></header>{BODY_HTML}</ARTICLE><p>We use cookies.",
    "hidden": f"""<article>{ARTICLE_HTML}<p hidden>a<p style='display: none'>b</p>
        <svg><text>c</svg></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    assert extract_page_text(LAYOUTS[layout], PRIOR) == EXPECTED_TEXT


def test_learned_weights_generalize_to_other_layouts(spark, data_root):
    weights = fit_block_classifier(read_table(spark, data_root / "sf0.01", "pages"))
    assert not np.allclose(weights, PRIOR)
    assert {
        name
        for name, page in LAYOUTS.items()
        if extract_page_text(page, weights) != EXPECTED_TEXT
    } == set()


def test_strips_markup_and_decodes_html_entities():
    page = """<article><p title="<a>b">1 &lt; 2 <i>&amp;amp;</i>&nbsp; x < y<br>caf&eacute;
        &#x1F600;<!-- <p>no --><script>if (a<b)
        "</p>"</script><style>p{}</style>s<b>plit</article>"""
    assert extract_page_text(page, PRIOR) == "1 < 2 &amp; x < y café 😀split"


@pytest.mark.parametrize("seed", range(3))
def test_min_cut_finds_minimum_cost_labeling(seed):
    rng = random.Random(seed)
    for _ in range(40):
        unary_scores = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (a, b, rng.randint(0, 5))
            for a, b in rng.choices([*combinations(range(7), 2)], k=9)
        ]
        costs = {
            labeling: sum(
                abs(score)
                for score, label in zip(unary_scores, labeling)
                if label != (score > 0)
            )
            + sum(cost for a, b, cost in edges if labeling[a] != labeling[b])
            for labeling in product([False, True], repeat=7)
        }
        assert costs[tuple(source_side(unary_scores, edges))] == min(costs.values())


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        ONE: ONE,
        f"</div></p><article><![if x]><p>{ONE}<a href='": ONE,
        f"<article>&#{'9' * 5_000};<!-- open": "�",
        "<div>" * 20_000 + ONE: ONE,
        "<a b='" * 20_000: "",
        "<article>" + f"<p>{ONE}" * 10_000: "\n".join([ONE] * 10_000),
    }
    rows = [(None, page) for page in expected_by_html] * 2
    pages_df = with_clashing_columns(
        create_local_table(spark, rows, "page_id long, html string").coalesce(2)
    )
    result_df = extract_main_text(pages_df, fit_block_classifier(pages_df)).select(
        "html", "text", "n_chars"
    )
    assert_same_rows(
        result_df.collect(),
        [
            (page, expected_by_html[page], len(expected_by_html[page]))
            for _, page in rows
        ],
    )


def test_empty_table(spark):
    pages_df = create_local_table(spark, [], "html string")
    assert fit_block_classifier(pages_df) == pytest.approx(PRIOR)
    assert extract_main_text(pages_df).collect() == []


def test_page_texts_query_returns_article_text(spark, data_root):
    data_dir, expected = data_root / "sf0.1", []
    for page in read_table_rows(data_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>|<h1>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(data_dir)).collect(), expected)
