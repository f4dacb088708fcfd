"""Tests that articles are extracted in full and without boilerplate. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import queries
from shortlist.llm.main_text import DEFAULT_MODEL, MainTextModel
from shortlist.llm.page_tree import parse_page
from shortlist.llm.tree_field import Forest, TreeField
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, html string"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
# Placeholders: {a} is an article sentence, {w} an article word, and {x} a boilerplate sentence.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{x}</header><nav>MENU</nav><main><article><header>"
    "<h1>{a}</h1></header><p>{a}<h2>{w}</h2><p>{w}<aside><p>{x}</aside><ul><li>{w}<li>{a}</ul>"
    "<pre>{a}</pre><footer>{x}</footer></article><section id=comments><article><p>{x}<p>{x}<p>{x}"
    "<p>{x}<p>{x}</article></section></main><footer><p>{x}</footer>",
    "named divisions": "<div id=topNav>MENU</div><div class=cookie-notice><p>{x}</div><div "
    "class=sidebar-layout><div class=post><h1>{a}</h1><p>{a}<div class=ad-slot>{x}</div><p>{a}"
    "<blockquote>{a}</blockquote></div><div class=sidebar><p>{x}</div></div><div id=footer>{x}",
    "roles and qualifiers": "<div role=banner><p>{x}</div><div class='page has-sidebar'><div "
    "role=main class=tag-social><h2>{w}</h2><p>{a}</div><div><p>{x}<p>{x}</div></div>",
    "nameless divisions": "<div>MENU</div><div>{x}</div><div><h1>{a}</h1><p>{a}<p>{w}<p>{a}<p>{a}"
    "<p>{a}<p>{a}</div><div>MENU</div><div>© {x}</div>",
    "nameless comments": "<div><div><h1>{a}</h1><p>{a}<p>{a}<p>{a}</div><div><h3>Replies</h3>"
    "<div><a href=/1>Ann</a><p>{x}</div><div><a href=/2>Bo</a><p>{x}<p>{x}</div></div></div>",
    "headline apart": "<div><div><h1>{a}</h1><p>{a}</div><div><p>{a}<p>{a}<p>{a}<p>{a}</div></div>",
    "marked teaser": "<div><h1>{a}</h1><p>{a}<p>{a}</div><div><article><p>{x}</article></div>",
    "table": "<table><tr><td>MENU<td><h2>{w}</h2><p>{a}<p>{a}<p>{a}<td>MENU</table><p>© Site",
    "inside a form": "<form><div class=menu>MENU</div><div><h1>{a}</h1><p>{a}<p>{a}</div></form>",
    "sections and a table": "<article><h1>{a}</h1><section><p>{a}<p>{a}<p>{a}<p>{a}<p>{a}<p>{a}"
    "</section><section><h2>{w}</h2><table><tr><th>{w}<td>{w}</table><div>{a}</div></section>"
    "<form><label>{x}</label><button>Go</button></form><div>MENU</div></article>",
    "bare paragraphs": "<h1>{w}</h1><p>{a}<p>{a}",
    "plain text": "{a}",
    "no article": "<nav>MENU</nav><div class=ad>{x}</div><article></article><footer>{x}</footer>",
}


def generate_page(layout, rng):
    """Generate a page from a layout template and return its HTML and expected main text."""
    blocks = []

    def fill_placeholder(match):
        text = prose(rng, 1) if match[1] == "w" else f"{prose(rng, 14)}."
        blocks.extend([text] if match[1] != "x" else [])
        return text

    return re.sub(
        r"\{(\w)\}", fill_placeholder, layout.replace("MENU", MENU)
    ), "\n\n".join(blocks)


def extract_texts(spark, model, pages):
    result_df = model.extract(create_df(spark, list(enumerate(pages)), PAGES_SCHEMA))
    return [row.text for row in sorted(result_df.collect())]


def parse_text_blocks(markup):
    return [node.text for node in parse_page(markup).nodes if node.text]


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return MainTextModel.fit(queries.read_table(spark, medium_dir, "pages"))


@pytest.fixture
def small_field():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depth = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    forest = Forest(parent, depth, rng.integers(2, size=8), rng.normal(size=(8, 3)))
    return TreeField(rng.normal(size=3), rng.normal(size=(2, 2, 2))), forest


def enumerate_state_assignments(field, forest):
    """Return all possible state assignments and their probabilities."""
    states = np.array(list(product([0, 1], repeat=len(forest.parent))))
    edge_scores = field.potentials[forest.kind, states[:, forest.parent], states] * (
        forest.depth > 0
    )
    weights = np.exp(states @ forest.features @ field.weights + edge_scores.sum(axis=1))
    return states, weights / weights.sum()


def test_message_passing_matches_brute_force_marginals(small_field):
    states, probabilities = enumerate_state_assignments(*small_field)
    assert TreeField.marginals(*small_field)[0] == pytest.approx(probabilities @ states)


def test_log_likelihood_gradient_matches_finite_differences(small_field):
    field, forest = small_field
    labels = np.array([0, 0, 1, 0, -1, 1, 0, -1])

    def log_likelihood(delta):
        states, probabilities = enumerate_state_assignments(
            field.with_parameters(field.parameters + delta), forest
        )
        return np.log(probabilities[((2 * states - 1) * labels >= 0).all(axis=1)].sum())

    deltas = 1e-6 * np.eye(len(field.parameters))
    numerical_gradient = [
        (log_likelihood(delta) - log_likelihood(-delta)) / 2e-6 for delta in deltas
    ]
    assert field.gradient(forest, labels) == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt;\n&#233;&nbsp;<b>b</b>old<br>c",
            ["a &amp; <b> é bold c"],
        ),
        ("<p><b>open<br><p>next</p>tail<hr>end", ["open", "next", "tail", "end"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            "<head><title>open</head><p hidden>no<p style='display: none'>no</p>yes",
            ["yes"],
        ),
        ("</div>1 < 2 <![odd]><a title='>'>link</a> <a href='cut", ["1 < 2 link"]),
        ("\ufeffa<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=[
        "references",
        "open tags",
        "code",
        "hidden",
        "stray marks",
        "open comment",
        "huge number",
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert parse_text_blocks(markup) == blocks


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"<>&#/!-[]'\"= \x00x;p", "li", "<p>", "<a ", "<script>", "</"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    nodes = parse_page("".join(fragments)).nodes
    assert all(node.parent < index for index, node in enumerate(nodes))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, layout):
    pages, expected_texts = zip(
        *(generate_page(LAYOUTS[layout], random.Random(seed)) for seed in range(5))
    )
    assert extract_texts(spark, model, pages) == list(expected_texts)


def test_training_on_explicit_labels_changes_extracted_text(spark):
    layout = "<article><h1>{a}</h1><div>{x}</div><p>{a}<p>{a}</article>"
    pages = [generate_page(layout, random.Random(seed)) for seed in range(30)]
    rows = [(n, *page) for n, page in enumerate(pages[:20])] + [
        (None, None, ""),
        (99, "x", None),
    ]
    trained_model = MainTextModel.fit(
        create_df(spark, rows, f"{PAGES_SCHEMA}, truth string"), "truth", pull=0.01
    )
    markup, expected_texts = map(list, zip(*pages[20:]))
    assert (
        trained_model.trained_on == 21
        and extract_texts(spark, trained_model, markup) == expected_texts
    )
    assert (
        extract_texts(spark, MainTextModel(DEFAULT_MODEL, 0), markup) != expected_texts
    )


def test_handles_null_empty_nested_long_and_duplicate_pages(spark, model):
    nested_page = "<div>" * 20_000 + "<p>Deep down."
    long_page = "<article>" + "<p>Again and again." * 30_000
    assert extract_texts(
        spark, model, [None, "", nested_page, nested_page, long_page]
    ) == [
        *["", "", "Deep down.", "Deep down."],
        "\n\n".join(["Again and again."] * 30_000),
    ]


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert MainTextModel.fit(create_df(spark, [], PAGES_SCHEMA)).trained_on == 0
    pages_df = with_conflicting_columns(
        create_df(spark, [(1, "<main><p>Kept.")], PAGES_SCHEMA), "text"
    )
    result_df = MainTextModel.fit(pages_df).extract(pages_df)
    assert result_df.first().text == "Kept." and preserves_conflicting_columns(
        result_df
    )


def test_extracts_exact_article_text_from_sample_pages(spark, large_dir):
    def extract_article_text(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = queries.read_table(spark, large_dir, "pages").collect()
    result = {
        row.page_id: row.text
        for row in queries.html_extraction(spark, large_dir).collect()
    }
    assert result == {row.page_id: extract_article_text(row.html) for row in pages}
