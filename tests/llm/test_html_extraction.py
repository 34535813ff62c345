"""Tests for HTML block segmentation, exact CRF training and decoding, and generalisation to unseen pages."""

from itertools import product
from math import exp, log
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import random_prose, table
from tunemill.llm.crf import ChainModel, fit_crf
from tunemill.llm.html_blocks import Block, extract_blocks
from tunemill.llm.html_extraction import extract_main_text, train_extractor

LABELLED_SCHEMA = "html string, text string"


def made_up_page(seed):
    """Generate a synthetic page using either semantic tags or class names, and return its HTML and main text."""
    rng = Random(seed)

    def render_section(tag, class_name, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if seed % 2
            else f'<div class="{class_name}">{inner_html}</div>'
        )

    title, *paragraphs = (
        random_prose(rng, rng.randint(2, 60)) for _ in range(rng.randint(2, 7))
    )
    html = (
        render_section(
            "nav",
            "siteMenu",
            "<ul>" + "<li><a href=/>Link</a>" * rng.randint(2, 5) + "</ul>",
        )
        + render_section(
            "article",
            "post-body",
            f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs),
        )
        + f'<div id="comments"><p>{random_prose(rng, 150)}</p></div>'
        * rng.randint(0, 1)
        + render_section("aside", "sidebar", f"<p>{random_prose(rng, 40)}</p>")
        * rng.randint(0, 1)
        + render_section("footer", "footer", f"&copy; {random_prose(rng, 9)}")
    )
    return html, "\n\n".join([title, *paragraphs])


def random_chain(rng, length):
    return [Block("", rng.sample("abcd", 2), rng.random() < 0.5) for _ in range(length)]


def chain_score(model, blocks, labels):
    emission_score = sum(
        model.weights[name]
        for block, label in zip(blocks, labels)
        if label
        for name in block.features
    )
    transitions = zip(blocks[1:], labels, labels[1:])
    return emission_score + sum(
        model.transitions[block.follows_sibling][prev][curr]
        for block, prev, curr in transitions
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        table(
            spark,
            LABELLED_SCHEMA,
            [*map(made_up_page, range(60)), (None, None), ("", "x")],
        ),
        50,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;lt; &#233;&nbsp;\n b<b>c</b></p>tail", ["a&lt; é bc", "tail"]),
        (
            "<P>one<br>line<BR/> <br>two<p><b>three<li>four</i></div>",
            ["one line", "two", "three", "four"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>no --><![odd]>yes",
            ["yes"],
        ),
        ("<p title='a > b'>1 < 2 > 0</p><script>never closed", ["1 < 2 > 0"]),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"], id="endless references"
        ),
        ('text<a href="cut off', ["text"]),
    ],
)
def test_extracts_text_blocks(html, blocks):
    assert [block.text for block in extract_blocks(html)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<!--", "<div>", "</p>", '<p a="', "<div><p>x</div></li>"]
)
def test_parses_long_malformed_html(unit):
    assert extract_blocks("start<hr>" + unit * 50_000)[0].text == "start"


def test_viterbi_matches_brute_force():
    rng = Random(1)
    for length in range(8):
        transitions = [
            [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)] for _ in range(2)
        ]
        model = ChainModel({name: rng.gauss(0, 1) for name in "abcd"}, transitions)
        blocks = random_chain(rng, length)
        best_labels = max(
            product([False, True], repeat=length),
            key=lambda labels: chain_score(model, blocks, labels),
        )
        assert model.decode(blocks) == list(best_labels)


def test_training_minimises_brute_force_loss():
    rng = Random(2)
    pages = [
        (random_chain(rng, length), [rng.random() < 0.6 for _ in range(length)])
        for length in (1, 3, 5, 5)
    ]
    rows = [
        {
            "position": position,
            "features": block.features,
            "follows_sibling": block.follows_sibling,
            "label": label,
        }
        for page in pages
        for position, (block, label) in enumerate(zip(*page))
    ]
    fitted = fit_crf(pa.Table.from_pylist(rows), penalty=1.0)

    def compute_loss(weights):
        model = ChainModel(weights, fitted.transitions)
        loss = sum(weight**2 for weight in weights.values()) / 2
        for blocks, labels in pages:
            normaliser = sum(
                exp(chain_score(model, blocks, candidate))
                for candidate in product([0, 1], repeat=len(blocks))
            )
            loss += log(normaliser) - chain_score(model, blocks, labels)
        return loss

    perturbed_weights = (
        {**fitted.weights, name: fitted.weights[name] + step}
        for name in "abcd"
        for step in (-0.05, 0.05)
    )
    assert compute_loss(fitted.weights) < min(map(compute_loss, perturbed_weights))


def test_unseen_pages_are_extracted_exactly(spark, model):
    pages = [made_up_page(seed) for seed in range(100, 160)]
    extracted = extract_main_text(
        table(spark, "html string, expected string", pages), model
    ).collect()
    assert [row.text for row in extracted] == [row.expected for row in extracted]


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"Paragraph {index} 😀." for index in range(20_000)]
    long_page = (
        "<article>"
        + "".join(f"<p>{text}" for text in paragraphs)
        + "</article><footer>&copy; Us</footer>"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav><a href=/>Only a menu</a></nav>"),
        (4, long_page),
        (4, long_page),
    ]
    pages_df = table(
        spark, "page_id long, html string", rows, clashing="text n_chars page"
    )
    full_text = "\n\n".join(paragraphs)
    expected = [
        (1, "", 0, "junk"),
        (2, "", 0, "junk"),
        (None, "", 0, "junk"),
        *[(4, full_text, len(full_text), "junk")] * 2,
    ]
    assert list(map(tuple, extract_main_text(pages_df, model).collect())) == expected
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_model_without_training_data_keeps_all_blocks(spark):
    assert train_extractor(table(spark, LABELLED_SCHEMA, [])).decode(
        extract_blocks("<nav>a</nav><p>b")
    ) == [True, True]
