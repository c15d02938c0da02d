"""Tests for HTML block parsing, labeller gradients and text extraction from unseen pages. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from careops.llm.block_labeller import HIDDEN_UNITS, BlockLabeller, encode_pages
from careops.llm.extraction import (
    extract_main_text,
    load_block_labeller,
    predict_main_texts,
    save_block_labeller,
    train_block_labeller,
)
from careops.llm.html_blocks import parse_blocks
from careops.llm.page_layouts import generate_synthetic_page
from careops.llm.queries import page_texts, read_table
from tests.llm.support import random_text, table, with_conflicting_columns, write_table
from tests.llm.unseen_sites import generate_unseen_pages
from tests.support import rows

FIRST = (
    "The harbour reopened on Monday after three weeks of repairs, and the first ferry left at dawn. "
    * 3
)
SECOND = (
    "Engineers said that the new wall should stand for fifty years, even if the storms keep growing. "
    * 2
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST}</p><h2>What comes next</h2><p>{SECOND}</p><p>Yes.</p>"
READER_COMMENT = "I have lived here all my life and I cannot believe that it took them so long to mend it."
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
LAYOUTS = [
    f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
    <section id=comments><h3>2 comments</h3><article><p>{READER_COMMENT}</p></article></section></main>
    <aside><h2>More</h2><p>{READER_COMMENT}</p></aside><form><p>Get our letter</p></form><footer>&copy; Gazette</footer>""",
    f"""<div id=cookieNotice><p>{READER_COMMENT}</p></div><div class=top-menu>{NAV_LINKS_HTML}</div><div class="wrap zq1">
    <div class=post-body>{ARTICLE_HTML}<div class=ad-slot>{READER_COMMENT}</div></div><div class=comment-list><div class=comment>
    <p>{READER_COMMENT}</p></div></div><div id=sidebar><p>{READER_COMMENT}</p>{NAV_LINKS_HTML}</div></div><div id=footer>Imprint</div>""",
    f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>{NAV_LINKS_HTML}</div><div>All rights reserved.</div>",
    f"""<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr>
    <tr><td colspan=2><a>Contact</a> | <a>Terms</a></td></tr></table>""",
    f'<body class="has-sidebar"><nav>{NAV_LINKS_HTML}</nav><div class="content with-comments"><article>{ARTICLE_HTML}</article></div>',
    f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}<section id=comments><p>{READER_COMMENT * 3}<p>{READER_COMMENT * 2}</section></article>",
    f"<form><div role=navigation>{NAV_LINKS_HTML}</div><div role=main>{ARTICLE_HTML}</div><p role=complementary>{READER_COMMENT}</form>",
    f"<html><body>{ARTICLE_HTML}</body></html>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.1"), "pages")


@pytest.fixture(scope="module")
def labeller(pages):
    return train_block_labeller(pages.filter("page_id % 2 = 0"))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a &amp;\n <b>b</b>c",
            ["a & bc"],
        ),
        (
            "<p><b>one<br>line<p>two</b></p>three<hr>four",
            ["one line", "two", "three", "four"],
        ),
        (
            "<p>a<span hidden>b</span><button>c</button>d</p><div style='display: none'><p>e</div>",
            ["ad"],
        ),
        (
            "</div></p>1 < 2 &#x1F600; &bogus;<![odd]><h1>x</h2>y",
            ["1 < 2 😀 &bogus;", "x", "y"],
        ),
        pytest.param("<div class=a>" * 20_000 + "deep", ["deep"], id="deep"),
        ("<p>a<button>Share<p>b</p><select><option>c<h2>d</h2>", ["a", "b", "d"]),
        (
            "<p>a<button><p>b</p></button>c<p style='DISPLAY : NONE'>d<p>e <ins class=advert>f</ins>",
            ["ac", "e"],
        ),
        ("<p>a<script>never closed<p>b", ["a"]),
        (None, []),
    ],
)
def test_parse_blocks_extracts_text(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller(rng)
    encoded = encode_pages(
        [parse_blocks(page) for page in (LAYOUTS[0], "", ARTICLE_HTML)]
    )
    model.weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }
    labels = rng.random(encoded.lengths.sum()) < 0.5

    def compute_loss():
        scores = model.scores(encoded)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in model.gradients(encoded, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        baseline_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        ), name


def article(page: str) -> str:
    blocks = re.split(
        "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def held_out(pages) -> list[str]:
    return [row.html for row in pages.filter("page_id % 10 = 1").collect()]


def test_extracts_exact_article_text_from_held_out_pages(pages, labeller):
    extracted_rows = extract_main_text(
        pages.filter("page_id % 2 = 1"), labeller
    ).collect()
    assert np.mean([row.text == article(row.html) for row in extracted_rows]) >= 0.995


NESTED_DIVS_HTML = '<div class="row col-md-8 grid-item inner clearfix wrap">' * 5


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("<article>", '<article class="post tag-legal">'),
        ("<article>", '<article class="article long-form">'),
        ("<article>", '<article class="post category-social-media">'),
        ("</h1>", "</h1><button>Share"),
        pytest.param(
            "</article>",
            f"</article><section id=comments>{NESTED_DIVS_HTML}<p>{READER_COMMENT * 3}</section>",
            id="comments",
        ),
    ],
)
def test_extraction_is_robust_to_common_markup_changes(held_out, labeller, old, new):
    texts = predict_main_texts(labeller, [page.replace(old, new) for page in held_out])
    assert (
        np.mean(
            [text == article(page) for text, page in zip(texts, held_out, strict=True)]
        )
        >= 0.99
    )


def test_extracts_exact_article_text_from_unseen_sites(held_out, labeller):
    blocks = (block for page in held_out for block in article(page).split("\n\n"))
    markup, expected_texts = zip(
        *generate_unseen_pages(
            [b for b in blocks if len(b) > 80 and not re.search("[<&]", b)]
        ),
        strict=True,
    )
    assert (
        np.mean(
            [
                text == expected
                for text, expected in zip(
                    predict_main_texts(labeller, markup), expected_texts, strict=True
                )
            ]
        )
        >= 0.95
    )


def test_scores_match_unbatched_bilstm_reference():
    rng = np.random.default_rng(1)
    model = BlockLabeller(rng)
    parsed_pages = [
        parse_blocks(page) for page in (LAYOUTS[1], "", ARTICLE_HTML, LAYOUTS[0])
    ]
    weights = model.weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }

    def embed_block(page, block_index: int) -> np.ndarray:
        embeddings = [
            sum(
                weights[name][row] * feature_weight
                for start, end, row, feature_weight in zip(*bag, strict=True)
                if start <= block_index < end
            )
            for name, bag in page.bags.items()
        ]
        return np.concatenate(
            [*map(np.tanh, embeddings), page.measures[block_index], [1]]
        )

    expected = []
    for blocks in parsed_pages:
        page, logits = encode_pages([blocks]), np.zeros(len(blocks))
        for direction, order in (
            ("forward", range(len(blocks))),
            ("backward", reversed(range(len(blocks)))),
        ):
            hidden = cell = np.zeros(HIDDEN_UNITS)
            for block_index in order:
                gates = (
                    embed_block(page, block_index) @ weights[f"{direction} input"]
                    + hidden @ weights[f"{direction} recurrent"]
                )
                input_gate, forget_gate, output_gate, _ = np.split(
                    1 / (1 + np.exp(-gates)), 4
                )
                cell = forget_gate * cell + input_gate * np.tanh(gates[-HIDDEN_UNITS:])
                hidden = output_gate * np.tanh(cell)
                logits[block_index] += hidden @ weights[f"{direction} output"]
        expected += list(1 / (1 + np.exp(-logits)))
    assert model.scores(encode_pages(parsed_pages)) == pytest.approx(expected)


def test_labeller_generalises_to_unseen_layouts(labeller):
    rng = Random(99)
    blocks, labels = zip(
        *(
            generate_synthetic_page(rng, [FIRST, SECOND, READER_COMMENT])
            for _ in range(150)
        ),
        strict=True,
    )
    assert (
        np.mean(
            (labeller.scores(encode_pages(blocks)) >= 0.5) == np.concatenate(labels)
        )
        > 0.96
    )


def test_extracts_text_from_handwritten_and_edge_case_pages(spark, tmp_path, labeller):
    paragraphs = [f"{random_text(Random(n), 40)}." for n in range(3000)]
    edge_cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        f"<article><p>{'<p>'.join(paragraphs)}": "\n\n".join(paragraphs),
    }
    article_text = "\n\n".join(
        ["Harbour reopens", FIRST.strip(), "What comes next", SECOND.strip(), "Yes."]
    )
    expected = [
        *enumerate((dict.fromkeys(LAYOUTS, article_text) | edge_cases).items()),
        *[(None, (ARTICLE_HTML, article_text))] * 2,
    ]
    input_df = table(
        spark,
        tmp_path,
        "pages",
        [(page_id, None, markup) for page_id, (markup, _) in expected],
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(input_df, "text"), labeller
    )
    assert rows(extracted_df, "page_id text") == [
        (page_id, text) for page_id, (_, text) in expected
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert page_texts(spark, write_table(tmp_path, "pages", [])).isEmpty()


def test_labeller_save_and_load_preserves_scores(spark, tmp_path, labeller):
    save_block_labeller(spark, labeller, str(tmp_path / "model"))
    encoded = encode_pages([parse_blocks(page) for page in LAYOUTS])
    assert (
        load_block_labeller(spark, str(tmp_path / "model")).scores(encoded)
        == labeller.scores(encoded)
    ).all()
