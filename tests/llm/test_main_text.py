"""Tests for HTML block parsing, held-out tree accuracy and main text extraction. All pages and comments are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratevault.llm.decision_tree import classify
from ratevault.llm.html_blocks import extract_block_features, text_blocks
from ratevault.llm.main_text import (
    build_block_table,
    default_tree,
    generate_example_pages,
    extract_main_text,
    extract_page_text,
    train_tree,
)
from tests.llm.support import prose
from tests.support.compare import assert_rows_equal

ARTICLE = [
    "A title",
    prose(1, 90),
    "Short one.",
    "A heading",
    prose(2, 40),
    prose(3, 120),
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p><b>{}<br>".format(*ARTICLE)
LINKS = "<ul>" + "<li><a href=/x>Some link</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"<header>{prose(4, 9)}</header><nav>{LINKS}</nav><div class=x>{prose(5, 30)}</div><article>{BODY}"
    f"<aside>{prose(6)}</aside><form><p>{prose(7, 12)}<button>Send</button></form></article><footer>{prose(8)}",
    "named": f"<div id=cookie-banner>{prose(4, 45)}</div><div class='post has-sidebar'>{BODY}</div>"
    f"<div class='comment-list'><p>{prose(5, 400)}</p></div><div class=sidebar>{prose(6)}</div>",
    "anonymous": f"<div>{LINKS}</div><div>{prose(4, 9)}</div><div>{BODY}</div>"
    f"<div>{LINKS}</div><div>{prose(5, 14)}</div>",
    "inside a form": f"<body class=sidebar><form><div class=menu>{LINKS}</div><main>{BODY}</main></form>",
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;\n\t c&nbsp;d <B>bo</B>ld<br>next</p>",
            ["a &lt; b! c d bold next"],
        ),
        (
            "one<br><BR/>two<hr>3 < 4 <p title='a>b'>five",
            ["one", "two", "3 < 4", "five"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style>a<!-- <p>no --></span>b',
            ["ab"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes<select><option>no</select>",
            ["yes"],
        ),
        ("kept<!-- never closed <p>no", ["kept"]),
        ("&#" + "9" * 5000 + "; &#0000000065;", ["� A"]),
    ],
    ids=range(6),
)
def test_blocks_contain_visible_text(html, blocks):
    assert [block.text for block in text_blocks(html)] == blocks


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &x",
                "<a href",
                "<p",
                "</p>",
                "</div>",
                "<div",
                "<script",
                "<!--",
                "<br",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert isinstance(extract_page_text("".join(parts), default_tree()), str)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert extract_page_text(LAYOUTS[layout], default_tree()) == "\n\n".join(ARTICLE)


def test_default_tree_is_accurate_on_held_out_pages():
    is_correct = [
        classify(default_tree(), features) == block.text.startswith("main")
        for blocks in map(text_blocks, generate_example_pages(seed=1))
        for block, features in zip(blocks, extract_block_features(blocks))
    ]
    assert np.mean(is_correct) > 0.98


def test_extraction_returns_text_for_every_page(spark):
    paragraphs = [prose(seed, 20) for seed in range(5000)]
    large_nested_case = "<div>" * 5000 + "<p>".join(paragraphs), "\n\n".join(paragraphs)
    cases = [(None, ""), ("", ""), (LINKS, ""), (LINKS, ""), large_nested_case]
    pages_df = spark.createDataFrame(
        [(html, "old") for html, _ in cases], "html string, text string"
    )
    assert_rows_equal(extract_main_text(pages_df), cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_tree_fits_custom_labels(spark):
    pages_df = spark.createDataFrame(
        list(enumerate([*LAYOUTS.values()] * 5)), "page_id long, html string"
    )
    labelled_df = build_block_table(pages_df).selectExpr(
        "*", "text LIKE 'A %' AS is_main"
    )
    assert {
        row.text
        for row in extract_main_text(pages_df, train_tree(labelled_df)).collect()
    } == {"A title\n\nA heading"}
    assert train_tree(labelled_df.limit(0)) is False
