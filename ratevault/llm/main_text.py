"""Extract the main content of web pages with a decision tree over flat text blocks.

Word counts and link densities of a block and its neighbours distinguish prose from boilerplate
(Kohlschütter, Fankhauser and Nejdl, 2010). They cannot distinguish user comments from article text, so
the tree also uses structural features from the page's markup. Extraction requires no shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, rand

from ratevault.llm.decision_tree import Tree, classify, fit_tree
from ratevault.llm.html_blocks import BlockFeatures, extract_block_features, text_blocks
from ratevault.llm.tasks import make_sliced_udf

MAX_DEPTH = 8
MIN_LEAF = 8
MAX_LABELLED_BLOCKS = 100_000
_PAGES_PER_LAYOUT = 40


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main content, joined by blank lines.

    Each page is processed independently, including duplicates, with no limit on length or nesting depth.
    The text is empty if the HTML is null, empty or has no main content blocks. An existing ``text`` column
    is overwritten and other columns are preserved. Empty input returns an empty DataFrame.
    ``tree`` defaults to :func:`default_tree`.
    """
    tree = default_tree() if tree is None else tree

    def extract_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", tree) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_sliced_udf(pages.sparkSession, "string", extract_texts)("html")
    )


def extract_page_text(html: str, tree: Tree) -> str:
    blocks = text_blocks(html)
    return "\n\n".join(
        block.text
        for block, features in zip(blocks, extract_block_features(blocks))
        if classify(tree, features)
    )


def build_block_table(pages: DataFrame) -> DataFrame:
    """Return each block's ``page_id``, ``block`` index, text and features, to be labelled for :func:`train_tree`."""
    block_type = pa.struct(
        {
            "block": pa.int32(),
            "text": pa.string(),
            **dict.fromkeys(BlockFeatures._fields, pa.float64()),
        }
    )

    def build_rows(html: str) -> list[tuple]:
        blocks = text_blocks(html)
        return [
            (index, blocks[index].text, *map(float, features))
            for index, features in enumerate(extract_block_features(blocks))
        ]

    def extract_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [build_rows(html or "") for html in html_batch.to_pylist()],
            pa.list_(block_type),
        )

    fields_ddl = ",".join(
        [
            "block:int",
            "text:string",
            *(f"{name}:double" for name in BlockFeatures._fields),
        ]
    )
    blocks_udf = make_sliced_udf(
        pages.sparkSession, f"array<struct<{fields_ddl}>>", extract_blocks
    )
    return pages.select("page_id", inline(blocks_udf("html")))


def train_tree(
    labelled_blocks: DataFrame,
    max_blocks: int = MAX_LABELLED_BLOCKS,
    max_depth: int = MAX_DEPTH,
) -> Tree:
    """Fit a decision tree on a random sample of at most ``max_blocks`` labelled blocks.

    The input is the output of :func:`build_block_table` plus a boolean ``is_main`` label. Rows with a
    null feature or label are dropped. If no rows remain, the tree rejects every block.
    """
    columns = [col(name).cast("double") for name in (*BlockFeatures._fields, "is_main")]
    sample = (
        labelled_blocks.select(*columns)
        .dropna()
        .orderBy(rand(0))
        .limit(max_blocks)
        .toPandas()
        .to_numpy(float)
    )
    return fit_tree(sample[:, :-1], sample[:, -1] > 0, max_depth, MIN_LEAF)


@cache
def default_tree() -> Tree:
    """Return a tree fitted on a few thousand labelled blocks generated from common page layouts."""
    pages = [text_blocks(html) for html in generate_example_pages(seed=0)]
    features = np.array(
        [
            block_features
            for blocks in pages
            for block_features in extract_block_features(blocks)
        ],
        float,
    )
    labels = np.array(
        [block.text.startswith("main") for blocks in pages for block in blocks]
    )
    return fit_tree(features, labels, MAX_DEPTH, MIN_LEAF)


def generate_example_pages(seed: int) -> Iterator[str]:
    """Generate synthetic pages from ``labelled_layouts.html``, using class labels as the filler words."""
    rng = random.Random(seed)

    def expand_placeholder(placeholder: re.Match) -> str:
        min_words = int(placeholder[2])
        max_words = int(placeholder[3])
        return " ".join(
            [placeholder[1]]
            * round(min_words * (max_words / min_words) ** rng.random())
        )

    layouts = (
        (files(__package__) / "labelled_layouts.html")
        .read_text(encoding="utf-8")
        .split("\n\n")[1:]
    )
    for layout in layouts * _PAGES_PER_LAYOUT:
        page = re.sub(
            r"(?m)^\*(.*)$", lambda match: match[1] * rng.randint(0, 4), layout
        )
        yield re.sub(r"\{(main|other) (\d+) (\d+)\}", expand_placeholder, page)
