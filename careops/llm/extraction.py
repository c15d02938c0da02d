"""Extract the main text of web pages by splitting them into blocks and removing boilerplate with a recurrent labeller."""

from collections.abc import Iterator
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm.batches import slice_by_bytes
from careops.llm.block_labeller import BlockLabeller, encode_pages
from careops.llm.fitting import Adagrad, load_arrays, save_arrays
from careops.llm.html_blocks import parse_blocks
from careops.llm.page_layouts import generate_synthetic_page, label_blocks_from_markup
from careops.operators.shaping import project

# Default size limits for the training sample.
SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 200_000

_SYNTHETIC_PAGES = 1600
_PAGES_PER_STEP = 32
_UNMARKED_PER_STEP = 4
_EPOCHS = 5

# Placeholder text for synthetic pages, in case the sample contains too little text.
_FILLER_TEXT = "This sentence stands in for the text of a page, which is long in some places and short in others. "


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on a hash-based sample of up to ``sample_pages`` pages of at most ``sample_page_bytes`` each."""
    sample_modulus = max(pages.count() // (2 * sample_pages), 1)
    hashed_pages = project(
        pages.filter(f"octet_length(html) <= {sample_page_bytes}"),
        "html",
        luck="xxhash64(html)",
    )
    sample = (
        hashed_pages.filter(f"pmod(luck, {sample_modulus}) = 0")
        .distinct()
        .orderBy("luck")
        .limit(sample_pages)
        .collect()
    )
    return fit_block_labeller([row.html for row in sample], seed)


def fit_block_labeller(sample: list[str], seed: int = 0) -> BlockLabeller:
    """Fit a labeller on sample pages with article markup and on synthetic pages generated from the sample's text."""
    parsed_pages = [parse_blocks(page) for page in sample]
    examples = [
        (blocks, labels)
        for blocks in parsed_pages
        if any(labels := label_blocks_from_markup(blocks))
    ]
    texts = sorted(
        {
            block.text
            for blocks in parsed_pages
            for block in blocks
            if not block.link_chars
        }
    )
    texts += [_FILLER_TEXT * num_sentences for num_sentences in range(1, 6)]
    rng = Random(seed)
    examples += [generate_synthetic_page(rng, texts) for _ in range(_SYNTHETIC_PAGES)]
    rng.shuffle(examples)

    batches = []
    for start in range(0, len(examples), _PAGES_PER_STEP):
        blocks, labels = zip(*examples[start : start + _PAGES_PER_STEP], strict=True)
        batches.append(
            (encode_pages(blocks, _UNMARKED_PER_STEP), np.concatenate(labels))
        )
    labeller = BlockLabeller(np.random.default_rng(seed))
    optimizer = Adagrad(labeller.weights, rate=0.1, damping=1.0)
    for encoded, labels in batches * _EPOCHS:
        optimizer.step(labeller.gradients(encoded, labels))
    return labeller


def save_block_labeller(
    spark: SparkSession, labeller: BlockLabeller, path: str
) -> None:
    """Save a labeller to a new directory so that later runs can skip training."""
    save_arrays(spark, path, **labeller.weights)


def load_block_labeller(spark: SparkSession, path: str) -> BlockLabeller:
    """Load a labeller saved by :func:`save_block_labeller`."""
    labeller = BlockLabeller(np.random.default_rng())
    labeller.weights = load_arrays(spark, path)
    return labeller


def predict_main_texts(
    labeller: BlockLabeller, documents: list[str | None]
) -> Iterator[str]:
    """Yield the predicted content blocks of each page in a small batch, joined by blank lines."""
    pages = [parse_blocks(document) for document in documents]
    encoded = encode_pages(pages)
    content_masks = np.split(
        labeller.scores(encoded) >= 0.5, np.cumsum(encoded.lengths)[:-1]
    )
    for blocks, mask in zip(pages, content_masks, strict=True):
        yield "\n\n".join(block.text for block in compress(blocks, mask))


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, in order and joined by blank lines.

    Pages are processed independently, with no shuffle. A null, empty or boilerplate-only page produces empty text.
    """

    @F.arrow_udf("string")
    def main_text(documents: pa.Array) -> pa.Array:
        batches = (
            documents[batch_slice].to_pylist()
            for batch_slice in slice_by_bytes(documents)
        )
        return pa.array(
            (text for batch in batches for text in predict_main_texts(labeller, batch)),
            pa.string(),
        )

    return pages.withColumn("text", main_text("html"))
