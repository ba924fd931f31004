"""Extract a page's main text using a conditional random field (CRF) over its DOM blocks.

A node is labelled as content if any of its text is content. Upward message passing propagates
evidence from paragraphs to their container. The downward pass keeps short lines inside content
containers and drops long ones inside comment threads. A text block is kept if its marginal
probability of being content exceeds a threshold.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, octet_length, pmod, xxhash64

from ebbline.llm.dom import Forest, parse_pages
from ebbline.llm.dom_features import N_EDGE_KINDS, PageFeatures
from ebbline.llm.page_layouts import generate_synthetic_pages
from ebbline.llm.tasks import sanitise_text, make_text_udf
from ebbline.llm.tree_crf import TreeCrf

LabelledPage = tuple[str, Sequence[str]]

_OVERSAMPLING_FACTOR = 10


def fit_content_model(labelled_pages: Iterable[LabelledPage]) -> TreeCrf:
    """Train the content model on one or more (HTML, main content blocks) pairs."""
    pages, main_blocks = zip(*((html, set(blocks)) for html, blocks in labelled_pages))
    forest = parse_pages(pages)
    features = PageFeatures(forest)
    is_main = [
        text in main_blocks[page] for text, page in zip(forest.texts, features.pages)
    ]
    trees, n_features = features.trees()
    labels = features.below(np.array(is_main) & features.is_text) > 0
    return TreeCrf.fit(trees, labels, n_features, N_EDGE_KINDS)


def fit_weakly_supervised(
    pages: DataFrame,
    max_pages: int = 100,
    max_page_bytes: int = 200_000,
    html_col: str = "html",
) -> TreeCrf:
    """Train on synthetic pages and a weakly labelled sample of ``pages``, without manual labels.

    Samples up to ``max_pages`` distinct pages that contain an ``<article>`` and are no larger than
    ``max_page_bytes``. Sampling is hash-based, so the model does not depend on partitioning.
    """
    html = col("html")
    # Downsample first so the total task output does not grow with the number of tasks.
    sample_modulus = 1 + pages.count() // (_OVERSAMPLING_FACTOR * max_pages + 1)
    sample = (
        pages.select(col(html_col).alias("html"))
        .filter(pmod(xxhash64(html), sample_modulus) == 0)
        .filter((octet_length(html) <= max_page_bytes) & html.contains("<article"))
        .distinct()
        .orderBy(xxhash64(html))
        .limit(max_pages)
        .select(sanitise_text(html))
        .toArrow()
    )
    return fit_content_model(
        [*generate_synthetic_pages(), *_weakly_label_pages(sample[0].to_pylist())]
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeCrf,
    keep_cols: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Return ``keep_cols``, the main content ``blocks`` and their ``text`` for each input row.

    Blocks are in document order and joined with a single space. Pages that are null, empty or have
    no content produce no blocks and empty text. Malformed markup and pages of any size or depth are
    parsed in full. Null and duplicate ids are kept; other columns are ignored.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return extract_main_blocks(batch.to_pylist(), model, threshold)

    blocks = make_text_udf(pages.sparkSession, extract_batch, "array<string>")(html_col)
    return pages.select(*keep_cols, blocks.alias("blocks")).withColumn(
        "text", array_join("blocks", " ")
    )


def extract_main_blocks(
    pages: Sequence[str], model: TreeCrf, threshold: float = 0.5
) -> list[list[str]]:
    """Return the main content blocks of each page. ``pages`` must not be empty."""
    forest = parse_pages(pages)
    features = PageFeatures(forest)
    marginals, _, _ = model.infer(features.trees()[0])
    return _collect_blocks(forest, features, features.is_text & (marginals > threshold))


def _weakly_label_pages(pages: list[str]) -> list[LabelledPage]:
    if not pages:
        return []
    forest = parse_pages(pages)
    features = PageFeatures(forest)
    weak_labels = _collect_blocks(forest, features, features.declared_content())
    return [(html, blocks) for html, blocks in zip(pages, weak_labels) if blocks]


def _collect_blocks(
    forest: Forest, features: PageFeatures, mask: np.ndarray
) -> list[list[str]]:
    blocks = [[] for _ in range(features.pages[-1] + 1)]
    for node, page in zip(np.flatnonzero(mask).tolist(), features.pages[mask].tolist()):
        blocks[page].append(forest.texts[node])
    return blocks
