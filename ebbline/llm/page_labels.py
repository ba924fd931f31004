"""Propagate document labels to pages with matching text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    explode,
    greatest,
    lit,
    size,
    struct,
    xxhash64,
)

from ebbline.llm.joins import broadcast_if_small, look_up
from ebbline.llm.tasks import make_text_udf
from ebbline.sources.workspace import checkpoint


def page_outcomes(articles: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for each page whose main text matches a labelled document.

    Pages and documents share no id, so the join key is a hash of the whitespace-normalised text.
    Each page is matched both with and without its first block (the headline). ``articles`` must
    have ``page_id``, ``url`` and the main content ``blocks``. A text is bad if a majority of labels
    across its duplicates mark it as low quality or toxic. Empty texts and labels with both
    ``quality`` and ``toxic`` null are excluded.
    """
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    votes = labels.select("doc_id", is_bad.cast("int").alias("vote")).dropna()
    normalised_text = make_text_udf(docs.sparkSession, _normalise_whitespace, "string")(
        "text"
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(votes.select("doc_id")), "doc_id", "left_semi"
    )
    labels_by_key = (
        labelled_docs.select("doc_id", xxhash64(normalised_text).alias("key"))
        .join(votes, "doc_id")
        .groupBy("key")
        .agg((avg("vote") > 0.5).alias("is_bad"))
        .filter(col("key") != xxhash64(lit("")))
    )
    block_variants = col("blocks"), F.slice("blocks", 2, size("blocks"))
    join_keys = array(*(xxhash64(array_join(blocks, " ")) for blocks in block_variants))
    keyed_pages = checkpoint(
        articles.select("page_id", "url", explode(join_keys).alias("key"))
    )
    return (
        look_up(keyed_pages, labels_by_key, "key", struct("page_id", "url"))
        .dropna(subset="is_bad")
        .groupBy("page_id", "url")
        .agg(F.max("is_bad").alias("is_bad"))
        .drop("page_id")
    )


def _normalise_whitespace(texts: pa.Array) -> list[str]:
    """Collapse and trim whitespace to match the output of main text extraction."""
    return [" ".join(text.split()) for text in texts.to_pylist()]
