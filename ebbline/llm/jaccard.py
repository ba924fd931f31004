"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with equal n-gram sets are *exact duplicates*. Only the *canonical* document, the one
   with the minimum id, moves to the next step.
2. Canonical documents are shuffled on their band hashes. Those with no collision are pruned, as are
   those that collide only on a common passage and have too many unique n-grams to reach the
   threshold.
3. The rest are *candidates*. Pairs that share a band are verified on their full n-gram sets, in the
   bounded tiles of :mod:`ebbline.llm.tiles`. Texts are therefore read twice: for bands and sets.

Words are compared exactly, and n-grams by 64-bit hashes. Null text is treated as empty, and all
texts without words are exact duplicates. Rows with a null id are excluded. Rows with the same id
count as one document; if their texts differ, the minimum fingerprint is used. Other columns are
ignored.
"""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from ebbline.llm.arrays import struct_array
from ebbline.llm.components import connected_components
from ebbline.llm.joins import broadcast_if_small, look_up
from ebbline.llm.minhash import Banding, fingerprints, ngram_sets
from ebbline.llm.tasks import make_text_udf, expand_struct
from ebbline.llm.tiles import (
    assign_blocks,
    find_cliques,
    group_into_tiles,
    find_similar_pairs,
    aggregate_similar_pairs,
)
from ebbline.operators.latest import latest_per_key
from ebbline.sources.workspace import checkpoint

_SKETCH_SCHEMA = "fingerprint binary, size long, bands array<long>"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and block size settings for the join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for more
    similar pairs. A block holds at most about ``block_rows`` sets and ``block_ngrams`` n-grams.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    block_rows: int = 1 << 10
    block_ngrams: int = 1 << 20

    @cached_property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class JaccardJoin:
    """A similarity self-join. Each step runs once and is checkpointed for reuse by all outputs."""

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings = JoinSettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._docs = docs
        self._settings = settings
        self._id_col = id_col
        self._text_col = text_col
        self._texts = docs.select(
            col(id_col).alias("id"), col(text_col).alias("text")
        ).filter(col("id").isNotNull())
        self._id_type = self._texts.dtypes[0][1]

    def classes(self) -> DataFrame:
        """Return one row per document with its id, ``class_id``, ``n_links`` and ``original_id``.

        ``n_links`` counts the other documents that reach the threshold, including exact duplicates.
        A class is a connected component of these links, identified by its minimum id.
        """
        threshold = self._settings.threshold
        schema = f"id {self._id_type}, root {self._id_type}, n_links long"
        candidates = self._with_cliques()
        clique_counts = candidates.filter(isnotnull("clique")).select(
            "id", "first_id", col("all_copies") - col("copies")
        )
        tile_counts = self._tiles(candidates).applyInArrow(
            lambda t: aggregate_similar_pairs(t, threshold), schema
        )
        counts = checkpoint(tile_counts.union(clique_counts))
        linked = checkpoint(
            counts.groupBy("id").agg(
                F.min("root").alias("node"), F.sum("n_links").alias("links")
            )
        )
        # Each tile has already found its local components, so only their roots need merging.
        roots = connected_components(counts.join(linked, "id").select("root", "node"))
        linked = look_up(linked, roots, "node", "id")
        classes = self._originals.join(linked, "id", "left").select(
            "fingerprint",
            coalesce("root", "node", "id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            col("id").alias("original_id"),
        )
        members = self._documents.select("id", "fingerprint")
        return look_up(
            members, classes.filter(col("n_links") > 0), "fingerprint", "id"
        ).select(
            col("id").alias(self._id_col),
            coalesce("class_id", "id").alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
            coalesce("original_id", "id").alias("original_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each similar canonical pair once: ``left_id`` < ``right_id``, and ``similarity``.

        The pair count is quadratic in near-duplicate group size; :meth:`classes` only counts them.
        """
        threshold = self._settings.threshold
        tiles = self._tiles(self._candidates)
        schema = f"left_id {self._id_type}, right_id {self._id_type}, similarity double"
        return tiles.applyInArrow(
            lambda tile: find_similar_pairs(tile, threshold), schema
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per class, the one with the minimum id. Rows with a null id are kept."""
        docs = self._docs
        join_key = self._docs[self._id_col]

        def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
            ids = ids.select(col("id").alias("other"))
            return docs.join(broadcast_if_small(ids), join_key == ids["other"], how)

        classes = self.classes().withColumnRenamed(self._id_col, "id")
        dropped_ids = checkpoint(
            classes.filter(col("id") != col("class_id")).select("id")
        )
        duplicate_ids = self._documents.filter(col("n_rows") > 1).select("id")
        if not duplicate_ids.count():
            return filter_by_ids(dropped_ids, "left_anti")
        duplicate_rows = filter_by_ids(
            duplicate_ids.subtract(dropped_ids), "left_semi"
        ).select(
            join_key.alias("id"),
            col(self._text_col).alias("text"),
            struct("*").alias("row"),
        )
        unique_rows = latest_per_key(duplicate_rows, ["id"], ["text"]).select("row.*")
        return filter_by_ids(dropped_ids.union(duplicate_ids), "left_anti").union(
            unique_rows
        )

    @cached_property
    def _documents(self) -> DataFrame:
        sketches = self._sketches(self._texts, with_ngrams=False)
        sketch = F.min(struct("fingerprint", "size", "bands"))
        per_id = sketches.groupBy("id").agg(
            sketch.alias("sketch"), count("*").alias("n_rows")
        )
        return checkpoint(per_id.select("id", "n_rows", "sketch.*"))

    @cached_property
    def _originals(self) -> DataFrame:
        return checkpoint(
            self._documents.groupBy("fingerprint").agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("size").alias("size"),
                first("bands").alias("bands"),
            )
        )

    @cached_property
    def _colliding(self) -> DataFrame:
        """Canonical documents that share a band hash. ``home`` is their buckets' minimum id."""
        entries = self._originals.select("id", explode("bands").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.min("id").alias("home"), count("*").alias("n")
        )
        # Checkpoint so that adaptive execution can split skewed buckets in the join.
        collisions = checkpoint(buckets.filter(col("n") > 1))
        min_ids = (
            entries.join(collisions, "bucket")
            .groupBy("id")
            .agg(F.min("home").alias("home"))
        )
        return checkpoint(self._originals.join(min_ids, "id"))

    @cached_property
    def _colliding_sets(self) -> DataFrame:
        texts = self._texts.join(
            broadcast_if_small(self._colliding.select("id")), "id", "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy("id").orderBy("fingerprint")
        )
        sets = self._sketches(texts, with_ngrams=True).withColumn("repeat", row_number)
        return checkpoint(sets.filter(col("repeat") == 1).select("id", "ngrams"))

    @cached_property
    def _candidates(self) -> DataFrame:
        """Colliding documents, pruned by shared n-gram fraction (an upper bound on similarity)."""
        unique_ngram_counts = (
            self._colliding_sets.select("id", explode("ngrams").alias("ngram"))
            .groupBy("ngram")
            .agg(F.min("id").alias("id"), count("*").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("id")
            .agg(count("*").alias("own"))
        )
        max_similarity = (col("size") - zeroifnull("own")) / col("size")
        return self._dealt(
            self._colliding.join(unique_ngram_counts, "id", "left")
            .filter(max_similarity >= self._settings.threshold)
            .withColumn("clique", lit(None).cast("binary"))
        )

    def _sets_of(self, candidates: DataFrame) -> DataFrame:
        ids = broadcast_if_small(candidates.select("id"))
        return self._colliding_sets.join(ids, "id", "left_semi")

    def _with_cliques(self) -> DataFrame:
        """Return the candidates, with cliques and new blocks if any group exceeds one block."""
        oversized = self._candidates.filter(col("blocks") > 1).select(
            "id", "home", "slot"
        )
        if not oversized.count():
            return self._candidates
        sets = checkpoint(self._sets_of(oversized).join(oversized, "id"))
        cliques = find_cliques(sets, self._settings.threshold)
        return self._dealt(self._candidates.drop("clique").join(cliques, "id", "left"))

    def _dealt(self, candidates: DataFrame) -> DataFrame:
        return assign_blocks(
            candidates, self._settings.block_rows, self._settings.block_ngrams
        )

    def _tiles(self, block_assignments: DataFrame) -> GroupedData:
        return group_into_tiles(block_assignments, self._sets_of(block_assignments))

    def _sketches(self, texts: DataFrame, with_ngrams: bool) -> DataFrame:
        n = self._settings.ngram
        banding = self._settings.banding

        def sketch_batch(batch: pa.Array) -> pa.Array:
            sets = ngram_sets(batch, n)
            return struct_array(
                fingerprint=fingerprints(sets),
                size=sets.value_lengths(),
                bands=banding.band_hashes(sets),
                **({"ngrams": sets} if with_ngrams else {}),
            )

        schema = (
            f"{_SKETCH_SCHEMA}, ngrams array<long>" if with_ngrams else _SKETCH_SCHEMA
        )
        return expand_struct(
            texts,
            ["id"],
            make_text_udf(texts.sparkSession, sketch_batch, schema)("text"),
        )
