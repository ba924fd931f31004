"""Pack documents into fixed-length training sequences, splitting only those that are too long.

A single bin-packing plan is built from the corpus-wide histogram of chunk lengths, and each chunk
is mapped to a slot by its rank. The result matches single-node packing regardless of partitioning,
but only the histogram is collected to the driver.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from ebbline.llm.arrays import (
    binary_array,
    list_view,
    lengths_to_offsets,
    row_numbers,
    struct_array,
)
from ebbline.llm.bin_plans import Pattern, plan_bins
from ebbline.llm.tasks import (
    map_batches,
    sanitise_text,
    distribute_package,
    text_slices,
    expand_struct,
)
from ebbline.llm.token_ids import load_vocabulary, distribute_vocabulary
from ebbline.operators.ordering import with_rank
from ebbline.sources.workspace import checkpoint

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based chunk index), ``start`` (token offset within the
    document), ``length`` and ``ids`` (little-endian uint32 token ids). Null or empty text produces
    only the EOS token. Rows with null or duplicate ids are also chunked; other columns are ignored.
    """
    vocabulary = distribute_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches):
        encode = load_vocabulary(vocabulary).encode
        for batch in batches:
            row_offset = 0
            for texts in text_slices(batch["text"]):
                values, offsets = list_view(encode(texts))
                values = np.insert(values, offsets[1:], eos_id).astype("<u4")
                token_counts = np.diff(offsets) + 1
                chunk_offsets = lengths_to_offsets(-(-token_counts // capacity))
                rows = row_numbers(chunk_offsets)
                chunk_index = np.arange(len(rows)) - chunk_offsets[rows]
                length = np.minimum(
                    token_counts[rows] - chunk_index * capacity, capacity
                )
                ids = binary_array(
                    values.view(np.uint8), 4 * lengths_to_offsets(length)
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(rows + row_offset),
                        "piece": chunk_index.astype(np.int32),
                        "start": chunk_index * capacity,
                        "length": length,
                        "ids": ids.cast(pa.binary()),
                    }
                )
                row_offset += len(texts)

    input_df = docs.select(
        col(id_col).alias("id"), sanitise_text(col(text_col)).alias("text")
    )
    schema = (
        f"id {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_batches(input_df, chunk_batches, schema).withColumnRenamed("id", id_col)


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are numbered from 0 and have no gaps. Chunks of equal ``length`` are assigned slots in
    order of id and ``piece``, nulls first; duplicate rows each get their own slot. Other columns
    pass through, so omit ``ids`` if only the layout is needed. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    checkpointed = checkpoint(chunks.select(struct(*chunks.columns).alias("row")))
    length_counts = dict(checkpointed.groupBy("row.length").count().collect())
    slots = _Slots.of(plan_bins(length_counts, capacity))

    def locate_slots(ranks: pa.Array) -> pa.Array:
        return slots.locate(ranks.to_numpy() - 1)

    distribute_package(chunks.sparkSession)
    ranked = with_rank(
        checkpointed, ["row.length", f"row.{id_col}", "row.piece"], "rank"
    )
    assignment = arrow_udf(locate_slots, "sequence_id long, offset long")("rank")
    return expand_struct(ranked, ["row.*"], assignment)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk start ``offsets``.

    ``assigned_chunks`` must include the ``ids`` column. Each group holds at most one sequence.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            packed_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class _Slots(NamedTuple):
    """A run-length encoded packing plan, shortest slots first. Runs have ``times`` slots per bin."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, patterns: list[Pattern]) -> "_Slots":
        runs, sequence_id = [], 0
        for items, n_bins in patterns:
            offset = 0
            for length, slots_per_bin in items:
                runs.append(
                    (length, sequence_id, offset, slots_per_bin, slots_per_bin * n_bins)
                )
                offset += length * slots_per_bin
            sequence_id += n_bins
        *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(run_sizes), *columns)

    def locate(self, ranks: np.ndarray) -> pa.Array:
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        bin_index, slot = np.divmod(ranks - self.first_rank[run], self.times[run])
        return struct_array(
            sequence_id=self.first_sequence[run] + bin_index,
            offset=self.first_offset[run] + slot * self.length[run],
        )
