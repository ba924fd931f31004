"""BPE encoding and decoding, accelerated by a lexicon of the corpus's frequent words.

Frequent words are pre-encoded and compiled into a transducer that every executor memory-maps.
All other words fall back to exact BPE merges, so the lexicon affects speed but never the token ids.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    length,
    lit,
    log2,
)

from ebbline.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    struct_array,
)
from ebbline.llm.tasks import (
    map_batches,
    sanitise_text,
    distribute_file,
    distribute_package,
    make_text_udf,
    text_slices,
    expand_struct,
)
from ebbline.llm.token_ids import load_vocabulary, distribute_vocabulary
from ebbline.llm.transducer import Transducer, compile_transducer
from ebbline.sources.workspace import checkpoint


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec that references its vocabulary and lexicon by their distributed file names."""

    vocabulary: str
    lexicon: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        max_words: int = 1 << 16,
        max_word_bytes: int = 48,
        text_col: str = "text",
    ) -> "BpeCodec":
        """Build a codec from the most frequent words that occur more than once in ``docs``."""
        spark = docs.sparkSession
        vocabulary = distribute_vocabulary(spark, tokenizer_path)

        def count_words(batches):
            split = load_vocabulary(vocabulary).splitter.split
            for batch in batches:
                for words in map(split, text_slices(batch["text"])):
                    counts = np.bincount(words.codes, minlength=len(words.distinct))
                    yield pa.record_batch(
                        {"word": words.distinct.cast(pa.binary()), "n": counts}
                    )

        word_counts = checkpoint(
            map_batches(
                docs.select(sanitise_text(text_col).alias("text")),
                count_words,
                "word binary, n long",
            )
            .filter(length("word") <= max_word_bytes)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > 1)
        )
        words = _most_frequent_words(word_counts, max_words)
        token_ids = load_vocabulary(vocabulary).merges.encode(words)
        compiled = compile_transducer(
            dict(zip(words.to_pylist(), token_ids.to_pylist()))
        )
        return cls(vocabulary, distribute_file(spark, compiled, ".npy"))

    def encode(
        self,
        docs: DataFrame,
        with_decoded: bool = False,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id and its token ``ids``, packed as little-endian uint32 values.

        ``with_decoded`` adds the round-tripped text as ``decoded`` in the same pass. Added tokens
        that appear literally in the text are encoded as those tokens. Null or empty text yields no
        tokens. Null and duplicate row ids pass through; other columns are ignored.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            token_ids = self._encode(texts)
            values, offsets = list_view(token_ids)
            fields = {
                "ids": binary_array(values.astype("<u4").view(np.uint8), 4 * offsets)
            }
            if with_decoded:
                fields["decoded"] = load_vocabulary(self.vocabulary).decode(token_ids)
            return struct_array(**fields)

        schema = "ids binary, decoded string" if with_decoded else "ids binary"
        return expand_struct(
            docs,
            [id_col],
            make_text_udf(docs.sparkSession, encode_batch, schema)(text_col),
        )

    def decode(
        self, encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids"
    ) -> DataFrame:
        """Decode token ids to ``text``. Null input is empty; a truncated final id is ignored."""

        def decode_batch(packed: pa.Array) -> pa.Array:
            texts = []
            for data, offsets in map(byte_view, text_slices(packed)):
                token_ids = list_array(data.view("<u4").astype(np.int64), offsets // 4)
                texts += load_vocabulary(self.vocabulary).decode(token_ids)
            return pa.array(texts, pa.string())

        distribute_package(encoded.sparkSession)
        packed = coalesce(ids_col, lit(b""))
        aligned = packed.substr(lit(1), length(packed) - length(packed) % 4)
        return encoded.select(
            id_col, arrow_udf(decode_batch, "string")(aligned).alias("text")
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(self.vocabulary)
        words = vocabulary.splitter.split(texts)
        is_hit, cached = _load_lexicon(self.lexicon).look_up(words.distinct)
        merged = vocabulary.merges.encode(words.distinct.filter(~is_hit))
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return words.expand(
            pa.concat_arrays([cached.cast(merged.type), merged]).take(indices)
        )


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Return the top words, prefiltered by a count histogram so that tasks send fewer rows."""
    bucket = floor(16 * log2("n"))
    min_bucket = 0
    running_total = 0
    for min_bucket, n_words in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) >= max_words:
            break
    top_words = (
        counts.filter(bucket >= min_bucket).orderBy(desc("n"), "word").limit(max_words)
    )
    return top_words.toArrow()["word"].combine_chunks()


@lru_cache(maxsize=2)
def _load_lexicon(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
