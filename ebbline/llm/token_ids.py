"""Batched byte-level BPE tokenization using the ``tokenizers`` library's JSON format.

Token ids match the library's ``encode(text, add_special_tokens=False)`` without truncation or
padding, but BPE merges run only once per distinct word in a batch.
"""

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ebbline.llm.arrays import binary_array, byte_view, list_view
from ebbline.llm.merges import MergeTable, token_bytes
from ebbline.llm.pretokens import WordSplitter
from ebbline.llm.tasks import distribute_file


class Vocabulary:
    """Pre-tokenization rules, BPE merges and decoding table parsed from a tokenizer's JSON."""

    def __init__(self, description: str):
        config = json.loads(description)
        self.splitter = WordSplitter(config)
        self.merges = MergeTable(config)
        id_to_token = {id_: token for token, id_ in config["model"]["vocab"].items()}
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # All unknown ids map to the last entry, which is empty.
        self._bytes = pa.array(
            [
                token_bytes(id_to_token.get(id_, ""))
                for id_ in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = self.splitter.split(texts)
        return words.expand(self.merges.encode(words.distinct))

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids, offsets = list_view(ids)
        unk_id = len(self._bytes) - 1
        data, starts = byte_view(
            self._bytes.take(flat_ids.clip(-1, unk_id) % (unk_id + 1))
        )
        text_bytes = binary_array(data, starts[offsets])
        return [text.decode(errors="replace") for text in text_bytes.to_pylist()]


def distribute_vocabulary(spark: SparkSession, tokenizer_path: str) -> str:
    """Send a tokenizer file to the executors and return its name for :func:`load_vocabulary`."""
    return distribute_file(spark, Path(tokenizer_path).read_bytes(), ".json")


@lru_cache(maxsize=2)
def load_vocabulary(name: str) -> Vocabulary:
    """Load a vocabulary from ``SparkFiles``, cached per process."""
    return Vocabulary(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))
