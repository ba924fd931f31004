"""Tests that compare the BPE codec with the tokenizers library, and the transducer with a dict."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from ebbline.llm.bpe import BpeCodec
from ebbline.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER, token_round_trips
from ebbline.llm.tables import tokenizer_file
from ebbline.llm.token_ids import Vocabulary
from ebbline.llm.transducer import Transducer, compile_transducer
from ebbline.sources.literals import literal_table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\n\t\r\xa0\x85\x1c\u2028\u3000.,!?'-<|=aAsÉßÿЁя×1²\u0301\u0338İΣ漢\U0001f600",
    *("the", " The", "'ll", "'s", "aaa", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(
    max_size=20
)


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_encoding(
    vocabulary: Vocabulary, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == expected


def build_transducer(lexicon: dict, folder: Path) -> Transducer:
    (folder / "lexicon.npy").write_bytes(compile_transducer(lexicon))
    return Transducer(str(folder / "lexicon.npy"))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=200)
@given(st.lists(TEXTS, max_size=8))
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    assert_same_encoding(*both(name), texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_encode_matches_reference_for_long_words_and_low_code_points(name):
    rng = random.Random(1)
    words = ["".join(rng.choices("aabnst", k=size)) for size in (47, 48, 49, 50_000)]
    mixed_texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(5_000)]
    char_texts = [f"a{chr(code)} {chr(code)}. {chr(code)}" for code in range(0x500)]
    assert_same_encoding(
        *both(name), [*words, "=" * 9_999, " " * 999, *mixed_texts, *char_texts]
    )


def test_vocabulary_respects_pre_tokenizer_config_and_rejects_dropout():
    config = json.loads(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = ["A", "b.\nc", ""]
    assert_same_encoding(
        Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json), texts
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(json.dumps(config))


@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)), max_size=5)
)
def test_decode_matches_reference_for_arbitrary_ids(id_sequences):
    vocabulary, reference = both(BYTE_TOKENIZER)
    expected = [
        reference.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert vocabulary.decode(pa.array(id_sequences, pa.list_(pa.int64()))) == expected


@given(
    st.dictionaries(
        st.text("ab\0", max_size=5), st.lists(st.integers(0, 2), max_size=3)
    ),
    st.lists(st.text("abc\0", max_size=6)),
)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, extra_words):
    encoded_lexicon = {word.encode(): ids for word, ids in lexicon.items()}
    query_words = [*extra_words, *lexicon]
    transducer = build_transducer(encoded_lexicon, tmp_path_factory.mktemp("lexicon"))
    found_mask, ids = transducer.look_up(pa.array(query_words, pa.string()))
    assert found_mask.tolist() == [word in lexicon for word in query_words]
    assert ids.to_pylist() == [lexicon[word] for word in query_words if word in lexicon]


def test_transducer_shares_common_suffixes(tmp_path):
    stems = [b"talk", b"walk", b"jump"]
    suffixes = [b"ing", b"ed"]
    lexicon = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    assert build_transducer(lexicon, tmp_path).n_arcs == len(
        "t" "w" "alk" "jump" "ing" "ed" "$"
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_round_trip_digests_match_reference(spark, small_dir, make_corpus, tables):
    rows = {"odd": make_edge_case_rows(generate_text(1, 50)), "empty": []}.get(tables)
    data_dir = small_dir if rows is None else make_corpus(documents=rows)
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        ids = both(BYTE_TOKENIZER)[1].encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(token_round_trips(spark, data_dir), expected)


def test_codec_keeps_most_frequent_words_and_decodes_serialized_ids(spark):
    docs_df = documents(
        spark, [(1, "x often often often twice twice once"), (2, "ünseen")]
    )
    codec = BpeCodec.compile(docs_df, tokenizer_file(BYTE_TOKENIZER), max_words=1)
    lexicon = Transducer(SparkFiles.get(codec.lexicon))
    assert lexicon.look_up(pa.array([" often", " twice"]))[0].tolist() == [True, False]

    known_unknown_and_truncated_ids = b"\0\0\0\0\xff\xff\xff\xff\0"
    edge_case_df = literal_table(
        spark, [(3, None), (4, known_unknown_and_truncated_ids)], "a long, b binary"
    )
    decoded_df = codec.decode(codec.encode(docs_df).union(edge_case_df))
    assert_same_rows(
        decoded_df, [*docs_df.select("doc_id", "text").collect(), (3, ""), (4, "!")]
    )
