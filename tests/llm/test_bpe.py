"""Tests that the backtracking BPE encoder and the decoder match the tokenizers library."""

import hashlib
import json
import os
import random
import tracemalloc
from pathlib import Path

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from stopclock.llm import bpe, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    get_executed_plan,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def codec(spark, vocabulary_file):
    return bpe.BytePairCodec(spark, str(vocabulary_file))


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(str(vocabulary_file))


def assert_same_encoding(spark, codec, reference_tokenizer, texts):
    actual = collect_by_id(
        bpe.encode_documents(documents(spark, texts), codec, decode_again=True)
    )
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id].token_ids
            == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)[:200]
        assert actual[doc_id].decoded == (text or "")
        assert actual[doc_id].n_tokens == len(actual[doc_id].token_ids)


def test_encodes_edge_case_long_and_random_texts(spark, codec, library):
    rng = random.Random(1)
    alphabet = [
        *"abeinst'  \n\t.,!1é日😀\u00a0\u0085\x1f\u0301²",
        "'ll",
        "<|endoftext|>",
        "<|endof",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    long_texts = [
        prose(1, 50_000),
        "a" * 100_001,
        "=" * 5_003,
        " " * 3_000 + "x",
        "".join(rng.choices("theing", k=50_000)),
    ]
    assert_same_encoding(
        spark, codec, library, [*EDGE_CASE_TEXTS, *random_texts, *long_texts]
    )


def test_pre_tokenization_matches_reference_across_code_points(spark, codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction is a separate pre-token after a letter or digit, but not after other characters.
    texts = [
        "".join(f"{char}'s" for char in chars[start : start + 4096])
        for start in range(0, len(chars), 4096)
    ]
    assert_same_encoding(spark, codec, library, texts)


def test_handles_vocabulary_with_unreachable_merges(spark, vocabulary_file, tmp_path):
    rng = random.Random(2)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))
    }
    tokens, merges = ["a", "b", "c"], []
    while len(merges) < 120:
        pair = rng.choices(tokens, k=2)
        if (merged_token := "".join(pair)) not in vocabulary and len(merged_token) < 7:
            vocabulary[merged_token] = len(vocabulary)
            tokens.append(merged_token)
            merges.append(pair)
    spec = json.loads(vocabulary_file.read_text()) | {"added_tokens": []}
    spec["model"] |= {"vocab": vocabulary, "merges": merges}
    (path := tmp_path / "random.json").write_text(json.dumps(spec))
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(1500)]
    assert_same_encoding(
        spark,
        bpe.BytePairCodec(spark, str(path)),
        Tokenizer.from_file(str(path)),
        texts,
    )


def test_decodes_arbitrary_token_ids(spark, codec, library):
    rng = random.Random(3)
    id_lists = [[rng.randrange(400) for _ in range(20)] for _ in range(100)] + [
        [],
        [50256, 64, 99_999],
    ]
    df = make_df(
        spark,
        enumerate([*id_lists, None, [64, None, -1, 65]]),
        "doc_id bigint, token_ids array<int>",
    )
    decoded = [
        row.decoded
        for _, row in sorted(collect_by_id(bpe.decode_documents(df, codec)).items())
    ]
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "ab"]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, codec):
    df = with_clashing_columns(
        make_df(spark, [(1, "a b"), (1, "a b"), (None, "a")]),
        "token_ids",
        "n_tokens",
        "input0",
    )
    encoded_df = bpe.encode_documents(df, codec)
    assert sorted(row.n_tokens for row in encoded_df.collect()) == [1, 2, 2]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert bpe.encode_documents(make_df(spark, []), codec).collect() == []


def test_rejects_non_byte_level_vocabulary(spark, vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(spark, str(vocabulary_file.with_name("word_bpe_49k.json")))


def test_sample_corpus_digests_match_reference(spark, corpus, library):
    actual = collect_by_id(queries.token_round_trip(spark, str(corpus)))
    for row in read_parquet_rows(corpus, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        assert actual[row["doc_id"]][1:] == (len(ids), *digests)


def test_encoder_memory_stays_bounded_on_unique_words(codec, library):
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("aeinst", k=9)) for _ in range(100))
        for _ in range(400)
    ]
    encode = bpe._make_encoder(codec._encoding.value)
    tracemalloc.start()
    try:
        for text in texts:
            encode(text)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 4_000_000
    expected = library.encode(texts[0], add_special_tokens=False).ids
    assert [encode(texts[0]).tolist() for _ in range(3)] == [expected] * 3
