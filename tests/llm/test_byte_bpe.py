"""Token ids equal those of the reference tokenizer library; decoding gives the text back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from sensorlens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_vocabulary())


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(ranks, tokenizer):
    rng = random.Random(5)
    letters = "etaoin shrdlu'ABC 019 .,!?\n\t éüñß汉字🙂 ‍"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 400))) for _ in range(300)]
    texts += ["a" * 5000, "ab" * 3000, " " * 999, "I'll don't WE'VE", "<|endoftext|>", "", None, "the theatre thethe"]
    texts += ["".join(rng.choice("aeinrst") for _ in range(300)) for _ in range(300)]
    codec = byte_bpe.TextCodec(ranks)
    got = codec.encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode_ordinary(text or "")
    assert byte_bpe._decoder(ranks)(got) == [(t or "").encode() for t in texts]


def test_columns_rows_and_odd_values(spark, ranks):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (2, "", "y"), (3, "long " * 40_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = byte_bpe.encode_texts(df, ranks)
    assert got.columns == ["doc_id", "text", "token_ids"]
    assert {len(r.token_ids) for r in got.filter("doc_id = 1").collect()} == {8}
    apart, at_once = byte_bpe.decode_ids(got, ranks), byte_bpe.encode_and_decode(df, ranks)
    assert sorted(map(str, apart.collect())) == sorted(map(str, at_once.collect()))
    digests = byte_bpe.token_digests(df, ranks).collect()
    assert len(digests) == 5
    by_text = {r.decoded_sha256 for r in digests}
    assert by_text == {hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows}
    assert byte_bpe.token_digests(df.limit(0), ranks).count() == 0
