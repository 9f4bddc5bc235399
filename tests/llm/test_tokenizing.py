"""Tests that encoding text in segments yields the same token IDs as tokenizing the full text."""

from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import make_edge_case_rows
from tillcast.llm import tokenizing
from tillcast.llm.tokenizing import TextEncoder, vocabulary_path

TEXT_FRAGMENTS = [
    *"aAs t \n\n\r\t'.,!<|>19éßΣİ漢😀\x00\x1c\x7f\x85\xa0\u0301\u0338\u2003\u3000",
    *["'ll", "the", "  ", "<|endoftext|>", "<|startoftext|>"],
]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tobytes() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_and_cache_overflow_preserve_token_ids(spark, rng, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    encoder = TextEncoder(spark, vocabulary_path(name), end_id=2)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    for texts in (
        random_texts,
        [text for _, text in make_edge_case_rows()],
        [None],
        [],
    ):
        assert encode_texts(encoder, texts) == [
            token_ids(text, name, 2) for text in texts
        ]


def test_specials_as_text_emits_end_id_only_at_document_end(spark, rng):
    path = vocabulary_path("byte_bpe_50k.json")
    end_id = 50256
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(2000)
    ]
    ids, _ = TextEncoder(spark, path, end_id, specials_as_text=True).encode(
        pa.array(texts)
    )
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    assert ids.tolist() == [
        token
        for text in texts
        for token in (*reference_tokenizer.encode(text).ids, end_id)
    ]
    assert (ids == end_id).sum() == len(texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    custom_tokenizer = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").to_str())
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    custom_tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = TextEncoder(spark, str(tmp_path / "other.json"), 0).encode(
        pa.array(["One, two.\nX"])
    )
    assert ids.tolist() == [*custom_tokenizer.encode("One, two.\nX").ids, 0]
