"""Tests for I-Match fingerprinting."""

import random
import re
import struct
from collections import Counter
from math import log
from statistics import mean

import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import collect_sorted_rows
from tillcast.frames import create_local_df
from tillcast.llm.imatch import (
    format_signatures,
    build_lexicon,
    fingerprint_documents,
    signature_similarity,
    signatures,
)

TEXTS = [generate_prose(random.Random(seed), 400) for seed in range(200)]
TEST_IDF_BAND = (log(5), log(100))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hash_terms(text):
    return {
        to_signed_int64(xxh3_64_intdigest(word.encode()))
        for word in re.findall(r"\w+", text.lower())
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, enumerate(TEXTS)), TEST_IDF_BAND)


def compute_pair_similarities(spark, lexicon, pairs, **kwargs):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    similarity = signature_similarity(
        signatures("a", lexicon), signatures("b", lexicon), **kwargs
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("block_terms", [300, 1_000_000])
def test_signature_hashes_sorted_terms_in_idf_band(spark, block_terms):
    docs = documents(spark, enumerate(TEXTS))
    doc_freq = Counter(term for text in TEXTS for term in hash_terms(text))
    expected = []
    for doc_id, text in enumerate(TEXTS):
        band_terms = sorted(
            term for term in hash_terms(text) if 2 <= doc_freq[term] <= 40
        )
        expected.append(
            (
                doc_id,
                to_signed_int64(
                    xxh3_64_intdigest(struct.pack(f"<{len(band_terms)}q", *band_terms))
                ),
            )
        )
    first_signature = signatures(
        "text", build_lexicon(docs, TEST_IDF_BAND, block_terms)
    )[0]
    assert collect_sorted_rows(docs.select("doc_id", first_signature)) == expected


def test_similarity_ignores_order_case_repeats_and_out_of_band_words(spark, lexicon):
    text = TEXTS[0]
    variants = [
        text.upper(),
        " ".join(text.split()[::-1]),
        f"{text} {text}",
        f"lo {text} unheard",
    ]
    assert (
        compute_pair_similarities(
            spark, lexicon, [(text, variant) for variant in variants]
        )
        == [1.0] * 4
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    means = []
    for overlap in (0.99, 0.9, 0.5, 0):
        splices = ((a, b, int(overlap * len(a))) for a, b in zip(TEXTS, TEXTS[1:]))
        similarities = compute_pair_similarities(
            spark, lexicon, [(a, a[:n] + b[: len(a) - n]) for a, b, n in splices]
        )
        means.append(sum(similarities) / len(similarities))
        assert overlap < 0.99 or min(similarities) > 0
    assert means == sorted(means, reverse=True) and means[-1] < 0.01 < means[-2]


@pytest.mark.parametrize("kept", [0.99, 0.5, 0])
def test_sparsest_subsets_estimate_jaccard_similarity(spark, lexicon, kept):
    lexicon_terms = {
        term for block in lexicon.blocks() for term in block["term"].to_pylist()
    }
    splices = ((a, b, int(kept * len(a))) for a, b in zip(TEXTS, TEXTS[1:]))
    pairs = [(a, a[:n] + b[: len(a) - n]) for a, b, n in splices]
    term_sets = [
        (hash_terms(a) & lexicon_terms, hash_terms(b) & lexicon_terms) for a, b in pairs
    ]
    mean_jaccard = mean(len(a & b) / len(a | b) for a, b in term_sets)
    assert mean(
        compute_pair_similarities(spark, lexicon, pairs, n_sparsest=12)
    ) == pytest.approx(mean_jaccard, abs=0.15)


def test_edge_case_fingerprints_match_only_when_words_match(spark):
    fingerprints_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    groups = {}
    for doc_id, fingerprint in collect_sorted_rows(
        fingerprints_df.select("doc_id", format_signatures("signatures"))
    ):
        groups.setdefault(fingerprint, []).append(doc_id)
    assert sum(map(len, groups.values())) == len(make_edge_case_rows())
    assert [ids for ids in groups.values() if len(ids) > 1] == [[1, 2, 3], [7, 7]]


def test_distinguishes_texts_with_no_lexicon_terms(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert compute_pair_similarities(
        spark, empty_lexicon, [("a b", "c d"), ("a b", "b a"), (None, "")]
    ) == [0, 1, 1]
    assert fingerprint_documents(documents(spark, [])).collect() == []
