"""Document fingerprinting using I-Match with randomized lexicons (Chowdhury et al.; Kolcz et al.).

The lexicon contains the terms within an inverse document frequency (IDF) band: more frequent terms
do not discriminate between documents, and rarer ones are typos and serial numbers. A signature is
the hash of a text's sorted distinct lexicon terms, so it ignores word order, repetition, case and
out-of-lexicon words. A single changed term changes the signature, so additional signatures use
random lexicon subsets that may exclude that term. Dense subsets identify near-duplicates, while
sparse subsets still match after larger edits.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.llm.arrays import chunks, to_list_array
from tillcast.llm.files import SideTable, write_side_table
from tillcast.llm.words import TermIndex, TokenizedTexts

# Keep terms that occur in at most 1 in 5 documents and at least 1 in 10,000.
IDF_BAND = (log(5), log(10_000))
# Fraction of the lexicon in each random subset, ordered from dense to sparse.
SUBSET_FRACTIONS = (
    (2 / 3,) * 3 + (1 / 8,) * 6 + (1 / 32,) * 12 + (1 / 128,) * 16 + (1 / 512,) * 10
)
MIN_TERMS = 5


def build_lexicon(
    documents: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    block_terms: int = 4_000_000,
) -> SideTable:
    """Build a lexicon of the hashed terms whose IDF is within ``idf_band``, inclusive.

    IDF is ln(rows / rows containing the term), counting duplicate and empty rows too. The upper
    bound keeps the lexicon from growing with the corpus. A task loads at most ``block_terms`` terms
    at a time.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                terms = TokenizedTexts(batch["text"][chunk]).terms()
                yield pa.record_batch(
                    {"term": terms.hashes, "n_rows": np.bincount(terms.codes)}
                )

    counts_df = documents.select("text").mapInArrow(
        count_terms, "term long, n_rows long"
    )
    idf = F.round(F.log(F.lit(documents.count()) / F.sum("n_rows")), 12)
    idf_df = counts_df.groupBy("term").agg(idf.alias("idf"))
    lexicon_df = idf_df.filter(
        F.col("idf").between(*(round(bound, 12) for bound in idf_band))
    )
    return write_side_table(lexicon_df.select("term"), "lexicon", block_terms)


def signatures(
    text: Column | str,
    lexicon: SideTable,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = MIN_TERMS,
    seed: int = 0,
) -> Column:
    """Return a text's signature for the full lexicon, then for one random subset per fraction.

    A text with fewer than ``min_terms`` lexicon terms falls back to all of its terms, so that short
    texts do not all collide. A subset containing none of the text's terms yields null. The first
    signature is never null and is identical for all texts without words, including null texts.
    """
    multipliers = np.random.PCG64(seed).random_raw(len(fractions)) | np.uint64(1)

    @F.arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        digests = np.zeros((len(texts), 1 + len(fractions)), np.uint64)
        null_mask = np.zeros(digests.shape, bool)
        for chunk in chunks(texts):
            terms = _filter_to_lexicon(
                TokenizedTexts(texts[chunk]).terms(), lexicon, min_terms
            )
            digests[chunk, 0] = _compute_digests(terms)
            for i, (multiplier, fraction) in enumerate(zip(multipliers, fractions), 1):
                in_subset = (
                    terms.hashes.view(np.uint64) * multiplier < fraction * 2.0**64
                )
                subset = _filter_terms(terms, in_subset[terms.codes])
                digests[chunk, i] = _compute_digests(subset)
                null_mask[chunk, i] = np.diff(subset.bounds) == 0
        flat_digests = pa.array(digests.ravel().view(np.int64), mask=null_mask.ravel())
        return to_list_array(flat_digests, np.arange(len(texts) + 1) * digests.shape[1])

    return compute_signatures(text)


def fingerprint_documents(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND, **kwargs
) -> DataFrame:
    """Return ``doc_id`` and ``signatures`` for every row, regardless of ID, using the corpus lexicon."""
    signatures_col = signatures("text", build_lexicon(documents, idf_band), **kwargs)
    return documents.select("doc_id", signatures_col.alias("signatures"))


def signature_similarity(
    left: Column | str, right: Column | str, n_sparsest: int | None = None
) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring positions where both are null.

    If ``n_sparsest`` is set, only that many of the sparsest remaining subsets are compared. Each
    contains only one or two of the texts' terms, so the result approximates the Jaccard similarity
    of their lexicon terms.
    """
    matches = F.array_compact(
        F.zip_with(
            left,
            right,
            lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b)),
        )
    )
    if n_sparsest:
        matches = F.slice(F.reverse(matches), 1, n_sparsest)
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(matches)


def format_signatures(signatures_col: Column | str) -> Column:
    """Format signatures as colon-separated hex strings, with an empty field for each null."""
    hex_strings = F.transform(
        signatures_col, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.array_join(hex_strings, ":", ""))


def _filter_to_lexicon(
    terms: TermIndex, lexicon: SideTable, min_terms: int
) -> TermIndex:
    in_lexicon = np.zeros(len(terms.hashes), bool)
    for block in lexicon.blocks():
        block_hashes = block["term"].to_numpy()
        in_lexicon |= (
            block_hashes.take(np.searchsorted(block_hashes, terms.hashes), mode="clip")
            == terms.hashes
        )
    keep_mask = in_lexicon[terms.codes]
    has_too_few_terms = np.diff(_filter_terms(terms, keep_mask).bounds) < min_terms
    return _filter_terms(
        terms, keep_mask | np.repeat(has_too_few_terms, np.diff(terms.bounds))
    )


def _filter_terms(terms: TermIndex, keep_mask: np.ndarray) -> TermIndex:
    keep_indices = np.flatnonzero(keep_mask)
    return TermIndex(
        terms.hashes,
        terms.codes[keep_indices],
        np.searchsorted(keep_indices, terms.bounds),
    )


def _compute_digests(terms: TermIndex) -> np.ndarray:
    hash_buffer = terms.hashes[terms.codes].astype("<i8", copy=False).data
    row_ranges = pairwise(terms.bounds.tolist())
    return np.array(
        [xxh3_64_intdigest(hash_buffer[start:end]) for start, end in row_ranges],
        np.uint64,
    )
