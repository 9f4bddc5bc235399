"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.arrays import chunks, flatten_bytes
from tillcast.llm.components import connected_components
from tillcast.llm.pigeonring import find_hamming_links
from tillcast.llm.words import NON_WHITESPACE_BYTES, TokenizedTexts
from tillcast.operators.joins import lookup_join
from tillcast.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. The words of a shingle are joined
    with spaces, and shingles are weighted by frequency. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.uint64)
        for chunk in chunks(texts):
            result[chunk] = _majority_bits(*_hash_shingles(texts[chunk], shingle_words))
        return pa.array(result.view(np.int64))

    return simhash_udf(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words are duplicates of each other. A row with a null id adds no edges: it joins
    the group of an identical fingerprint if there is one, and otherwise gets null. Fingerprints are
    deduplicated first, so exact duplicates cost no more to match than a single document.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(documents.select(F.col("doc_id").cast("long"), fingerprint))
    distinct_fingerprints = materialize(
        hashed.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"))
        .filter(F.col("doc_id").isNotNull())
    )
    nodes = distinct_fingerprints.select(
        F.struct("doc_id", "fingerprint").alias("node")
    )
    roots = connected_components(find_hamming_links(nodes, max_distance, max_bucket))

    near_matches = roots.select("node.fingerprint", "root.doc_id")
    exact_matches = distinct_fingerprints.filter(F.col("size") > 1).drop("size")
    groups = (
        near_matches.unionByName(exact_matches)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("least"))
    )
    return lookup_join(hashed, materialize(groups), ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the lowest id in each group from ``near_duplicate_groups``.

    An id shared by several rows is kept if it is the lowest in any group, with one row per distinct
    text. Rows with a null id are always kept. Document text is shuffled only if there are too many
    dropped ids to broadcast.
    """
    is_canonical = F.max("component_id") == F.col("doc_id")
    flagged_ids = materialize(
        near_duplicate_groups(documents, **options)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(is_canonical.alias("leads"), F.count("*").alias("n_rows"))
        .filter(~F.col("leads") | (F.col("n_rows") > 1))
    )
    df = documents.select("doc_id", F.struct("*").alias("row"))
    unique_df = lookup_join(
        df, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
    repeated_ids = flagged_ids.filter("leads").select("doc_id")
    if not repeated_ids.count():
        return unique_df
    repeated_df = lookup_join(df, repeated_ids, ["doc_id"], "left_semi")
    canonical_row = F.min_by("row", F.to_json("row")).alias("row")
    return unique_df.union(
        repeated_df.groupBy("doc_id", "row.text").agg(canonical_row).select("row.*")
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, NON_WHITESPACE_BYTES)
    word_bytes, word_offsets = flatten_bytes(words.strings())
    joined = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    first_words, lengths, offsets = words.windows(shingle_words)
    byte_ranges = zip(
        word_starts[first_words].data, (word_starts[first_words + lengths] - 1).data
    )
    hashes = (xxh64_intdigest(joined[start:end], SEED) for start, end in byte_ranges)
    return np.fromiter(hashes, "<u8", len(first_words)), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    non_empty = np.flatnonzero(counts)
    result = np.zeros(len(counts), np.uint64)
    for byte, plane in enumerate(hashes.view(np.uint8).reshape(-1, 8).T.copy()):
        for bit in range(8):
            votes = np.add.reduceat(
                plane >> bit & 1, offsets[non_empty], dtype=np.uint32
            )
            result[non_empty[votes > counts[non_empty] // 2]] |= np.uint64(
                1 << 8 * byte + bit
            )
    return result
