"""An inverted index from trigrams to documents, built with native DataFrame functions only.

A posting is a 64-bit bitmap of the documents in a block of 64 consecutive ids. Intersecting postings
is then a bitwise AND, and even the most frequent trigram's posting list is distributed across blocks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.trigram_query import AllOf, Query, collect_trigrams

_BLOCK_BITS = 6
_SEGMENT_LENGTH = 1024


def doc_block_id(doc_id: Column) -> Column:
    """Return a document's block id. A null ``doc_id`` is treated as 0."""
    return F.shiftright(F.zeroifnull(doc_id).cast("long"), _BLOCK_BITS)


def doc_bit_mask(doc_id: Column) -> Column:
    """Return the mask that selects a document's bit in the postings of its block."""
    bit_index = F.zeroifnull(doc_id).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Return one row per ``trigram`` and ``block``, with a bitmap of the ``documents`` containing it.

    Text is lowercased and non-ASCII characters are replaced with question marks. Trigrams of rows with
    the same id are merged. Write the index to storage for repeated searches. If it is queried directly,
    Catalyst pushes the trigram filter below the aggregate and builds only the required postings.
    """
    normalized_text = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]", "?")).cast(
        "binary"
    )
    doc_id = F.col("doc_id")
    df = documents.select(
        doc_block_id(doc_id).alias("block"),
        doc_bit_mask(doc_id).alias("bit"),
        normalized_text.alias("bytes"),
    )
    # Explode into segments first, so that a long text is not copied for each of its trigrams.
    for step in (_SEGMENT_LENGTH, 1):
        last_start = F.greatest(F.length("bytes") - 2, F.lit(1))
        df = df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), last_start, F.lit(step)))
        )
        df = df.withColumn("bytes", F.substring("bytes", F.col("start"), step + 2))
    return (
        df.filter(F.length("bytes") == 3)
        .groupBy(F.col("bytes").cast("string").alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the blocks with a match for any query, with one ``candidates`` bitmap per query."""
    query_trigrams = sorted(set().union(*map(collect_trigrams, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block", F.array(*map(_matching_docs_bitmap, queries)).alias("candidates")
        )
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def _matching_docs_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("postings", F.lit(query)))
    bitmaps = map(_matching_docs_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)
