"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, near-deduplication, benchmark decontamination, secret redaction
and packing. Each takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``labels`` and ``benchmark``. All but the last preserve the input schema, including extra columns.
Null and empty texts are treated as documents with no words, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import remove_contamination
from tillcast.llm.quality import filter_by_quality
from tillcast.llm.queries import build_packed_pieces, train_quality_model
from tillcast.llm.secret_scan import redact_secrets
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.session import build_session, materialize
from tillcast.sources.tables import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop the rows it rejects. Without labels, all rows stay."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster. Rows with null ids are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from each document and drop fully contaminated documents."""
    return _recompute_n_chars(
        remove_contamination(docs, load(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in each document with a placeholder. No rows are dropped."""
    return _recompute_n_chars(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the token ids and position of each piece."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("SimHash near-dedup", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("secret scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Prepare the documents of a data folder for training, and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the text length, leaving it unchanged if either column is null."""
    length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
