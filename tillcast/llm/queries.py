"""Queries that run each corpus operator with default settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Each query runs its
operator end to end and reports counts and checksums of the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import quality, toxicity
from tillcast.llm.classifier import Classifier, is_held_out
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.packing import pack_documents, explode_pieces
from tillcast.llm.secret_scan import BASE_RULES, find_secrets
from tillcast.llm.sharding import shard_for_key, write_shards
from tillcast.llm.simhash import near_duplicate_groups
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.tokenizing import TextEncoder, vocabulary_path
from tillcast.llm.web_archive import fetch_records, write_archive
from tillcast.session import new_scratch_path
from tillcast.sources.tables import load

N_SHARDS = 16


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces of each sequence."""
    return build_packed_pieces(load(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the capture index."""
    pages = load(spark, data_dir, "pages")
    path = new_scratch_path(spark, "archive")
    write_archive(pages, path)
    records = fetch_records(pages.select("url"), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise the items hit."""
    documents = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    encoder = TextEncoder(spark, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    path = new_scratch_path(spark, "tokens")
    write_token_files(load(spark, data_dir, "documents"), encoder, path)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards and return their placement, plus their shard with 17."""
    documents = load(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(documents, new_scratch_path(spark, "shards"), N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    documents = load(spark, data_dir, "documents")
    return _predict(
        documents, train_quality_model(documents, data_dir), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    documents = load(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, _load_training_labels(spark, data_dir))
    return _predict(documents, model, toxicity.THRESHOLD)


def train_quality_model(documents: DataFrame, data_dir: str) -> Classifier:
    """The quality classifier of these documents. Its only metadata is their length.

    Language and source are left out, so that no origin is rejected as a whole.
    """
    metadata = [quality.length_bucket(F.coalesce("n_chars", F.length("text")))]
    labels = _load_training_labels(documents.sparkSession, data_dir)
    return quality.fit_quality(documents, labels, metadata)


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents with the word vocabulary and return each piece's ``ids`` and checksum."""
    encoder = TextEncoder(
        documents.sparkSession, vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(pack_documents(documents, encoder)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def _predict(documents: DataFrame, model: Classifier, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
