"""Train a factorization machine on labeled documents and score a corpus with it."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded, create_local_df
from tillcast.llm.arrays import (
    chunks,
    distinct_per_row,
    flatten_lists,
    to_list_array,
    offsets_to_row_indices,
)
from tillcast.llm.factorization import FactorizationMachine, Features, TrainingConfig
from tillcast.llm.words import TermIndex
from tillcast.session import materialize

N_FOLDS = 5
# Per-row overhead added to the text size, so empty texts also count toward the sample's byte limit.
_ROW_BYTES = 256

TextFeatures = Callable[[pa.Array], Features]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Labeled documents are sampled by a hash of their ID."""

    max_documents: int = 20_000
    max_bytes: int = 64 * 1024 * 1024


@dataclass(frozen=True)
class Classifier:
    """A trained model and its feature extractors. Its size is independent of the corpus size."""

    machine: FactorizationMachine | None
    text_features: TextFeatures
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return each document's probability of label 1, or 0.5 if there was no training data."""
        model = self.machine
        text_features = self.text_features

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            scores = np.full(len(texts), 0.5)
            if model:
                for chunk in chunks(texts):
                    features = _add_metadata_terms(
                        text_features(texts[chunk]), metadata_hashes[chunk]
                    )
                    scores[chunk] = model.probabilities(features)
            return pa.array(scores)

        return predict_proba("text", _hash_metadata(self.metadata))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % N_FOLDS == 0


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    text_features: TextFeatures,
    training: TrainingConfig,
    metadata: Sequence[Column] = (),
    sample: SampleLimits = SampleLimits(),
) -> Classifier:
    """Train on the documents whose ``doc_id`` has a 0 or 1 in column ``label_col`` of ``labels``.

    Other labels and null IDs are ignored, and conflicting labels for an ID are averaged. Each value
    of a ``metadata`` expression, including null, becomes an extra term. Features are extracted from
    the full sampled texts on the executors, and only the features are collected to the driver.
    """
    input_df = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("tags")
    )
    sample_df = _sample_labeled_documents(
        input_df, labels.select("doc_id", F.col(label_col).alias("label")), sample
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in chunks(batch["text"])):
                features = _add_metadata_terms(
                    text_features(rows["text"]), rows["tags"]
                )
                terms = features.terms
                columns = {
                    "order": rows["order"],
                    "label": rows["label"],
                    "terms": to_list_array(terms.hashes[terms.codes], terms.bounds),
                    "statistics": pa.array(list(features.statistics)),
                }
                yield pa.record_batch(columns)

    schema = "order long, label double, terms array<int>, statistics array<double>"
    keyed_df = sample_df.withColumn("order", F.xxhash64("doc_id", "text", "tags"))
    examples = _collect_examples(keyed_df.mapInArrow(extract_features, schema))
    model = FactorizationMachine(*examples, training) if examples else None
    return Classifier(model, text_features, metadata)


def _sample_labeled_documents(
    documents: DataFrame, labels: DataFrame, sample: SampleLimits
) -> DataFrame:
    """Return the sampled documents with their labels. The sample limits bound both broadcasts."""
    spark = documents.sparkSession
    valid_labels_df = labels.filter(F.col("label").cast("double").isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double"))
    )
    labeled_ids_df = mean_labels_df.join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    candidates = labeled_ids_df.orderBy(F.xxhash64("doc_id"), "doc_id").take(
        sample.max_documents
    )
    candidates_df = F.broadcast(
        create_local_df(spark, candidates, "doc_id long, label double")
    )
    sample_df = materialize(documents.join(candidates_df, "doc_id"))

    size_bytes = F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    bytes_by_id = dict(
        collect_bounded(
            sample_df.groupBy("doc_id").agg(size_bytes), len(candidates), "sampled ids"
        )
    )
    selected_ids = []
    remaining_bytes = sample.max_bytes
    for doc_id, _ in candidates:
        if bytes_by_id[doc_id] <= remaining_bytes:
            selected_ids.append((doc_id,))
            remaining_bytes -= bytes_by_id[doc_id]
    return sample_df.join(
        F.broadcast(create_local_df(spark, selected_ids, "doc_id long")), "doc_id"
    )


def _collect_examples(features_df: DataFrame) -> tuple[Features, np.ndarray] | None:
    """Collect the sample's features and labels in an order that is independent of partitioning."""
    table = features_df.toArrow().sort_by("order")
    if not len(table):
        return None
    term_hashes, offsets = flatten_lists(table["terms"].combine_chunks())
    encoded = term_hashes.dictionary_encode()
    hashes, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    terms = TermIndex(
        hashes, inverse.astype(np.int32)[encoded.indices.to_numpy()], offsets
    )
    statistics = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )
    return Features(terms, statistics), table["label"].to_numpy()


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        F.xxhash64(F.lit(i), value.cast("string")) for i, value in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<long>")


def _add_metadata_terms(features: Features, metadata_hashes: pa.Array) -> Features:
    """Add hashed metadata to the terms and truncate all hashes to 32 bits."""
    text_terms, (flat_metadata, metadata_offsets) = features.terms, flatten_lists(
        metadata_hashes
    )
    all_hashes = np.concatenate([text_terms.hashes, flat_metadata.to_numpy()]).astype(
        np.int32
    )
    hashes, inverse = np.unique(all_hashes, return_inverse=True)
    codes = np.concatenate(
        [inverse[text_terms.codes], inverse[len(text_terms.hashes) :]]
    )
    row_indices = np.concatenate(
        [
            offsets_to_row_indices(text_terms.bounds),
            offsets_to_row_indices(metadata_offsets),
        ]
    )
    return Features(
        TermIndex(hashes, *distinct_per_row(row_indices, codes, len(metadata_hashes))),
        features.statistics,
    )
