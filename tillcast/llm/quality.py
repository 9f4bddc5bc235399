"""Text quality classification with a factorisation machine over words, structure and metadata.

Pairwise feature interactions matter here: heavy word repetition is normal in a long text but
indicates low quality in a short one.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    distinct_per_row,
    flatten_bytes,
    byte_membership_mask,
    offsets_to_row_indices,
)
from tillcast.llm.classifier import Classifier, SampleLimits, fit_classifier
from tillcast.llm.factorization import Features, TrainingConfig
from tillcast.llm.words import TokenizedTexts

THRESHOLD = 0.3
TRAINING_CONFIG = TrainingConfig(term_scale=0.3, statistic_scale=0.5)

_PROSE_PUNCTUATION = ".,;:?'\"()-"
# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",",
    "!",
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_NON_NEWLINE_BYTES = bytes(byte for byte in range(256) if byte not in b"\r\n")
_SHORT_WORD_LENGTH = 3


def length_bucket(n_chars: Column) -> Column:
    """Bucket document length by floor(log2), a metadata feature available for any corpus."""
    return F.floor(F.log2(n_chars))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    training: TrainingConfig = TRAINING_CONFIG,
    sample: SampleLimits = SampleLimits(),
) -> Classifier:
    """Fit a classifier on ``labels.quality`` (1 is good). See ``fit_classifier`` for edge cases."""
    return fit_classifier(
        documents,
        labels,
        "quality",
        extract_quality_features,
        training,
        metadata,
        sample,
    )


def filter_by_quality(
    documents: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. Rows are scored independently."""
    return documents.filter(model.score() >= threshold)


def extract_quality_features(texts: pa.Array) -> Features:
    """Extract hashed word features and length, character and repetition statistics.

    All features are 0 for a null or empty text.
    """
    data, text_offsets = flatten_bytes(texts)
    words = TokenizedTexts(texts)
    lines = TokenizedTexts(texts, _NON_NEWLINE_BYTES)
    terms = words.terms()
    n_bytes = np.diff(text_offsets)
    word_lengths = words.ends - words.starts
    _, distinct_line_offsets = distinct_per_row(
        offsets_to_row_indices(lines.bounds), lines.coded[0], len(texts)
    )

    char_ratios = [
        _share(
            _count_per_row(byte_membership_mask(data, chars.encode()), text_offsets),
            n_bytes,
        )
        for chars in _CHARACTER_CLASSES
    ]
    repeats_previous = np.diff(words.coded[0], prepend=-1) == 0
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    statistics = [
        *np.sqrt(char_ratios),
        np.log1p(words.counts),
        np.log1p(_share(n_bytes, words.counts)),
        np.log1p(_share(words.counts, lines.counts)),
        np.log1p(_share(words.counts, np.diff(terms.bounds))),
        _share(words.counts - np.diff(terms.bounds), words.counts),
        _share(_count_per_row(repeats_previous, words.bounds), words.counts),
        _share(lines.counts - np.diff(distinct_line_offsets), lines.counts),
        _share(
            _count_per_row(word_lengths <= _SHORT_WORD_LENGTH, words.bounds),
            words.counts,
        ),
    ]
    return Features(terms, np.column_stack(statistics))


def _count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
