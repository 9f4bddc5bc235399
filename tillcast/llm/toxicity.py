"""Toxicity scoring with a factorization machine over hashed terms.

The latent factors capture terms that are harmless alone but toxic in combination, such as an insult
and the mention of a group. Each term has a presence feature and a repetition feature. Neither is
normalized by text length, so a long text does not dilute an insult.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.classifier import Classifier, SampleLimits, fit_classifier
from tillcast.llm.factorization import Features, TrainingConfig
from tillcast.llm.words import TokenizedTexts

THRESHOLD = 0.5
TRAINING_CONFIG = TrainingConfig(term_scale=3.0, statistic_scale=0.1, term_dropout=0.5)

_STEM_LENGTHS = (4, 5, 6)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TRAINING_CONFIG,
    sample: SampleLimits = SampleLimits(),
) -> Classifier:
    """Fit a classifier on ``labels.toxic`` (1 is toxic). See ``fit_classifier`` for edge cases."""
    return fit_classifier(
        documents, labels, "toxic", extract_toxicity_features, training, sample=sample
    )


def extract_toxicity_features(texts: pa.Array) -> Features:
    """Return each text's hashed words, stems and repetition markers, plus their log count."""
    terms = TokenizedTexts(texts).terms(_STEM_LENGTHS, mark_repeats=True)
    return Features(terms, np.log1p(np.diff(terms.bounds))[:, np.newaxis])
