"""Integration tests for the five-stage pipeline, validating each stage against its own input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
)
from tests.support import collect_sorted_rows
from tillcast.session import materialize
from tillcast.sources.tables import load


@pytest.fixture(scope="module")
def tables(spark):
    """Return the input documents followed by the output of each stage."""
    results = [load(spark, get_test_data_dir(), "documents")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], get_test_data_dir())))
    return results


@pytest.fixture(scope="module")
def texts(tables):
    return [dict(collect_sorted_rows(df, "doc_id", "text")) for df in tables[:-1]]


def test_stages_preserve_schema_and_keep_n_chars_accurate(tables):
    for df in tables[1:-1]:
        assert df.dtypes == tables[0].dtypes
        assert df.filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(texts):
    labels = read_test_rows("labels", "doc_id", "quality")
    confusion = Counter((quality, doc_id in texts[1]) for doc_id, quality in labels)
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )


def test_deduplication_keeps_lowest_id_per_cluster(texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in texts[1].items()
    }
    canonical_ids = set(brute_force.hamming_components(fingerprints, 2).values())
    assert (
        texts[2] == {doc_id: texts[1][doc_id] for doc_id in canonical_ids} != texts[1]
    )


def test_decontamination_cleans_only_contaminated_documents(texts):
    ngrams = brute_force.build_benchmark_ngrams(
        read_test_rows("benchmark", "item_id", "text"), 10
    )
    flagged_ids = {
        i
        for i, text in texts[2].items()
        if brute_force.measure_contamination(text, ngrams)[1]
    }
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, _ in texts[2].items() ^ texts[3].items()
    }
    assert not any(
        brute_force.measure_contamination(texts[3].get(doc_id), ngrams)[1]
        for doc_id in flagged_ids
    )


def test_redaction_cleans_only_documents_with_secrets(texts):
    flagged_ids = {
        doc_id
        for doc_id, text in texts[3].items()
        if brute_force.find_base_secrets(text)
    }
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, _ in texts[3].items() ^ texts[4].items()
    }
    assert not any(
        brute_force.find_base_secrets(texts[4][doc_id]) for doc_id in flagged_ids
    )


def test_run_packs_all_remaining_documents(spark, texts):
    token_counts_df = run(spark, get_test_data_dir()).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(brute_force.token_ids(text, "word_bpe_49k.json", 1)) // 4
        for doc_id, text in texts[4].items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, rows):
    input_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    result_df = dict(STAGES)[name](spark, input_df, get_test_data_dir("sf0.001"))
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {
            doc_id for doc_id, _ in rows
        }
    else:
        output_rows = Counter(result_df.collect())
        input_rows = Counter(input_df.collect())
        assert result_df.dtypes == input_df.dtypes and output_rows <= input_rows
        assert (
            name in ("quality classifier", "SimHash near-dedup")
            or output_rows == input_rows
        )
