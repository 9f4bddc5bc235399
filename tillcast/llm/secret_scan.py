"""Credential detection and redaction using only built-in DataFrame functions.

A trigram index prefilters the candidate documents for each rule, and the rule's regular expression
runs only on those. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.trigram_index import (
    doc_bit_mask,
    doc_block_id,
    find_candidate_blocks,
    build_trigram_index,
)
from tillcast.llm.trigram_query import MATCH_ALL, build_trigram_query
from tillcast.operators.joins import lookup_join
from tillcast.session import materialize

PLACEHOLDER = "[REDACTED]"
_UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping Java regex matches.

    A match is discarded if its capture ``group`` is shorter than ``min_length`` characters, but it
    still consumes the matched text. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identified by their documented formats.
FORMAT_RULES = (
    # Match a private key through its END line or, if truncated, through its long Base64 lines.
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{40,}+)*+)",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and its secret ``spans`` (``kind``, ``start``, ``end``).

    A span covers the full match, in code points, with an exclusive end. Spans are sorted by start
    and then by rule, and spans from different rules may overlap. Null text yields no spans. Rows
    with duplicate or null ids each get their own spans. ``index`` optionally supplies a precomputed
    ``build_trigram_index`` result for the same documents.
    """
    return _scan_documents(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans.

    All other data, including nulls, is unchanged.
    """
    text, spans = F.col("row.text"), F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    row = F.col("row").withField("text", redacted)
    return (
        _scan_documents(documents, rules, index)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct along with its matched ``spans``."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = documents.select(
        doc_block_id(F.col("doc_id")).alias("block"), F.struct("*").alias("row")
    )
    if queries:
        postings = build_trigram_index(documents) if index is None else index
        candidates = materialize(
            find_candidate_blocks(postings, list(queries.values()))
        )
        df = lookup_join(df, candidates, ["block"], "left")

    text, rule_spans = F.col("row.text"), []
    for rule_id, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if rule in queries:
            bitmap = F.col("candidates")[list(queries).index(rule)]
            has_match = (
                F.zeroifnull(bitmap).bitwiseAND(doc_bit_mask(F.col("row.doc_id"))) != 0
            ) & has_match
        rule_spans.append(
            F.when(has_match, _find_rule_spans(text, rule, rule_id)).otherwise(
                F.array()
            )
        )
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.concat(*rule_spans)),
        lambda span: _named_struct(
            kind=kinds[span["rule"]], start=span["start"], end=span["end"]
        ),
    )
    return df.select("row", spans.alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans. End offsets are the prefix sums of gap and match lengths."""
    lengths = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), 0), F.length)
    gap_lengths = F.transform(F.split(text, rule.pattern), F.length)
    ends = _prefix_scan(F.zip_with(gap_lengths, lengths, F.try_add), F.try_add)
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    matches = F.arrays_zip(
        ends.alias("end"), lengths.alias("length"), groups.alias("group")
    )
    return F.transform(
        F.filter(matches, lambda match: F.length(match["group"]) >= rule.min_length),
        lambda match: _named_struct(
            start=match["end"] - match["length"], rule=F.lit(rule_id), end=match["end"]
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text segments outside ``spans``, using ``placeholder`` as the separator."""

    def extract_gaps(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.when(
                start <= end, F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")
            )

        max_ends = _prefix_scan(spans["end"], F.greatest)
        starts = F.array_prepend(max_ends, 0)
        ends = F.array_append(spans["start"], F.length(text))
        return F.zip_with(starts, ends, slice_text)

    # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
    encoded_once = F.array(F.encode(text, "UTF-32"))
    return F.array_join(F.flatten(F.transform(encoded_once, extract_gaps)), placeholder)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - stride)))
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    strides = F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))")
    return F.aggregate(strides, values.cast("array<int>"), scan_step)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
