"""Tests for secret scanning with the trigram index. All credentials here are fake."""

import hashlib
import re

import pytest

from tests.llm.brute_force import find_base_secrets
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillcast.llm.queries import secret_findings
from tillcast.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from tillcast.llm.trigram_index import find_candidate_blocks, build_trigram_index
from tillcast.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tillcast.session import materialize

ACCESS_KEY = "AKIA" + "X7" * 8
HEX_KEY = "0a" * 16


def make_all_of(*parts):
    return AllOf(frozenset(parts))


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern, query",
    {
        "AKIA[A-Z0-9]+": make_all_of("aki", "kia"),
        "abc.*def": make_all_of("abc", "def"),
        "ab[cd]e": AnyOf(
            frozenset({make_all_of("abc", "bce"), make_all_of("abd", "bde")})
        ),
        "a(bc)+d": make_all_of("abc", "bcd"),
        "abc|x": MATCH_ALL,
        "(abc)*": MATCH_ALL,
        "ab[^c]": MATCH_ALL,
        r"abc\p{L}": MATCH_ALL,
        "ab[c[d]]": MATCH_ALL,
    }.items(),
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives(rng):
    def generate_pattern(depth):
        if not depth:
            return rng.choice(
                ["a", "B", "ab", "aBa", "[aB]", "[^a]", ".", "é", r"\b", "(?=a)", ""]
            )
        template = rng.choice(
            ["%s%s"] * 5 + ["(%s|%s)", "(%s)+%s", "%s(%s)?", "(%s)*%s", "(%s){2}%s"]
        )
        return template % (
            generate_pattern(depth - 1),
            generate_pattern(rng.randrange(depth)),
        )

    texts = [
        "".join(rng.choices(["a", "B", "ab", "aBa", "é"], k=5)) for _ in range(150)
    ]
    for pattern in (generate_pattern(3) for _ in range(1500)):
        query = build_trigram_query(pattern)
        assert all(
            holds(query, text) for text in filter(re.compile(pattern).search, texts)
        ), pattern


def test_index_contains_every_trigram_of_long_texts(spark, rng):
    texts = {
        i: "".join(rng.choices("abcdefghijKLMNOPé", k=3000)) for i in (-1, 0, 63, 64)
    }
    postings = build_trigram_index(
        documents(spark, [*texts.items(), (5, "ab"), (6, None)])
    ).collect()
    indexed = {
        (gram, 64 * block + bit)
        for gram, block, bitmap in postings
        for bit in range(64)
        if bitmap >> bit & 1
    }
    normalized = {
        doc_id: text.lower().replace("é", "?") for doc_id, text in texts.items()
    }
    assert indexed == {
        (text[pos : pos + 3], i)
        for i, text in normalized.items()
        for pos in range(2998)
    }


def test_candidates_contain_all_required_trigrams(spark):
    index = build_trigram_index(
        documents(spark, [(0, "aki"), (1, "kia Aki"), (2, "token"), (64, "kia")])
    )
    candidates_df = find_candidate_blocks(
        index, [build_trigram_query("AKIA"), build_trigram_query("token|secret")]
    )
    assert candidates_df.collect() == [(0, [0b010, 0b100])]


def test_find_secrets_matches_brute_force(either_plan, rng):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
    ]
    fragments += [
        "abcd",
        "12345678",
        "AKIA",
        "ZZ99",
        "😀",
        "İ",
        ACCESS_KEY,
        HEX_KEY,
        HEX_KEY[1:],
    ]
    rows = [
        (n // 2, "".join(rng.choices(fragments, k=rng.randrange(16))))
        for n in range(20, 3000)
    ]
    rows += [*make_edge_case_rows(), (None, ACCESS_KEY), (4, "token=token = abcdefgh")]
    rows += [(9, f"é {HEX_KEY} " * 5000)]
    findings = find_secrets(documents(either_plan, rows), BASE_RULES).collect()
    actual = [(doc_id, list(map(tuple, spans))) for doc_id, spans in findings]
    assert sorted(actual, key=repr) == sorted(
        ((i, find_base_secrets(t)) for i, t in rows), key=repr
    )


def test_detects_known_credential_formats_with_materialized_index(spark):
    marker = "-----%s EC PRIVATE KEY-----"
    texts = {
        "pem": f"{marker % 'BEGIN'}\nbm90IGEga2V5\n{marker % 'END'}",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "0-" * 6,
        "jwt": ".".join(["eyJ" + "z" * 9] * 3),
    }
    docs = documents(
        spark, [(doc_id, f"é {text} x") for doc_id, text in enumerate(texts.values())]
    )
    findings_df = find_secrets(docs, index=materialize(build_trigram_index(docs)))
    expected = [[(kind, 2, 2 + len(text))] for kind, text in texts.items()]
    assert [spans for _, spans in collect_sorted_rows(findings_df)] == expected


def test_redacts_entire_private_key_regardless_of_formatting(spark):
    # These keys are fake test data.
    begin, end = (
        f"-----{boundary} RSA PRIVATE KEY-----" for boundary in ("BEGIN", "END")
    )
    line = "QUJD" * 16
    keys = [
        rf"{begin}\n{line}\nQQ==\n{end}",
        f'{begin}\\n" +\n  "{line}\\n" +\n  "{end}',
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: AES-128-CBC,0A1B\r\n\r\n{line}\r\n{end}",
        f"{begin}\n\n{line}\n{end}".replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"),
        f"{begin}{'a-' * 100_000}\n{end}",
        begin + f"\n{line}\\n{line}" * 10_000,
        begin,
    ]
    docs = documents(
        spark, [(n, f"Use {key} or {key} here.") for n, key in enumerate(keys)]
    )
    expected = [("Use [REDACTED] or [REDACTED] here.",)] * len(keys)
    assert collect_sorted_rows(redact_secrets(docs), "text") == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_input = {
        f"😀 token={HEX_KEY}.x{HEX_KEY}x é {ACCESS_KEY}\ufeff": "😀 * é *\ufeff",
        f"\ufeff{HEX_KEY}{ACCESS_KEY}": "\ufeff**",
    }
    input_df = documents(
        spark, [*make_edge_case_rows(), *enumerate(expected_by_input, 20)]
    )
    expected_df = documents(
        spark, [*make_edge_case_rows(), *enumerate(expected_by_input.values(), 20)]
    )
    redacted_df = redact_secrets(input_df, placeholder="*")
    assert redacted_df.columns == expected_df.columns and collect_sorted_rows(
        redacted_df
    ) == collect_sorted_rows(expected_df)


def test_scan_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    docs = documents(spark, [(1, ACCESS_KEY)])
    for df in (build_trigram_index(docs), find_secrets(docs), redact_secrets(docs)):
        df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert find_secrets(documents(spark, [])).collect() == []


def test_secret_findings_match_brute_force_on_provided_dataset(spark):
    expected = []
    for doc_id, text in read_test_rows("documents", "doc_id", "text"):
        spans = find_base_secrets(text)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(secret_findings(spark, get_test_data_dir()).collect(), expected)
