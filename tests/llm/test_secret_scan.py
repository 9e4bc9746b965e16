"""Tests for secret detection and redaction. All credentials are fake."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from joblake.llm import queries
from joblake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from joblake.llm.trigrams import MATCH_ALL, find_candidates, postings, trigram_query
from tests.llm.brute_force import base_secrets
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    sha256,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)

HEX_TOKEN = "0123456789abcdef" * 2


def matches_query(text, query):
    results = (
        part in text.lower() if isinstance(part, str) else matches_query(text, part)
        for part in query.parts
    )
    return all(results) if query.needs_all else any(results)


regex_patterns = st.recursive(
    st.sampled_from(
        ["a", "bc", "abC", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
        ),
    ),
    max_leaves=7,
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    regex_patterns,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "bc", "abC", "é", " "]), max_size=9).map(
            "".join
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    assert all(
        matches_query(match[0], query)
        for text in texts
        for match in re.finditer(pattern, text)
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert all(
        trigram_query(pattern) == MATCH_ALL
        for pattern in ("abc|.", "(abc)*", r"abc\p{L}", "[a[b]]cd")
    )


def test_full_trigram_index_prunes_candidates_without_changing_results(spark):
    docs_df = make_documents(
        spark,
        enumerate(
            ["TOKEN=abcdefg", "a token of thanks", "taken to Kent", "AKIA" + "B" * 16],
            1,
        ),
    )
    candidates_df = find_candidates(
        postings(docs_df),
        {rule.kind: trigram_query(rule.pattern) for rule in BASE_RULES[:2]},
    )
    assert dict(candidates_df.select("doc_order", "names").collect()) == {
        1: ["assign"],
        2: ["assign"],
        4: ["access"],
    }
    assert sorted_tuples(
        find_secrets(docs_df, index=postings(docs_df)).collect()
    ) == sorted_tuples(find_secrets(docs_df).collect())
    assert (
        find_secrets(docs_df, [Rule("shouting", "[A-Z]{5,}")])
        .filter("size(secrets) = 1")
        .count()
        == 2
    )


def test_base_rule_findings_match_brute_force_on_edge_cases(spark):
    texts = [
        None,
        "",
        HEX_TOKEN,
        HEX_TOKEN[:23],
        f'😀İ Api_Key\' : "{HEX_TOKEN}" é {HEX_TOKEN}x{HEX_TOKEN}',
        "token=token: abcdefg",
        "passwd=12345",
    ]
    texts += [
        "AKIA" + "A" * 15,
        "xAKIAAKIA" + "0" * 24,
        "ſecret=abcdef toKen=abcdef",
        f"é secret={HEX_TOKEN} " * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "password: hunter22"),
        (2, HEX_TOKEN),
        (2, "another text"),
    ]
    result = find_secrets(with_clashing_columns(make_documents(spark, rows))).collect()

    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(
        rows
    ) and clashing_columns_preserved(result)
    assert all([*map(tuple, row.secrets)] == base_secrets(row.text) for row in result)


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "google": "AIza" + "x" * 35,
        "stripe": "sk_live_" + "x" * 16,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Bearer " + "x" * 20,
        "url_login": "://someone:madeup@",
    }
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"see {secret} here")
            for doc_id, secret in enumerate(examples.values())
        ],
    )
    actual = [
        [*map(tuple, row.secrets)]
        for row in find_secrets(docs_df).orderBy("doc_id").collect()
    ]
    assert actual == [[(kind, 4, 4 + len(secret))] for kind, secret in examples.items()]


def test_redaction_merges_overlapping_matches(spark):
    cases = {
        None: None,
        "nothing here": "nothing here",
        HEX_TOKEN: "[SECRET]",
        f"😀 token={HEX_TOKEN}xyz, é {HEX_TOKEN}.": "😀 [SECRET], é [SECRET].",
        f"é {HEX_TOKEN} " * 20_000: "é [SECRET] " * 20_000,
    }
    docs_df = with_clashing_columns(make_documents(spark, list(enumerate(cases))))
    result = sorted(redact_secrets(docs_df).collect())
    assert [row.text for row in result] == list(
        cases.values()
    ) and clashing_columns_preserved(result)


def test_secret_scan_report_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        secrets = base_secrets(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in secrets
        )
        counts = (
            sum(kind == rule.kind for kind, _, _ in secrets) for rule in BASE_RULES
        )
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert sorted_tuples(
        queries.secret_scan(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
