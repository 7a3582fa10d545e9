"""Test the secret scan against a plain regex and entropy reference implementation. All credentials here are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from vetload.llm.queries import secret_findings
from vetload.llm.secret_scan import (
    ALLOW_LIST,
    ENTROPY_RULES,
    find_secrets,
    redact_secrets,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "q7Zp0XvB3mKs9LdT1wYh5RjC8nFg"


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def reference_secrets(text: str) -> list[tuple]:
    findings = []
    for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items():
        findings += [
            (kind, *match.span(group), None)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
    for rule in ENTROPY_RULES:
        for run in re.finditer(f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", text):
            if len(run[0]) > rule.longest:
                continue
            max_entropy = max(
                entropy(run[0][i : i + rule.window])
                for i in range(len(run[0]) - rule.window + 1)
            )
            if round(max_entropy, 9) >= rule.bits and not any(
                re.search(allowed, run[0]) for allowed in ALLOW_LIST
            ):
                findings.append((rule.kind, *run.span(), pytest.approx(max_entropy)))
    return sorted(findings, key=lambda finding: finding[1])


def scan_texts(spark, texts, **options) -> list[list[tuple]]:
    rows = find_secrets(corpus(spark, texts), **options).orderBy("doc_id").collect()
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def test_findings_match_reference_implementation(spark):
    rng = random.Random(3)
    alphabets = (
        "0123456789abcdef",
        string.ascii_uppercase + "2345",
        string.ascii_letters + string.digits + "+/",
        "ab",
    )
    literals = (
        "token",
        "Secret",
        "API_KEY",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        " ",
        "😀",
        "é",
        "\n",
    )

    def random_fragment() -> str:
        return rng.choice(
            [
                *literals,
                *(
                    "".join(rng.choices(alphabet, k=rng.randint(8, 45)))
                    for alphabet in alphabets
                ),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random_fragment() for _ in range(count))
            for count in [30] * 150 + [4000]
        ),
    ]
    assert scan_texts(spark, texts) == [reference_secrets(text or "") for text in texts]


def test_offsets_count_code_points_and_ties_follow_rule_order(spark):
    (findings,) = scan_texts(spark, ["😀é Token = 'aaaabbbbccccdddd'"])
    assert findings == [("assign", 12, 28, None), ("hex", 12, 28, None)]


def test_match_below_min_length_still_consumes_input(spark):
    assert scan_texts(
        spark, ["token=secret: zzzzzzzzzzzzzzzz", "AKIA1234567890123"]
    ) == [[], []]


def test_report_spans_full_assignments_and_filters_by_value_length(spark, tmp_path):
    expected = {
        "😀é Token = 'aaaabbbbccccdddd'": (1, 0, 1, "assign:3:28,hex:12:28"),
        f"password: {'z' * 11} passwd={'z' * 12}": (1, 0, 0, "assign:22:41"),
        f"API_KEY=AKIA{'Z' * 14}": (1, 1, 0, "assign:0:26,access:8:26"),
        None: (0, 0, 0, ""),
    }
    corpus(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[1:] for row in sorted(secret_findings(spark, str(tmp_path)).collect())
    ] == [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "z" * 300 + RANDOM_KEY + "z" * 300
    assert entropy(padded) < 1
    assert [finding[:3] for finding in scan_texts(spark, [padded])[0]] == [
        ("entropy_base64", 0, len(padded))
    ]


@pytest.mark.parametrize(
    "alphabet, lengths",
    [
        (string.ascii_letters + string.digits + "+/", range(16, 24)),
        (string.ascii_lowercase + string.digits, (20, 24)),
    ],
    ids=["short", "lower case"],
)
def test_detects_standalone_random_keys(spark, alphabet, lengths):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for _ in range(200)
    ]
    findings_per_doc = scan_texts(spark, [f"use {key}== here" for key in keys])
    detected = Counter(
        len(key)
        for key, findings in zip(keys, findings_per_doc)
        if (4, 4 + len(key)) in [f[1:3] for f in findings]
    )
    assert all(detected[length] >= 185 for length in lengths)


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    benign_text = (
        "ThisQuickBrownFoxJumpsOverLazyDogs src/main/java/org/quickly/Vexing_2"
    )
    benign_text += " 3f2b8c1e-9d47-4a60-b5e3-7c0a1d96f284"
    assert scan_texts(spark, [benign_text, prose(random.Random(4), 50_000)]) == [[], []]
    assert scan_texts(spark, [benign_text], allow_list=()) != [[]]
    assert scan_texts(spark, [f"token={RANDOM_KEY}"], allow_list=["^q7"]) == [
        [("assign", 6, 34, None)]
    ]


def test_very_long_runs_do_not_overflow_regex_engine(spark):
    assert scan_texts(spark, ["Xy_" * 10_000]) == [[]]


def test_redaction_merges_overlapping_findings(spark):
    texts = [f"😀 token={RANDOM_KEY} and 00ff00ff00ff00ff", RANDOM_KEY, "clean", None]
    redacted_df = (
        find_secrets(corpus(spark, texts))
        .orderBy("doc_id")
        .select(redact_secrets(F.col("text"), F.col("secrets"), "#"))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "😀 token=# and #",
        "#",
        "clean",
        None,
    ]


def test_handles_edge_case_tables_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", [(None, RANDOM_KEY)] * 2),
        "Secrets",
        "start",
    )
    result_df = find_secrets(docs)
    assert result_df.columns == ["doc_id", "text", "start", "row", "a.b `c`", "secrets"]
    assert [len(row.secrets) for row in result_df.collect()] == [1, 1]
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    assert find_secrets(corpus(spark, [])).collect() == []
