"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

from ladle.llm import jobs
from ladle.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, create_df

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_base_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "toKen",
        " = ",
        ":",
        "'",
        "AKIA",
        "Q7X2",
        "0a1b2c3d4e5f6789",
    ]
    parts += ["0a1b2c3d4e5f6789", "é😀", " ", "\n", "secret=short "]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + EDGE_CASE_TEXTS
    docs_df = create_df(
        spark,
        [(n, text, None) for n, text in enumerate(texts)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    for doc_id, findings in collect_by_doc_id(find_secrets(docs_df), "secrets").items():
        assert [(x["kind"], x["start"], x["end"]) for x in findings] == find_base_spans(
            texts[doc_id]
        )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [(n, "password=Tut0rialValue9", f"owner{n}") for n in range(4)]
    rows += [(10 + n, f"copy {n}: password=Zq81LmX4vB7k", "owner0") for n in range(6)]
    rows += [(20, "password=xxxxxxxxxx", None)]
    findings = collect_by_doc_id(
        find_secrets(create_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)), "secrets"
    )
    verdicts = {
        n: (x["verdict"], x["n_owners"], x["n_repositories"])
        for n, (x,) in findings.items()
    }
    assert verdicts[0] == ("example", 4, 4)
    assert verdicts[10] == ("live", 1, 6)
    assert verdicts[20] == ("placeholder", 1, 1)


def test_additional_secret_kinds_are_reported_only_when_classified_as_live(spark):
    rows = [
        (n, "see db://admin:Tut0rialValue9@host.example", f"owner{n}") for n in range(3)
    ]
    rows += [(9, "see db://admin:Zq81LmX4vB7k@host.example", "owner0")]
    findings = collect_by_doc_id(
        find_secrets(create_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)), "secrets"
    )
    spans = {
        n: [(x["kind"], x["start"], x["end"]) for x in findings[n]] for n in findings
    }
    assert spans == {0: [], 1: [], 2: [], 9: [("url_login", 15, 27)]}


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = {}
    for doc_id, text in sample_documents:
        spans = find_base_spans(text, whole_matches=True)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
    result_df = jobs.secret_findings(spark, sample_dir)
    assert (
        collect_by_doc_id(result_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_job_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        'é token = "' + "0a" * 16 + '"',
        "AKIAQ7X2Q7X2TOKEN=Zq81LmX4",
        "secret=short",
        None,
    ]
    docs_df = create_df(
        spark,
        [(n, text, None) for n, text in enumerate(texts)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    serialised_spans = ["assign:2:43,hex:11:43", "access:0:17,assign:12:26", "", ""]
    expected = {
        n: (x, hashlib.sha256(x.encode()).hexdigest())
        for n, x in enumerate(serialised_spans)
    }
    assert (
        collect_by_doc_id(
            jobs.secret_findings(spark, str(tmp_path)), "spans", "base_sha256"
        )
        == expected
    )
