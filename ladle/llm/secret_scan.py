"""Scan texts for credentials, and distinguish live ones from examples by their number of owners.

A key copied from a tutorial appears in the repositories of many owners, whereas a leaked key has a
single owner, however many of their repositories contain it. Only candidate hashes are aggregated.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ladle.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    make_chunked_arrow_udf,
    document_key,
    store,
)
from ladle.operators.joins import join_to_aggregate


class SecretPattern(NamedTuple):
    """A regex whose ``value`` group is a candidate if it has at least ``shortest`` characters."""

    name: str
    pattern: str
    shortest: int


# Matches of these patterns are always reported, with their verdict.
BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)
# Matches of these patterns are reported only if the verdict is "live".
EXTRA_SECRET_PATTERNS = (
    SecretPattern(
        "vendor",
        r"\b(?P<value>(?:gh[oprsu]_|glpat-|xox[abprs]-|sk[_-]|AIza)[\w-]+)",
        24,
    ),
    SecretPattern("bearer", r"\b[Bb]earer\x20(?P<value>[\w.~+/-]+=*)", 20),
    SecretPattern("url_login", r"://[^\s/:@]+:(?P<value>[^\s/@]+)@", 8),
    SecretPattern(
        "private_key",
        r"PRIVATE KEY-----\s+(?P<value>[A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)",
        64,
    ),
)
SECRET_PATTERNS = BASE_SECRET_PATTERNS + EXTRA_SECRET_PATTERNS

_CANDIDATES_SCHEMA = (
    "array<struct<start:int,kind_rank:int,end:int,match_start:int,"
    "fingerprint:binary,entropy:double>>"
)


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    min_entropy: float = 2.5,
) -> DataFrame:
    """Add ``secrets``: each text's findings, sorted by start, then in ``SECRET_PATTERNS`` order.

    A finding has its ``kind``, the ``start`` and exclusive ``end`` of the value in code points,
    the value's corpus-wide ``n_owners`` and ``n_repositories``, and a ``verdict``: "example" with
    at least ``example_owners`` owners, else "placeholder" below ``min_entropy`` bits per
    character, else "live". ``owner`` and ``repository`` name columns of ``docs``; null counts as
    one owner or repository. A null or empty text has no findings. The range from ``match_start``
    to ``start`` covers the matched prefix, such as ``password=``.
    """
    scanned = docs.select(
        *document_key(),
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        make_chunked_arrow_udf(_scan_texts, _CANDIDATES_SCHEMA)("text").alias(
            "candidates"
        ),
    )
    candidates = store(
        scanned.select(
            *DOCUMENT_KEY_COLUMNS, "owner", "repository", inline("candidates")
        )
    )
    # Aggregate in stages to avoid skew from values shared by many owners.
    ownership = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("entropy") < min_entropy, "placeholder")
        .otherwise("live")
    )
    kind = lit([rule.name for rule in SECRET_PATTERNS])[col("kind_rank")]
    findings = (
        join_to_aggregate(candidates, ownership, "fingerprint")
        .withColumns({"verdict": verdict, "kind": kind})
        .filter(
            (col("kind_rank") < len(BASE_SECRET_PATTERNS)) | (col("verdict") == "live")
        )
    )
    finding = struct(
        "start",
        "kind_rank",
        "end",
        "kind",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(collect_set(finding))
    secrets = transform(sorted_findings, lambda x: x.dropFields("kind_rank"))
    annotated = attach(
        docs,
        findings.groupBy(DOCUMENT_KEY_COLUMNS).agg(secrets.alias("secrets")),
        "secrets",
    )
    return annotated.withColumn("secrets", coalesce("secrets", array()))


def _scan_texts(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for pattern_index, rule in enumerate(SECRET_PATTERNS):
        # Prefilter with Arrow, which skips the many non-matching texts much faster than ``re``.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            candidates[row].extend(_find_candidates(texts[row].as_py(), pattern_index))
    fields = dict.fromkeys(["start", "kind_rank", "end", "match_start"], pa.int32())
    candidate_type = pa.struct(
        {**fields, "fingerprint": pa.binary(), "entropy": pa.float64()}
    )
    return pa.array(candidates, pa.list_(candidate_type))


def _find_candidates(text: str, pattern_index: int) -> Iterator[tuple]:
    for match in re.finditer(SECRET_PATTERNS[pattern_index].pattern, text, re.ASCII):
        if len(value := match["value"]) >= SECRET_PATTERNS[pattern_index].shortest:
            probabilities = [count / len(value) for count in Counter(value).values()]
            entropy = -sum(p * math.log2(p) for p in probabilities)
            start, end = match.span("value")
            yield start, pattern_index, end, match.start(), hashlib.sha256(
                value.encode()
            ).digest(), entropy
