"""Small synthetic corpora for the tests."""

import re

from ladle.sources.tables import create_literal_table
from tests.support import collect_tuples

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    "Straße İstanbul ΟΔΟΣ ǅ é K ſ",
    "no break em　wide\x85next\x1c\x00nul",
    "👩‍👩‍👧 漢字かな。交じり文、です 𝒳",
    "x" * 30_000,
    "la " * 5000,
]


def create_df(spark, rows, schema="doc_id long, text string"):
    return create_literal_table(spark, rows, schema).repartition(3)


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = collect_tuples(df.select("doc_id", *columns))
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_words(rng, count):
    syllables = [
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ré",
        "sa",
        "tö",
        "vi",
        "zu",
        "dra",
        "pho",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng, n_words):
    words = generate_words(rng, n_words)
    sentences = []
    while words:
        length = rng.randint(6, 16)
        sentences.append(" ".join(words[:length]).capitalize() + ".")
        words = words[length:]
    return " ".join(sentences)


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_lowercase_words(text):
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return WORD.findall((text or "").encode().lower().decode())
