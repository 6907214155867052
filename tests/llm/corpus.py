"""Small synthetic test corpora and reference implementations of the tokenization rules."""

import re
import zlib
from collections import Counter

from tests.support import create_df

LONG_TEXT = "\n".join(
    " ".join(f"w{(line * 7919 + n * n) % 50_021}" for n in range(60))
    for line in range(1500)
)
REPEATED_TEXT = "\n".join(
    " ".join(f"line{line}word{word}" for word in range(30)) for line in range(4)
)

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    *"score kept n_words size rate copy row document place node words shingle utility removed_lines".split(),
    *"may_match _salt weight rank Target".split(),
    "odd.name",
]
EDGE_CASE_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
)
EDGE_CASE_ROWS = [
    (doc_id, text, lang, source, len(text) if text else None, *CLASHING_COLUMNS)
    for doc_id, text, lang, source in [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\n \x0b\x0c\r", "de", None),
        (4, "12 + 34 = 46 — \U0001f600", "en", "b"),
        (5, LONG_TEXT, "en", "b"),
        (6, REPEATED_TEXT, "en", "a"),
        (6, REPEATED_TEXT, "en", "a"),
        (7, REPEATED_TEXT, None, ""),
        (None, REPEATED_TEXT, "en", None),
        (8, "Überall GRÜNE Straßen und \x00 İ K", "de", "b"),
        (8, "die andere Straße unter gleicher Nummer", "de", "b"),
        (9, "x" * 200_000, None, "a"),
        (None, None, None, None),
    ]
]


def create_documents_df(spark, texts):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return create_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def collect_checked_edge_case_rows(result_df):
    """Collect rows by ID, asserting that no edge-case row was dropped or duplicated and its last column is preserved."""
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert Counter((row.doc_id, row["odd.name"]) for row in rows) == Counter(
        (row[0], row[-1]) for row in EDGE_CASE_ROWS
    )
    return {row.doc_id: row for row in rows if row.doc_id is not None or row.lang}


def generate_random_words(rng, num_words, alphabet="abcdefghijklmnop"):
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(3, 9))) for _ in range(num_words)
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def blank_separated(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds
