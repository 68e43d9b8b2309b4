"""Synthetic text data and helpers for the corpus tests."""

import random

import pyarrow as pa

from delaycast.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "doc",
    "words",
    "score",
    "label",
    "size",
    "block",
    "matches",
    "serial",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic pseudo-words with little overlap between seeds."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "!!! ???",
    "ÉCOLE école 😀    a\x00b İ ß",
    "z" * 30_000,
    "la " * 3_000,
    generate_text(99, 45_000),
]


def documents(spark, rows):
    """Create a document DataFrame with extra columns that collide with internal column names."""
    df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 50, generate_text(50, 30))] * 2,
        (first_id + 51, generate_text(51, 30)),
        (first_id + 51, generate_text(52, 30)),
        (None, generate_text(53, 30)),
        (None, generate_text(54, 30)),
    ]


def to_arrow_strings(texts) -> pa.Array:
    """Convert texts to the Arrow array a task receives, replacing nulls with empty strings."""
    return pa.array([text or "" for text in texts], pa.string())


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
