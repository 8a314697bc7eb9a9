"""Test helpers for generating synthetic text and small document DataFrames."""

import random

import regex

from sensorlake.llm.queries import read_table
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouäé"]


def generate_words(seed, num_words: int) -> list[str]:
    """Generate synthetic words. Sequences from different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: list[str], seed, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions or deletions."""
    rng = random.Random(seed)
    edited_words = list(words)
    for new_word in generate_words(f"edits {seed}", num_edits):
        i = rng.randrange(len(edited_words))
        edited_words[i : i + 1] = rng.choice(
            [[new_word], [edited_words[i], new_word], []]
        )
    return edited_words


def plain_words(value: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (value or "").lower())


def documents(spark, texts, source="web"):
    """Create a documents DataFrame from texts (assigned IDs from 0) or from (doc_id, text[, source]) tuples."""
    rows = [
        (*row, source)[:3] if isinstance(row, tuple) else (i, row, source)
        for i, row in enumerate(texts)
    ]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, doc_text, "en", doc_source, len(doc_text or ""))
            for doc_id, doc_text, doc_source in rows
        ],
    )


def with_conflicting_columns(df, *column_names: str):
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def read_document_texts(spark, data_dir: str) -> dict[int, str]:
    return dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
