"""Test data builders for documents and pages. All texts and URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.schemas import create_summary_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row key id same owner kept others group host rule vector point count n_words n_removed
    removed spans item_ids n_tokens epoch position language quality component_id _0
    odd.name""".split()


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (IDs from 0) or (id, text[, lang[, source]]) tuples."""
    rows = []
    for doc_id, entry in enumerate(texts):
        entry = entry if isinstance(entry, tuple) else (doc_id, entry)
        row = (*entry, *("en", "web")[len(entry) - 2 :])
        rows.append((*row, None if row[1] is None else len(row[1])))
    return create_summary_df(spark, rows, DOCUMENT_SCHEMA)


def pages(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    rows_with_ids = ((page_id, *row) for page_id, row in enumerate(rows))
    return create_summary_df(
        spark, rows_with_ids, "page_id long, url string, html string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def generate_text(
    rng: random.Random, count: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    """Generate sentences totalling `count` synthetic words, with a few frequent short words."""
    syllable_pool, sentences = syllables.split(), []
    while count > 0:
        length = min(count, rng.randint(5, 14))
        tokens = [
            "".join(rng.choices(syllable_pool, k=rng.choice([1, 2, 3, 3, 4])))
            for _ in range(length)
        ]
        sentences.append(
            " ".join(tokens).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        count -= length
    return "".join(sentences).strip()
