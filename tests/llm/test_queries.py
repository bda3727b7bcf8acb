"""Test the built-in corpus queries against their reference SQL and check page coverage."""

from __future__ import annotations

import duckdb
import pytest
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, words
from tripmart.llm import queries
from tripmart.queries.listing import get_reference_sql
from tripmart.sources.schemas import create_summary_df


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_documents,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create(name)
        assert_same_rows(
            query(spark, small_dir),
            connection.sql(get_reference_sql(query)).to_arrow_table(),
        )


def test_page_queries_cover_all_pages_and_match_declared_language(spark, small_dir):
    page_count = queries.read_table(spark, small_dir, "pages").count()
    assert (
        queries.page_main_texts(spark, small_dir).filter("n_chars > 0").count()
        == page_count
    )
    assert queries.url_verdicts(spark, small_dir).count() == page_count
    page_languages_df = queries.text_languages(spark, small_dir).filter(
        "page_id IS NOT NULL"
    )
    assert page_languages_df.filter("language = declared").count() > 0.95 * page_count


def write_inputs(spark, data_dir, docs_df, *item_texts) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_summary_df(
        spark, enumerate(item_texts), "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)
