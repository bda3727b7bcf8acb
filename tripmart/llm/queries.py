"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The `*_SQL` constants are naive DuckDB reference implementations that verify results independently.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_benchmark_overlap
from tripmart.llm.expressions import extract_host, split_words
from tripmart.llm.extraction import extract_main_text
from tripmart.llm.jaccard import jaccard_groups
from tripmart.llm.language import (
    identify_languages,
    extract_markup_language,
    train_language_model,
)
from tripmart.llm.mixing import mix_sources
from tripmart.llm.outliers import reject_outliers
from tripmart.llm.substrings import remove_repeated_passages
from tripmart.llm.token_counts import Vocabulary, count_tokens, length_histogram
from tripmart.llm.url_filters import ALLOW, BLOCK, filter_urls
from tripmart.llm.weak_labels import score_quality, train_quality_scorer
from tripmart.sources.files import Location

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and report what each context limit would retain."""
    documents = read_table(spark, data_dir, "documents")
    return length_histogram(
        count_tokens(documents, Vocabulary.read(VOCABULARY_FILE), keep=[])
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words and which items each document shares with the benchmark."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and of each page's main text.

    The model is trained on the documents. Documents are keyed by `doc_id` and use `lang` as their
    declared language and `source` as their host. Pages are keyed by `page_id` and take these hints
    from their HTML and URL.
    """
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    hint_cols = {
        "declared": extract_markup_language("html"),
        "host": extract_host("url"),
    }
    articles = extract_main_text(pages.withColumns(hint_cols), ["page_id", *hint_cols])
    texts = documents.selectExpr("doc_id", "text", "lang AS declared", "source AS host")
    return identify_languages(
        texts.unionByName(articles, allowMissingColumns=True),
        train_language_model(documents),
        keep=["doc_id", "page_id", "declared"],
        declared="declared",
        host="host",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using 5-word shingles and Jaccard >= 0.75."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the unlabelled corpus."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, train_quality_scorer(documents))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers by language and source."""
    return reject_outliers(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_capitals", "distance"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of each remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", digest
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to host trust and distrust scores."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus, with temperature-smoothed source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


_LOWER_CASE_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), wanted AS (
    SELECT item_id,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), present AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS word
    FROM present JOIN wanted USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS run
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([md5(array_to_string(words[i:i + 49], ' '))
                   FOR i IN range(1, len(words) - 48)]) AS run
    FROM docs
), cut AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN cut USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
