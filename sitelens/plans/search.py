"""Sentence-search jobs: the nearest risk-description sentence to each search phrase.

The similarity detector scores sentences by cosine distance; the image-text variant by unnormalised
dot product with long sentences excluded. Both use word-count vectors here, an offline encoder;
``sentence_search_encoder`` runs the same search with a pluggable embedding model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.search import (
    SearchInputs,
    best_by_cosine,
    best_by_dot,
    distances_per_document,
    search_sentences,
    top_k_by_cosine,
    with_sentence,
)
from sitelens.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> SearchInputs:
    reg = read_table(spark, tables_dir, "risk_register")
    phrases = read_table(spark, tables_dir, "search_phrases").select(F.col("phrase_id").alias("query_id"), "phrase")
    return SearchInputs(search_sentences(reg, "risk_description"), phrases, "phrase")



def sentence_search_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phrase, the sentence with the smallest cosine distance."""
    inp = _inputs(spark, tables_dir)
    best = best_by_cosine(inp)
    return with_sentence(inp, best).select(
        F.col("query_id").alias("phrase_id"), "entry_id", "sent_pos", "sentence", "distance"
    )


def sentence_search_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phrase, the sentence with the largest positive dot product."""
    inp = _inputs(spark, tables_dir)
    best = best_by_dot(inp)
    return with_sentence(inp, best).select(
        F.col("query_id").alias("phrase_id"), "entry_id", "sent_pos", "sentence", "score"
    )


def top_k_similar_sentences(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k nearest sentences to each phrase, ranked."""
    t = top_k_by_cosine(_inputs(spark, tables_dir), k)
    return t.select(F.col("query_id").alias("phrase_id"), "rank", "entry_id", "sent_pos", "distance")


def sentence_scores_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every description's sentence distances to each phrase, in sentence order, and the best."""
    d = distances_per_document(_inputs(spark, tables_dir))
    return d.select(F.col("query_id").alias("phrase_id"), "entry_id", "distances", "best")


# Equivalent SQL (DuckDB): brute force over every (phrase, sentence) pair.
_SEARCH_CTE_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id) entry_id, risk_description FROM risk_register WHERE risk_description IS NOT NULL),
p AS (SELECT entry_id, list_filter(string_split(regexp_replace(risk_description, '([.!?])\\s+', '\\1' || chr(1), 'g'), chr(1)),
                                   lambda x: x <> '') AS parts FROM d),
s AS (SELECT entry_id, unnest(parts) AS sentence, unnest(generate_series(1, len(parts)))::INT AS sent_pos FROM p),
sw AS (SELECT entry_id, sent_pos, w, count(*) AS c FROM
        (SELECT entry_id, sent_pos, unnest(regexp_extract_all(lower(sentence), '[\\p{L}\\p{Nd}]+')) AS w FROM s) GROUP BY ALL),
ss AS (SELECT s.entry_id, s.sent_pos, coalesce(sum(c * c), 0) AS ss FROM s LEFT JOIN sw USING (entry_id, sent_pos) GROUP BY ALL),
qw AS (SELECT phrase_id, w, count(*) AS c FROM
        (SELECT phrase_id, unnest(regexp_extract_all(lower(phrase), '[\\p{L}\\p{Nd}]+')) AS w FROM search_phrases) GROUP BY ALL),
qq AS (SELECT q.phrase_id, coalesce(sum(c * c), 0) AS qq FROM search_phrases q LEFT JOIN qw USING (phrase_id) GROUP BY ALL),
dots AS (SELECT phrase_id, entry_id, sent_pos, sum(sw.c * qw.c) AS dot FROM sw JOIN qw USING (w) GROUP BY ALL),
allp AS (SELECT phrase_id, entry_id, sent_pos, coalesce(dot, 0) AS dot,
                CASE WHEN qq = 0 OR ss = 0 THEN NULL ELSE 1 - coalesce(dot, 0) / sqrt(qq * ss) END AS distance
         FROM qq CROSS JOIN ss LEFT JOIN dots USING (phrase_id, entry_id, sent_pos))
"""

SENTENCE_SEARCH_COSINE_SQL = _SEARCH_CTE_SQL + """
SELECT phrase_id, entry_id, sent_pos, sentence, distance FROM (
  SELECT allp.*, row_number() OVER (PARTITION BY phrase_id ORDER BY round(distance, 12), entry_id, sent_pos) AS rn
  FROM allp WHERE distance IS NOT NULL) JOIN s USING (entry_id, sent_pos) WHERE rn = 1
"""

SENTENCE_SEARCH_DOT_SQL = _SEARCH_CTE_SQL + """
, scored AS (SELECT allp.phrase_id, allp.entry_id, allp.sent_pos, s.sentence,
                    CASE WHEN len(string_split(s.sentence, ' ')) >= 77 THEN -999.0 ELSE dot::DOUBLE END AS score
             FROM allp JOIN s USING (entry_id, sent_pos))
SELECT phrase_id, entry_id, sent_pos, sentence, score FROM (
  SELECT *, row_number() OVER (PARTITION BY phrase_id ORDER BY score DESC, entry_id, sent_pos) AS rn FROM scored)
WHERE rn = 1 AND score > 0
"""

TOP_K_SIMILAR_SENTENCES_SQL = _SEARCH_CTE_SQL + """
SELECT phrase_id, rn::INT AS rank, entry_id, sent_pos, distance FROM (
  SELECT allp.*, row_number() OVER (PARTITION BY phrase_id ORDER BY round(distance, 12), entry_id, sent_pos) AS rn
  FROM allp WHERE distance IS NOT NULL) WHERE rn <= 5
"""

SENTENCE_SCORES_PER_DOCUMENT_SQL = _SEARCH_CTE_SQL + """
SELECT phrase_id, entry_id, list(distance ORDER BY sent_pos) AS distances, min(distance) AS best
FROM allp GROUP BY phrase_id, entry_id
"""
