"""Jobs against equivalent DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb
import pytest

from sitelens.plans import documents, ingest, requests, risk_register, risk_text, schedules, search

CASES = [
    (risk_text.risk_sentences, risk_text.RISK_SENTENCES_SQL),
    (risk_text.risk_word_graph, risk_text.RISK_WORD_GRAPH_SQL),
    (risk_text.word_graph_view, risk_text.WORD_GRAPH_VIEW_SQL),
    (risk_text.word_node_ranking, risk_text.WORD_NODE_RANKING_SQL),
    (risk_text.word_vocabulary, risk_text.WORD_VOCABULARY_SQL),
    (risk_text.top_terms_by_region, risk_text.TOP_TERMS_BY_REGION_SQL),
    (risk_text.risk_null_profile, risk_text.RISK_NULL_PROFILE_SQL),
    (risk_register.drop_rare_categories_job, risk_register.DROP_RARE_CATEGORIES_SQL),
    (risk_register.category_value_counts, risk_register.CATEGORY_VALUE_COUNTS_SQL),
    (risk_register.risk_rating_by_region_category, risk_register.RISK_RATING_BY_REGION_CATEGORY_SQL),
    (risk_register.duplicate_risk_texts, risk_register.DUPLICATE_RISK_TEXTS_SQL),
    (risk_register.latest_risk_versions, risk_register.LATEST_RISK_VERSIONS_SQL),
    (risk_register.risk_cleaning_report, risk_register.RISK_CLEANING_REPORT_SQL),
    (ingest.rest_catalog_tables, ingest.REST_CATALOG_TABLES_SQL),
    (ingest.cost_sheet_typed, ingest.COST_SHEET_TYPED_SQL),
    (ingest.csv_to_sql_strings, ingest.CSV_TO_SQL_STRINGS_SQL),
    (ingest.board_field_type_profile, ingest.BOARD_FIELD_TYPE_PROFILE_SQL),
    (ingest.board_backup, ingest.BOARD_BACKUP_SQL),
    (documents.document_type_counts, documents.DOCUMENT_TYPE_COUNTS_SQL),
    (search.sentence_search_cosine, search.SENTENCE_SEARCH_COSINE_SQL),
    (search.sentence_search_dot, search.SENTENCE_SEARCH_DOT_SQL),
    (search.top_k_similar_sentences, search.TOP_K_SIMILAR_SENTENCES_SQL),
    (search.sentence_scores_per_document, search.SENTENCE_SCORES_PER_DOCUMENT_SQL),
    (schedules.xer_latest_exports, schedules.XER_LATEST_EXPORTS_SQL),
    (schedules.outline_date_quality, schedules.OUTLINE_DATE_QUALITY_SQL),
    (ingest.rest_fetch_failures, ingest.REST_FETCH_FAILURES_SQL),
    (documents.document_title_cleaning, documents.DOCUMENT_TITLE_CLEANING_SQL),
    (documents.title_terms_by_type, documents.TITLE_TERMS_BY_TYPE_SQL),
]


def _cell(v):
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in glob.glob(f"{sf001}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_equivalent_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    cols = df.columns
    got = collections.Counter(tuple(_cell(r[c]) for c in cols) for r in df.toArrow().to_pylist())
    rel = duck.sql(sql)
    assert [d[0] for d in rel.description] == cols
    want = collections.Counter(tuple(_cell(r[c]) for c in cols) for r in rel.to_arrow_table().to_pylist())
    assert got == want


def test_hourly_volume_batch_equals_sql(spark, sf001, duck):
    from sitelens.sources.tables import read_table
    from sitelens.streaming.requests import hourly_volume

    df = hourly_volume(read_table(spark, sf001, "score_requests"))
    got = collections.Counter(tuple(_cell(v) for v in r.values()) for r in df.toArrow().to_pylist())
    want = collections.Counter(tuple(_cell(v) for v in r.values()) for r in duck.sql(requests.REQUEST_VOLUME_PER_HOUR_SQL).to_arrow_table().to_pylist())
    assert got == want
