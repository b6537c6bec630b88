"""Ingest jobs: REST table exports, board-collection backups and cost-sheet loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.values import NUMBER_TEXT, parse_integer, parse_number
from sitelens.session import cut_lineage, run_folder
from sitelens.sources.collection import HOT_BOARD, board_items, field_type_profile, replace_backup
from sitelens.sources.records import record_cells
from sitelens.sources.rest import REST_TABLE, catalog_tables, fetch_failures, table_records, write_rest_tables
from sitelens.sources.sql import sql_strings_table, write_sql_strings
from sitelens.sources.tables import read_table, write_outputs

def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_bodies")


def rest_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table names each stored catalog response lists, in order."""
    return catalog_tables(_bodies(spark, tables_dir))


def rest_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed tables whose stored response is missing, failed or has no record array."""
    return fetch_failures(_bodies(spark, tables_dir))


def rest_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of every exported table: (catalog, table, record, column, value).

    Each table is written as a CSV to ``tables`` under ``out_dir``, a new run folder if not given, and the listed
    tables that could not be fetched to ``failures``.
    """
    bodies, folder = _bodies(spark, tables_dir), out_dir or run_folder(spark, "rest_tables")
    records = cut_lineage(table_records(bodies))
    write_rest_tables(records, f"{folder}/tables")
    write_outputs({"failures": fetch_failures(bodies)}, folder)
    return record_cells(records, REST_TABLE)


def fetch_rest_tables(spark: SparkSession, base_url: str, user: str | None = None, password: str | None = None,
                      delay: float = 0.1, max_concurrent: int = 4) -> DataFrame:
    """Fetch the catalog and every listed table from a live API into (url, fetched_at, status, body)."""
    from sitelens.sources.rest import RestTablesDataSource

    spark.dataSource.register(RestTablesDataSource)
    reader = spark.read.format("rest_tables").option("base_url", base_url).option("delay", str(delay)).option(
        "max_concurrent", str(max_concurrent)
    )
    if user is not None:
        reader = reader.option("user", user).option("password", password or "")
    return reader.load()


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "board_docs")


def board_snapshot(docs: DataFrame, board: str = HOT_BOARD) -> DataFrame:
    """The board's documents (by the body's boardId) with approved and cost_estimate coerced."""
    items = board_items(docs)
    return items.where(F.col("board") == F.lit(board)).select("doc_key", "title", "status", "approved", "cost_estimate")


def board_backup(spark: SparkSession, tables_dir: str, board: str = HOT_BOARD) -> DataFrame:
    """Snapshot one board and replace a backup collection (here a fresh one) with it."""
    return replace_backup(board_snapshot(_docs(spark, tables_dir), board), run_folder(spark, "board_backup"))


def board_field_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON value types of the flag and amount fields per board."""
    return field_type_profile(_docs(spark, tables_dir))


def _sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_sheet")


def csv_to_sql_strings(spark: SparkSession, tables_dir: str, drop: str = "stray_index") -> DataFrame:
    """The all-text table the SQL loader inserts. Writing needs a database URL, see ``load_sheet_to_sql``."""
    return sql_strings_table(_sheet(spark, tables_dir), [drop])


def load_sheet_to_sql(sheet: DataFrame, url: str, table: str, drop: str = "stray_index", properties: dict | None = None) -> None:
    """Create a SQL table of non-null text columns from the sheet and insert every row."""
    write_sql_strings(sql_strings_table(sheet, [drop]), url, table, properties)


def cost_sheet_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cost sheet: numbers parsed, direction normalised, count of bad cells."""
    s = _sheet(spark, tables_dir)
    cost_usd = parse_number(F.regexp_replace(F.col("cost_usd"), ",", ""))
    qty = parse_integer(F.col("qty"))
    cost_total = parse_number(F.col("cost_total"))
    d = F.lower(F.trim(F.col("in_out")))
    direction = F.when(d.isin("in", "out"), d)
    typed = s.select(
        parse_integer(F.col("row_no")).alias("row_no"),
        cost_usd.alias("cost_usd"), qty.alias("qty"), cost_total.alias("cost_total"), direction.alias("direction"),
    )
    bad = sum((F.col(c).isNull().cast("int") for c in ["cost_usd", "qty", "cost_total", "direction"]), F.lit(0))
    return typed.withColumn("bad_cells", bad.cast("int"))


REST_CATALOG_TABLES_SQL = """
SELECT url AS catalog_url, pos::INT AS pos, name FROM (
  SELECT url, unnest(regexp_extract_all(body, '"name":"([a-zA-Z0-9_]*)"', 1)) AS name,
         unnest(generate_series(1, len(regexp_extract_all(body, '"name":"([a-zA-Z0-9_]*)"', 1)))) AS pos
  FROM api_bodies WHERE suffix(url, 'odata/'))
"""

COST_SHEET_TYPED_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(row_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(row_no) AS BIGINT) END AS row_no,
         CASE WHEN regexp_full_match(trim(replace(cost_usd, ',', '')), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(replace(cost_usd, ',', '')) AS DOUBLE) END AS cost_usd,
         CASE WHEN regexp_full_match(trim(qty), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty) AS BIGINT) END AS qty,
         CASE WHEN regexp_full_match(trim(cost_total), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(cost_total) AS DOUBLE) END AS cost_total,
         CASE WHEN lower(trim(in_out)) IN ('in', 'out') THEN lower(trim(in_out)) END AS direction
  FROM cost_sheet)
SELECT *, ((cost_usd IS NULL)::INT + (qty IS NULL)::INT + (cost_total IS NULL)::INT + (direction IS NULL)::INT)::INT AS bad_cells FROM t
"""

CSV_TO_SQL_STRINGS_SQL = """
SELECT """ + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NA', 'N/A', 'null', 'None') THEN 'None' ELSE {c} END AS {c}"
    for c in ["row_no", "item_name", "cost_usd", "in_out", "cost_total", "qty", "remarks"]
) + " FROM cost_sheet\n"

_BOARD_DOCS_CTE_SQL = """
WITH d AS (SELECT doc_key, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM board_docs)
"""

_JSON_KIND_SQL = """CASE WHEN {v} IS NULL THEN 'missing' ELSE CASE json_type({v})
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer'
  WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
  WHEN 'ARRAY' THEN 'array' END END"""

BOARD_FIELD_TYPE_PROFILE_SQL = _BOARD_DOCS_CTE_SQL + """
, f AS (SELECT j->>'$.boardId' AS board, 'approved' AS field, j->'$.approved' AS v FROM d
        UNION ALL SELECT j->>'$.boardId', 'cost_estimate', j->'$.cost_estimate' FROM d)
SELECT board, field, """ + _JSON_KIND_SQL.format(v="v") + """ AS json_type, count(*)::BIGINT AS n FROM f GROUP BY 1, 2, 3
"""

BOARD_BACKUP_SQL = _BOARD_DOCS_CTE_SQL + """
, f AS (SELECT doc_key, j, """ + _JSON_KIND_SQL.format(v="(j->'$.approved')") + """ AS ka,
               """ + _JSON_KIND_SQL.format(v="(j->'$.cost_estimate')") + """ AS kc FROM d)
SELECT doc_key, j->>'$.title' AS title, j->>'$.status' AS status,
  CASE WHEN ka = 'boolean' THEN (j->>'$.approved')::BOOLEAN
       WHEN ka IN ('integer', 'decimal') THEN (j->>'$.approved')::DOUBLE = 1 ELSE false END AS approved,
  CASE WHEN kc IN ('integer', 'decimal') THEN (j->>'$.cost_estimate')::DOUBLE
       WHEN kc = 'string' AND regexp_full_match(trim(j->>'$.cost_estimate'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(j->>'$.cost_estimate') AS DOUBLE) ELSE 0 END AS cost_estimate
FROM f WHERE j->>'$.boardId' = 'BRD-000000'
"""

REST_FETCH_FAILURES_SQL = """
WITH cat AS (""" + REST_CATALOG_TABLES_SQL + """),
resp AS (SELECT url, status, body FROM api_bodies),
j AS (
  SELECT c.catalog_url, c.name,
         CASE WHEN r.url IS NULL THEN 'missing' WHEN r.status <> 200 THEN 'status'
              WHEN NOT coalesce(json_valid(r.body) AND json_type(r.body::JSON) = 'OBJECT'
                                AND json_type(r.body::JSON, '$.value') = 'ARRAY', false) THEN 'no_value' END AS reason
  FROM cat c LEFT JOIN resp r ON r.url = c.catalog_url || c.name || '/')
SELECT DISTINCT catalog_url, name, reason FROM j WHERE reason IS NOT NULL
"""
