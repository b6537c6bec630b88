"""Risk-register jobs: cleaning for training, profiles, current versions, duplicates, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import clean_key, normalize_whitespace, words
from sitelens.functions.values import nan_to_null
from sitelens.operators.clean import drop_incomplete, drop_rare_categories, holdout_flag
from sitelens.operators.profile import shape_report, value_counts
from sitelens.operators.similarity import similar_pairs
from sitelens.session import run_folder
from sitelens.sources.sheets import read_utf16_sheet, write_utf16_sheet
from sitelens.sources.standing import latest_snapshot, read_snapshot, write_snapshot
from sitelens.sources.tables import read_table

CATEGORY_COLS = ["region", "risk_category", "stakeholder", "risk_type"]
TEXT_COLS = ["risk_description", "risk_driver", "risk_impact"]
LABEL_COL = "risk_rating"
TRAINING_COLS = CATEGORY_COLS + TEXT_COLS + [LABEL_COL]


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_register")


def clean_training_rows(df: DataFrame, tol: int = 5) -> tuple[DataFrame, DataFrame]:
    """(after the rare-value drop, after the null drop) of the training cleaning. Repeats stay."""
    rare_dropped = drop_rare_categories(df, CATEGORY_COLS, tol)
    return rare_dropped, drop_incomplete(rare_dropped, TRAINING_COLS)


def drop_rare_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows left after the per-column rare-value drop (tol 5) and the null drop."""
    _, complete = clean_training_rows(_register(spark, tables_dir))
    return complete.select("entry_id", *CATEGORY_COLS, LABEL_COL)


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored value of each category column."""
    return value_counts(_register(spark, tables_dir), CATEGORY_COLS)


def risk_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the training data when loaded, after the rare drop and when complete."""
    loaded = _register(spark, tables_dir).select(*TRAINING_COLS)
    rare, complete = clean_training_rows(loaded)
    return shape_report([("loaded", loaded), ("rare_dropped", rare), ("complete", complete)])


def _dedup(df: DataFrame) -> DataFrame:
    """One row per entry_id (rows equal in entry_id are copies)."""
    return df.dropDuplicates(["entry_id"])


def risk_rating_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and max rating and distinct counts per trimmed, lower-cased (region, category)."""
    df = _dedup(_register(spark, tables_dir).select("entry_id", "risk_code", "region", "risk_category", LABEL_COL))
    df = df.where(F.col("region").isNotNull() & F.col("risk_category").isNotNull())
    rating = nan_to_null(F.col(LABEL_COL))
    return df.groupBy(clean_key(F.col("region")).alias("region"), clean_key(F.col("risk_category")).alias("risk_category")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("risk_code").alias("n_codes"),
        F.avg(rating).alias("avg_rating"),
        F.max(rating).alias("max_rating"),
    )


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of rating per category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most n / accuracy), so a
    category holding most rows costs no more memory than a small one.
    """
    df = _dedup(_register(spark, tables_dir).select("entry_id", "risk_category", LABEL_COL))
    df = df.where(F.col("risk_category").isNotNull() & nan_to_null(F.col(LABEL_COL)).isNotNull())
    q = F.percentile_approx(LABEL_COL, [0.5, 0.9], accuracy)
    return (
        df.groupBy(clean_key(F.col("risk_category")).alias("risk_category"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("risk_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def risk_holdout_split(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2, seed: int = 0) -> DataFrame:
    """Reproducible 80/20 assignment per distinct entry_id."""
    ids = _register(spark, tables_dir).select("entry_id").distinct()
    return ids.select("entry_id", holdout_flag(F.col("entry_id"), test_ratio, seed).alias("is_test"))


def duplicate_risk_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised descriptions entered under two or more risk codes."""
    df = _register(spark, tables_dir).select(
        normalize_whitespace(F.col("risk_description")).alias("norm_text"), "risk_code", "board_id", "entry_id"
    )
    df = df.where(F.col("norm_text").isNotNull() & (F.col("norm_text") != ""))
    return (
        df.groupBy("norm_text")
        .agg(
            F.countDistinct("risk_code").alias("n_codes"),
            F.countDistinct("board_id").alias("n_boards"),
            F.countDistinct("entry_id").alias("n_rows"),
        )
        .where(F.col("n_codes") >= 2)
    )


def latest_rows(df: DataFrame) -> DataFrame:
    """Each risk code's highest-version row, chosen by a partial max aggregate (skew-safe)."""
    fields = ["entry_id", "board_id", "region", "risk_category", "risk_description", LABEL_COL, "loaded_at"]
    best = F.max(F.struct("version", *fields))
    return df.groupBy("risk_code").agg(best.alias("b")).select("risk_code", F.col("b.version").alias("version"), *[F.col(f"b.{f}").alias(f) for f in fields])


def near_duplicate_risks(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of risk codes on one board whose latest descriptions have word-set Jaccard >= threshold."""
    latest = latest_rows(_register(spark, tables_dir)).where(F.col("board_id").isNotNull())
    sets = latest.select("board_id", "risk_code", words(F.col("risk_description")).alias("words"))
    pairs = similar_pairs(sets.where(F.col("words").isNotNull()), "board_id", "risk_code", "words", threshold)
    return pairs.select("board_id", F.col("key_a").alias("code_a"), F.col("key_b").alias("code_b"), "similarity")


CURRENT_COLS = ["risk_code", "entry_id", "version", "board_id", "region", "risk_category", "risk_description", LABEL_COL, "loaded_at"]


def merge_latest_versions(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge a register export into the standing current table at ``root``; returns the new state.

    The state is two tables per snapshot: ``current`` (newest row per code) and ``seen`` (distinct
    (code, version) pairs, from which n_versions is counted). Both are published together. Version
    decides, not load time, and merging rows already merged changes nothing.
    """
    current = latest_rows(updates).select(*CURRENT_COLS)
    seen = updates.select("risk_code", "version").distinct()
    if latest_snapshot(spark, root) is not None:
        current = latest_rows(read_snapshot(spark, root, "current").unionByName(current)).select(*CURRENT_COLS)
        seen = read_snapshot(spark, root, "seen").unionByName(seen).distinct()
    write_snapshot(spark, {"current": current, "seen": seen}, root)
    return current_risk_versions(spark, root)


def current_risk_versions(spark: SparkSession, root: str) -> DataFrame:
    """The standing table's latest snapshot with n_versions."""
    seen = read_snapshot(spark, root, "seen").groupBy("risk_code").agg(F.count(F.lit(1)).cast("int").alias("n_versions"))
    return read_snapshot(spark, root, "current").join(seen, "risk_code").select(*CURRENT_COLS, "n_versions")


def latest_risk_versions(spark: SparkSession, tables_dir: str, standing: str | None = None) -> DataFrame:
    """Merge the register into the standing table at ``standing`` (a fresh one if not given); its current state."""
    return merge_latest_versions(spark, _register(spark, tables_dir), standing or run_folder(spark, "risk_current"))


SHEET_COLS = ["entry_id", "region", "risk_category", "risk_description"]


def utf16_sheet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the register's sheet columns as a UTF-16 tab-separated file and read it back."""
    folder = run_folder(spark, "utf16_sheet")
    write_utf16_sheet(_register(spark, tables_dir).select(*SHEET_COLS), folder)
    back = read_utf16_sheet(spark, folder)
    return back.select(F.col("entry_id").cast("bigint"), *SHEET_COLS[1:])


# Equivalent SQL (DuckDB) over the view ``risk_register``.
DROP_RARE_CATEGORIES_SQL = """
WITH s1 AS (
  SELECT * FROM risk_register WHERE region IS NULL
     OR region NOT IN (SELECT region FROM risk_register WHERE region IS NOT NULL GROUP BY region HAVING count(*) < 5)
), s2 AS (
  SELECT * FROM s1 WHERE risk_category IS NULL
     OR risk_category NOT IN (SELECT risk_category FROM s1 WHERE risk_category IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
), s3 AS (
  SELECT * FROM s2 WHERE stakeholder IS NULL
     OR stakeholder NOT IN (SELECT stakeholder FROM s2 WHERE stakeholder IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
), s4 AS (
  SELECT * FROM s3 WHERE risk_type IS NULL
     OR risk_type NOT IN (SELECT risk_type FROM s3 WHERE risk_type IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
)
SELECT entry_id, region, risk_category, stakeholder, risk_type, risk_rating FROM s4
WHERE region IS NOT NULL AND risk_category IS NOT NULL AND stakeholder IS NOT NULL AND risk_type IS NOT NULL
  AND risk_description IS NOT NULL AND risk_driver IS NOT NULL AND risk_impact IS NOT NULL
  AND risk_rating IS NOT NULL AND NOT isnan(risk_rating)
"""

CATEGORY_VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*)::BIGINT AS n FROM (
  SELECT 'region' AS column_name, region AS value FROM risk_register
  UNION ALL SELECT 'risk_category', risk_category FROM risk_register
  UNION ALL SELECT 'stakeholder', stakeholder FROM risk_register
  UNION ALL SELECT 'risk_type', risk_type FROM risk_register
) WHERE value IS NOT NULL GROUP BY 1, 2
"""

RISK_RATING_BY_REGION_CATEGORY_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id) entry_id, risk_code, region, risk_category,
                  CASE WHEN isnan(risk_rating) THEN NULL ELSE risk_rating END AS r FROM risk_register)
SELECT lower(trim(region)) AS region, lower(trim(risk_category)) AS risk_category, count(*)::BIGINT AS n_rows,
       count(DISTINCT risk_code)::BIGINT AS n_codes, avg(r) AS avg_rating, max(r) AS max_rating
FROM d WHERE region IS NOT NULL AND risk_category IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_RISK_TEXTS_SQL = """
WITH t AS (SELECT trim(regexp_replace(lower(risk_description), '\\s+', ' ', 'g')) AS norm_text, risk_code, board_id, entry_id
           FROM risk_register)
SELECT norm_text, count(DISTINCT risk_code)::BIGINT AS n_codes, count(DISTINCT board_id)::BIGINT AS n_boards,
       count(DISTINCT entry_id)::BIGINT AS n_rows
FROM t WHERE norm_text IS NOT NULL AND norm_text <> '' GROUP BY 1 HAVING count(DISTINCT risk_code) >= 2
"""

LATEST_RISK_VERSIONS_SQL = """
SELECT risk_code, entry_id, version, board_id, region, risk_category, risk_description, risk_rating, loaded_at,
       n_versions::INT AS n_versions
FROM (SELECT *, row_number() OVER (PARTITION BY risk_code ORDER BY version DESC) AS rn,
             count(DISTINCT version) OVER (PARTITION BY risk_code) AS n_versions FROM risk_register)
WHERE rn = 1
"""

RISK_CLEANING_REPORT_SQL = """
WITH s1 AS (
  SELECT * FROM risk_register WHERE region IS NULL
     OR region NOT IN (SELECT region FROM risk_register WHERE region IS NOT NULL GROUP BY region HAVING count(*) < 5)
), s2 AS (
  SELECT * FROM s1 WHERE risk_category IS NULL
     OR risk_category NOT IN (SELECT risk_category FROM s1 WHERE risk_category IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
), s3 AS (
  SELECT * FROM s2 WHERE stakeholder IS NULL
     OR stakeholder NOT IN (SELECT stakeholder FROM s2 WHERE stakeholder IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
), s4 AS (
  SELECT * FROM s3 WHERE risk_type IS NULL
     OR risk_type NOT IN (SELECT risk_type FROM s3 WHERE risk_type IS NOT NULL GROUP BY 1 HAVING count(*) < 5)
)
SELECT 'loaded' AS stage, count(*)::BIGINT AS n_rows, 8 AS n_columns FROM risk_register
UNION ALL SELECT 'rare_dropped', count(*)::BIGINT, 8 FROM s4
UNION ALL SELECT 'complete', count(*)::BIGINT, 8 FROM s4
WHERE region IS NOT NULL AND risk_category IS NOT NULL AND stakeholder IS NOT NULL AND risk_type IS NOT NULL
  AND risk_description IS NOT NULL AND risk_driver IS NOT NULL AND risk_impact IS NOT NULL
  AND risk_rating IS NOT NULL AND NOT isnan(risk_rating)
"""
