"""Document-title jobs: cleaned file names, class balance and frequent title words per type."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, OneVsRest, LinearSVC, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.ml.metrics import classification_report
from sitelens.operators.clean import holdout_flag
from sitelens.operators.topk import top_k_per_group
from sitelens.session import cut_lineage, dealt_out, run_folder
from sitelens.sources.tables import read_table, write_outputs

# Characters the title cleaner replaces with a space (digits too), as a Java regex class.
TITLE_SYMBOLS = r"""[-=+%^,#&_/?:.@*"※~ㆍ0-9!』‘|()\[\]`'…》”“’·]"""


def clean_title(name: Column) -> Column:
    """Digits and listed symbols to spaces, white-space runs (any Unicode space) to one, trimmed."""
    spaced = F.regexp_replace(name, TITLE_SYMBOLS, " ")
    return F.trim(F.regexp_replace(spaced, r"(?U)\s+", " "))


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_titles")


def title_features(titles: DataFrame) -> DataFrame:
    """(title_id, clean_name, doc_type, label_index) for rows with a name and a type.

    ``label_index`` is the type's position in the sorted list of kept types, from a fitted
    ``StringIndexer`` (only the distinct labels reach the driver).
    """
    kept = _kept(titles)
    return _indexer(kept).transform(kept).withColumn("label_index", F.col("label_index").cast("int"))


def _kept(titles: DataFrame) -> DataFrame:
    return titles.where(F.col("file_name").isNotNull() & F.col("doc_type").isNotNull()).select(
        "title_id", "file_name", clean_title(F.col("file_name")).alias("clean_name"), "doc_type"
    )


def _indexer(kept: DataFrame):
    return StringIndexer(inputCol="doc_type", outputCol="label_index", stringOrderType="alphabetAsc").fit(kept)


def document_title_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table the classifiers train from."""
    path = run_folder(spark, "title_features")
    title_features(_titles(spark, tables_dir)).drop("file_name").write.parquet(path)
    return spark.read.parquet(path)


def document_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored document type, rows with a file name, and share of typed rows."""
    t = _titles(spark, tables_dir).where(F.col("doc_type").isNotNull())
    counts = t.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n"), F.count("file_name").alias("n_named"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("doc_type", "n", "n_named", (F.col("n") / total).alias("share"))


def title_terms_by_type(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k words in most cleaned names of each type (a word counts once per name)."""
    t = _titles(spark, tables_dir).where(F.col("file_name").isNotNull() & F.col("doc_type").isNotNull())
    w = F.array_distinct(F.filter(F.split(clean_title(F.col("file_name")), " ", -1), lambda x: x != ""))
    counts = t.select("doc_type", F.explode(w).alias("word")).groupBy("doc_type", "word").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k_per_group(counts, ["doc_type"], [F.col("n_rows").desc(), F.col("word")], k, spread_col="word")
    return ranked.select("doc_type", F.col("rank").cast("int"), "word", "n_rows")


DOCUMENT_TYPE_COUNTS_SQL = """
SELECT doc_type, count(*)::BIGINT AS n, count(file_name)::BIGINT AS n_named,
       count(*) / (SELECT count(*) FROM doc_titles WHERE doc_type IS NOT NULL) AS share
FROM doc_titles WHERE doc_type IS NOT NULL GROUP BY doc_type
"""


TITLE_DIM = 1024


def distinct_titles(train: DataFrame) -> DataFrame:
    """(clean_name, label_index, n_titles): equal names of one type as one row with their number, dealt out to all cores."""
    return dealt_out(train.groupBy("clean_name", "label_index").agg(F.count(F.lit(1)).cast("double").alias("n_titles")))


def _classifier(model: str, train: DataFrame, n_features: int, n_classes: int, seed: int):
    if model == "RF":
        return [RandomForestClassifier(featuresCol="features", labelCol="label_index", weightCol="n_titles", numTrees=500,
                                       featureSubsetStrategy="sqrt", maxDepth=30, seed=seed, cacheNodeIds=True)]
    if model == "SVM":
        from sitelens.ml.estimators import rbf_gamma_scale
        from sitelens.ml.stages import RandomFourierFeatures

        # C = 1 on the sum of losses is a penalty of 1 / rows on their mean.
        gamma, _ = rbf_gamma_scale(train, "features")
        rff = RandomFourierFeatures(inputCol="features", outputCol="rff", numFeatures=1024, inputDim=n_features,
                                    gamma=gamma, seed=seed)
        svm = OneVsRest(classifier=LinearSVC(regParam=1.0 / max(train.count(), 1), maxIter=50), featuresCol="rff", labelCol="label_index")
        return [rff, svm]
    return [MultilayerPerceptronClassifier(featuresCol="features", labelCol="label_index",
                                           layers=[n_features, 100, n_classes], seed=seed, maxIter=200)]


def types_by_name(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """``titles`` with the ``predicted_type`` of their clean_name. Each distinct name goes through the model once, on all cores."""
    names = dealt_out(titles.select("clean_name").distinct())
    return titles.join(model.transform(names).select("clean_name", "predicted_type"), "clean_name")


def classify_documents(spark: SparkSession, titles: DataFrame, model: str = "RF", seed: int = 0,
                       model_path: str | None = None):
    """Fit a document-type classifier on cleaned file names; returns (predictions, report, path).

    Predictions are (title_id, file_name, doc_type, predicted_type) for the held-out titles; the report
    holds per-class precision, recall, F1 and support, accuracy, and macro and weighted means.
    """
    kept = _kept(titles)
    indexer = _indexer(kept)
    feats = indexer.transform(kept)
    labels = len(indexer.labels)
    flagged = feats.withColumn("is_test", holdout_flag(F.col("title_id"), 0.2, seed))
    train, test = flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))
    text = [Tokenizer(inputCol="clean_name", outputCol="words"), HashingTF(inputCol="words", outputCol="features", numFeatures=TITLE_DIM)]
    words = PipelineModel(stages=text)
    classifier = _classifier(model, words.transform(train), TITLE_DIM, labels, seed)
    pipeline = Pipeline(stages=text + classifier).fit(distinct_titles(train) if model == "RF" else train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=list(indexer.labels))
    fitted = PipelineModel(stages=list(pipeline.stages) + [back])
    path = model_path or run_folder(spark, f"doc_type_{model.lower()}")
    fitted.write().save(path)
    scored = types_by_name(PipelineModel.load(path), test)
    preds = cut_lineage(scored.select("title_id", "file_name", "doc_type", "predicted_type"))
    return preds, classification_report(preds, "doc_type", "predicted_type"), path


def document_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the default (random forest) document-type classifier.

    The precision and recall of each type are kept in ``report`` beside the saved model's own files.
    """
    preds, report, path = classify_documents(spark, _titles(spark, tables_dir))
    write_outputs({"report": report}, path)
    return preds


def suggest_document_types(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A type for every named file that has none yet, from the classifier saved at ``model_path``.

    Without a path, a classifier is trained and saved first, as in ``document_type_classifier``.
    """
    titles = _titles(spark, tables_dir)
    model = PipelineModel.load(model_path or classify_documents(spark, titles)[2])
    untyped = titles.where(F.col("file_name").isNotNull() & F.col("doc_type").isNull())
    names = untyped.select("title_id", clean_title(F.col("file_name")).alias("clean_name"))
    return types_by_name(model, names).select("title_id", "clean_name", F.col("predicted_type").alias("suggested_type"))


# Equivalent SQL (DuckDB) over the view ``doc_titles``. RE2's \s is ASCII only, so Unicode spaces are
# listed with \p{Z} and the remaining white-space code points.
_CLEAN_TITLE_SQL = (
    "trim(regexp_replace(regexp_replace(file_name, '[-=+%^,#&_/?:.@*\"※~ㆍ0-9!』‘|()\\[\\]`''…》”“’·]', ' ', 'g'), "
    "'[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]+', ' ', 'g'))"
)

DOCUMENT_TITLE_CLEANING_SQL = f"""
WITH k AS (SELECT title_id, {_CLEAN_TITLE_SQL} AS clean_name, doc_type FROM doc_titles
           WHERE file_name IS NOT NULL AND doc_type IS NOT NULL)
SELECT title_id, clean_name, doc_type, (dense_rank() OVER (ORDER BY doc_type) - 1)::INT AS label_index FROM k
"""

TITLE_TERMS_BY_TYPE_SQL = f"""
WITH k AS (SELECT title_id, doc_type, {_CLEAN_TITLE_SQL} AS clean_name FROM doc_titles
           WHERE file_name IS NOT NULL AND doc_type IS NOT NULL),
w AS (SELECT doc_type, unnest(list_distinct(list_filter(string_split(clean_name, ' '), lambda x: x <> ''))) AS word FROM k),
c AS (SELECT doc_type, word, count(*)::BIGINT AS n_rows FROM w GROUP BY 1, 2)
SELECT doc_type, rank::INT AS rank, word, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_type ORDER BY n_rows DESC, word) AS rank FROM c) WHERE rank <= 5
"""
