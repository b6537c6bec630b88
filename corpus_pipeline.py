"""Prepares a training corpus: from raw documents to the tokens of a clean, balanced mix.

Each stage takes (spark, documents, tables folder) and returns a DataFrame; ``run`` writes it to the
cluster's shared folder as Parquet and hands it to the next stage. All stages but the last return the
columns of the documents.

A doc_id stands for one document: of its rows, the one with the longest text is kept. A row without a doc_id
is a document of its own and leaves without one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, learns_from, staged
from sitelens.llm.language import UNKNOWN, fit_language_model, has_letters, least_score, predict_languages
from sitelens.llm.mixing import cycled_weights, mix_sources, sized_documents
from sitelens.llm.near_duplicates import near_duplicate_groups
from sitelens.llm.repeats import remove_repeats
from sitelens.llm.tokens import default_tokenizer, encode_texts


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language: those whose text is null, has no letter or is like none of the languages known.

    Without labelled documents no language is known, and all texts with a letter stay.
    """
    labelled, tenth = docs.where(learns_from(F.col("doc_id"))), F.pmod(F.xxhash64("doc_id", F.lit("score")), F.lit(10)) == 0
    model = fit_language_model(labelled.where(~tenth))
    if model is None:
        return docs.where(has_letters("text"))
    found = predict_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score(labelled.where(tenth), model)))
    return found.select(*docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per document, a doc_id in every row, and whether it was made up here in ``unnamed``.

    Made-up ids come from the row's content and start at 2^62, so that documents with an id of their own come first.
    """
    unnamed = F.col("doc_id").isNull()
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where(unnamed | (F.col("n") > 1)).isEmpty():
        return docs.withColumn("unnamed", F.lit(False))
    made_up = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 62)) + F.lit(1 << 62)
    named = docs.withColumns({"unnamed": unnamed, "doc_id": F.coalesce("doc_id", made_up.cast(docs.schema["doc_id"].dataType))})
    longest = F.max(F.struct(F.length("text").alias("length"), F.struct(*[c for c in named.columns if c != "doc_id"]).alias("row")))
    return staged(named.groupBy("doc_id").agg(longest.alias("kept")).select("doc_id", "kept.row.*").select(*named.columns), "corpus-rows")


def by_document(stage):
    """``stage`` on one row per document, each with a doc_id to join by."""

    @functools.wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        found = stage(spark, _one_row_each(docs), tables_dir)
        return found.withColumn("doc_id", F.when(~F.col("unnamed"), F.col("doc_id"))).select(*docs.columns)

    return apply


@by_document
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    kept = near_duplicate_groups(docs, shingle_words=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


@by_document
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur more than once; a character cut in two goes as well."""
    cut = remove_repeats(docs, 200, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@by_document
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their weights; a document has a row for each repetition."""
    sized = sized_documents(docs)
    copies = mix_sources(sized, cycled_weights(sized, (5, 2, 1))).where("copies > 0").select("doc_id", F.sequence(F.lit(1), "copies").alias("copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode("copies")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs.withColumnRenamed("doc_id", "text_id"), default_tokenizer()).withColumnRenamed("text_id", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs
