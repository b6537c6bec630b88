"""Sentence search by word-count vectors: cosine distance and raw dot product.

Vectors are sparse (word -> count), and a query can only match sentences that share a word with it. Words that
nearly every sentence holds would still pair each query with nearly every sentence, so the search goes in two steps
(:meth:`SearchInputs.candidates`): the sentences with a query's rarest word give a score that the best one reaches at
least, and from then on only sentences that hold one of the words it takes to reach that score are looked at. The
result is exact. The query side of a join goes to every task while it is small. The sentence side never does: Spark
judges it by the size of the files it comes from, of which exploded words are a multiple.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from sitelens.functions.text import SEARCH_SENTENCE_BREAK, split_sentences, words
from sitelens.operators.topk import top_k_per_group
from sitelens.session import cut_lineage, sent_if_small, written

# Sentences of this many space-separated pieces or more are not embedded by the image-text model.
DOT_MAX_PIECES = 77

TIE_DIGITS = 12

# Pairs of a sentence and a query whose distances a task works out together.
PAIRS_AT_ONCE = 1_000_000


def search_sentences(df: DataFrame, text_col: str, id_col: str = "entry_id", dedupe: bool = True) -> DataFrame:
    """(id, sent_pos, sentence, words) of non-null texts, split after . ! ? and white space; text kept.

    ``words`` (lower-cased letter/digit runs) is computed inside the generator, once per sentence.
    """
    base = df.select(id_col, text_col).where(F.col(text_col).isNotNull())
    if dedupe:
        base = base.dropDuplicates([id_col])
    pieces = F.transform(
        split_sentences(F.col(text_col), SEARCH_SENTENCE_BREAK),
        lambda x: F.struct(x.alias("sentence"), words(x).alias("words")),
    )
    s = F.posexplode(pieces).alias("p", "s")
    return base.select(id_col, s).select(id_col, (F.col("p") + 1).cast("int").alias("sent_pos"), "s.sentence", "s.words")


def term_counts(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """(keys..., word, cnt): word counts of each text."""
    return df.select(*keys, F.explode(words(F.col(text_col))).alias("word")).groupBy(*keys, "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def norms(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum(F.col("cnt") * F.col("cnt")).alias(name))


def squared_norm(ws: F.Column) -> F.Column:
    """Sum of squared word counts of a word array, from run lengths of the sorted array (in-row)."""
    zero = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("bigint").alias("run"),
                    F.lit(0).cast("bigint").alias("ss"))

    def step(acc, w):
        same = F.struct(w.alias("prev"), (acc["run"] + 1).alias("run"), acc["ss"].alias("ss"))
        new = F.struct(w.alias("prev"), F.lit(1).cast("bigint").alias("run"), (acc["ss"] + acc["run"] * acc["run"]).alias("ss"))
        return F.when(w == acc["prev"], same).otherwise(new)

    return F.aggregate(F.array_sort(ws), zero, step, lambda acc: acc["ss"] + acc["run"] * acc["run"])


def too_long(sentence: F.Column) -> F.Column:
    """Whether the image-text model doesn't embed the sentence."""
    return F.size(F.split(sentence, " ", -1)) >= DOT_MAX_PIECES


def with_sentence(inp: SearchInputs, best: DataFrame) -> DataFrame:
    """``best`` with the text of each sentence it names."""
    return inp.sentences.join(sent_if_small(written(best, "search-best")), ["entry_id", "sent_pos"])


class SearchInputs:
    """Sentence vectors (materialised once) and query vectors.

    Each sentence row carries its word array and squared norm, computed in the row. The dot product
    with a query is the sum, over the sentence's word occurrences, of the query's count of that word.
    """

    def __init__(self, sentences: DataFrame, queries: DataFrame, query_text: str):
        if "words" not in sentences.columns:
            sentences = sentences.withColumn("words", words(F.col("sentence")))
        vec = sentences.select("entry_id", "sent_pos", "sentence", "words")
        self.vectors = cut_lineage(vec.withColumn("ss", squared_norm(F.col("words")))).hint("merge")
        self.sentences = self.vectors.select("entry_id", "sent_pos", "sentence")
        self.sent_norms = self.vectors.where(F.col("ss") > 0).select("entry_id", "sent_pos", "ss")
        self.query_counts = term_counts(queries, ["query_id"], query_text)
        self.query_norms = queries.select("query_id").join(
            norms(self.query_counts, ["query_id"], "qq"), "query_id", "left"
        ).select("query_id", F.coalesce("qq", F.lit(0)).alias("qq"))

    def candidates(self, k: int, by_cosine: bool = True) -> DataFrame:
        """(query_id, entry_id, sent_pos, score): pairs with a shared word, among them the ``k`` best of every query.

        ``score`` is the cosine, or the raw dot product over sentences short enough for it. A pair can occur repeatedly.

        A sentence that holds none of a query's words but some frequent ones can't score more than those words allow:
        by cosine the length of the query's vector over these words, relative to the whole (Cauchy-Schwarz), and by dot
        product each word's count times its highest count in any sentence. As long as that stays below the k-th best
        score already found, these words alone make no match, and sentences aren't searched for them.
        """
        sentences = self.vectors if by_cosine else self.vectors.where(~too_long(F.col("sentence")))
        held = lambda *more: sentences.select("entry_id", "sent_pos", *more, F.explode(F.array_distinct("words")).alias("word"))
        counts = self.query_counts.join(self.query_norms, "query_id")
        if by_cosine:
            use, limit = held(), F.col("cnt") * F.col("cnt") / F.col("qq")
            most = F.lit(None)
        else:
            use, limit = held("words"), F.col("cnt") * F.col("most")
            most = F.max(F.size("words") - F.size(F.array_remove("words", F.col("word"))))
        use = use.join(sent_if_small(counts.select("word").distinct()), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"), most.alias("most"))
        terms = written(counts.join(use, "word").select("query_id", "word", "n", limit.alias("limit")), "search-terms")
        vectors = counts.groupBy("query_id", "qq").agg(F.map_from_entries(F.collect_list(F.struct("word", "cnt"))).alias("counts"))

        def scored(words_of_queries: DataFrame) -> DataFrame:
            dot = F.aggregate("words", F.lit(0).cast("bigint"), lambda total, w: total + F.coalesce(F.col("counts")[w], F.lit(0)))
            score = dot / F.sqrt(F.col("qq") * F.col("ss")) if by_cosine else dot.cast("double")
            searched = written(words_of_queries.join(vectors, "query_id"), "search-queries")
            return held("words", "ss").join(sent_if_small(searched), "word").select("query_id", "entry_id", "sent_pos", score.alias("score"))

        rarest = terms.groupBy("query_id").agg(F.min(F.struct("n", "word")).alias("rarest")).select("query_id", "rarest.word")
        first = top_k_per_group(scored(rarest), ["query_id"], [F.desc("score"), F.col("entry_id"), F.col("sent_pos")], k, spread_col="entry_id")
        reached = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(F.lit(0.0)).alias("reached"))
        most_frequent_first = Window.partitionBy("query_id").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, 0)
        together = F.sum("limit").over(most_frequent_first)
        together = F.sqrt(together) if by_cosine else together
        needed = terms.join(reached, "query_id").withColumn("together", together).where(F.col("together") >= F.col("reached") - F.lit(1e-9))
        return scored(needed.select("query_id", "word"))

    def cosine(self, k: int) -> DataFrame:
        """(query_id, entry_id, sent_pos, distance) for pairs sharing a word, among them the ``k`` nearest of every query."""
        return self.candidates(k).select("query_id", "entry_id", "sent_pos", (F.lit(1.0) - F.col("score")).alias("distance"))

    def first_sentences(self, k: int) -> list:
        """The k smallest (entry_id, sent_pos) with a non-zero vector: distance 1 to every query."""
        return [tuple(r) for r in self.sent_norms.orderBy("entry_id", "sent_pos").select("entry_id", "sent_pos").limit(k).collect()]

    def fallback(self, k: int) -> DataFrame:
        """(query_id, entry_id, sent_pos, distance=1) for the k first sentences and each non-zero query."""
        first = self.first_sentences(k)
        if not first:
            return self.query_norms.select("query_id", F.lit(None).cast("bigint").alias("entry_id"),
                                           F.lit(None).cast("int").alias("sent_pos"), F.lit(1.0).alias("distance")).limit(0)
        arr = F.array(*[F.struct(F.lit(e).cast("bigint").alias("entry_id"), F.lit(s).cast("int").alias("sent_pos")) for e, s in first])
        return self.query_norms.where(F.col("qq") > 0).select("query_id", F.explode(arr).alias("f")).select(
            "query_id", "f.entry_id", "f.sent_pos", F.lit(1.0).alias("distance")
        )


def best_by_cosine(inp: SearchInputs) -> DataFrame:
    """(query_id, entry_id, sent_pos, distance): the nearest sentence per query; ties to the smallest
    (entry_id, sent_pos). Queries with a zero vector have no non-null distance and no row."""
    cand = inp.cosine(1).unionByName(inp.fallback(1))
    key = F.struct(F.round("distance", TIE_DIGITS).alias("d"), "entry_id", "sent_pos", "distance")
    return cand.groupBy("query_id").agg(F.min(key).alias("b")).select(
        "query_id", "b.entry_id", "b.sent_pos", "b.distance"
    )


def best_by_dot(inp: SearchInputs) -> DataFrame:
    """(query_id, entry_id, sent_pos, score): largest positive dot product per query; sentences of
    77 or more space-separated pieces never match. Ties to the smallest key."""
    scored = inp.candidates(1, by_cosine=False)
    key = F.struct((-F.col("score")).alias("neg"), "entry_id", "sent_pos", "score")
    return scored.groupBy("query_id").agg(F.min(key).alias("b")).select("query_id", "b.entry_id", "b.sent_pos", "b.score")


def top_k_by_cosine(inp: SearchInputs, k: int = 5) -> DataFrame:
    """(query_id, rank, entry_id, sent_pos, distance) for the k nearest sentences of each query."""
    cand = inp.cosine(k).unionByName(inp.fallback(k))
    cand = cand.groupBy("query_id", "entry_id", "sent_pos").agg(F.min("distance").alias("distance"))
    order = [F.round("distance", TIE_DIGITS), F.col("entry_id"), F.col("sent_pos")]
    return top_k_per_group(cand, ["query_id"], order, k, spread_col="entry_id").select(
        "query_id", F.col("rank").cast("int"), "entry_id", "sent_pos", "distance"
    )


def distances_per_document(inp: SearchInputs, block: int = 1000) -> DataFrame:
    """(query_id, entry_id, distances in sent_pos order, best) for every query and document.

    The result has one row per (query, document) by definition. Documents meet the queries in blocks of
    about ``block``; distances of pairs sharing no word are 1, or null where a vector is zero. Only sentences
    are shuffled, once per block, and a task holds the distances of about ``PAIRS_AT_ONCE`` pairs.
    """
    n = inp.query_norms.count()
    blocks = n // block + 1
    slices = inp.vectors.count() * min(n, block) // PAIRS_AT_ONCE + 1
    every = lambda k: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint")))
    sentences = inp.vectors.select(
        every(blocks).alias("block"), F.pmod(F.xxhash64("entry_id"), F.lit(slices)).alias("slice"),
        "entry_id", "sent_pos", F.coalesce("ss", F.lit(0)).alias("ss"), "words",
    )
    once = inp.query_norms.groupBy("query_id", "qq").agg(F.count(F.lit(1)).alias("copies"))
    queries = once.join(inp.query_counts, "query_id", "left").select(
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"), every(slices).alias("slice"), "query_id", "qq", "copies", "word", "cnt"
    )
    schema = StructType([queries.schema["query_id"], sentences.schema["entry_id"]]).add("distances", ArrayType(DoubleType())).add("best", DoubleType())
    at = ["block", "slice"]
    return sentences.groupBy(*at).cogroup(queries.groupBy(*at)).applyInArrow(_document_distances, schema)


def _document_distances(sentences: pa.Table, queries: pa.Table) -> pa.Table:
    """Distances of whole documents' sentences to some queries, given as one row per query and word."""
    names = ["query_id", "entry_id", "distances", "best"]
    if not sentences.num_rows or not queries.num_rows:
        ids = [queries["query_id"].slice(0, 0), sentences["entry_id"].slice(0, 0)]
        return pa.table([*ids, pa.array([], pa.list_(pa.float64())), pa.array([], pa.float64())], names=names)
    sentences = sentences.sort_by([("entry_id", "ascending"), ("sent_pos", "ascending")]).combine_chunks()
    document = sentences["entry_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    queries = queries.combine_chunks()
    query = queries["query_id"].combine_chunks().dictionary_encode("encode")
    which, n_queries = query.indices.to_numpy(zero_copy_only=False), len(query.dictionary)
    qq, copies = np.zeros(n_queries), np.zeros(n_queries, int)
    qq[which], copies[which] = queries["qq"].to_numpy(), queries["copies"].to_numpy()

    vocabulary = pc.unique(queries["word"].drop_null())
    size = max(1, len(vocabulary))

    def counts(words, rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
        place = pc.fill_null(pc.index_in(words, value_set=vocabulary, skip_nulls=True), -1).to_numpy()
        known = place >= 0
        weights = None if weights is None else weights[known]
        return np.bincount(rows[known] * size + place[known], weights, n * size).reshape(n, size).astype(float)

    asked = counts(queries["word"], which.astype(np.int64), n_queries, pc.fill_null(queries["cnt"], 0).to_numpy())
    parents = pc.list_parent_indices(sentences["words"]).to_numpy().astype(np.int64)
    held = counts(pc.list_flatten(sentences["words"]), parents, sentences.num_rows)
    length = np.sqrt(np.outer(qq, sentences["ss"].to_numpy()))
    distances = np.where(length > 0, 1 - asked @ held.T / np.where(length > 0, length, 1), np.nan)
    # A query given repeatedly has as many rows for each document.
    rows = np.repeat(np.arange(n_queries), copies)
    distances = distances[rows]
    ends = np.arange(len(rows))[:, None] * sentences.num_rows + starts
    lists = pa.ListArray.from_arrays(pa.array(np.append(ends, distances.size), pa.int32()), pa.array(distances.ravel(), from_pandas=True))
    best = np.fmin.reduceat(distances, starts, axis=1).ravel()
    return pa.table([
        query.dictionary.take(pa.array(np.repeat(rows, len(starts)))),
        sentences["entry_id"].take(pa.array(np.tile(starts, len(rows)))), lists, pa.array(best, from_pandas=True),
    ], names=names)
