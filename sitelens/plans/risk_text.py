"""Text jobs over the risk register: sentences, word graphs, vocabularies and term rankings.

The sheet-analysis workflow: split descriptions into sentences, clean and tokenise them, pair nearby
words, count pairs into an undirected graph and cut it by node degree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import (
    ENGLISH_STOP_WORDS,
    SHEET_DELETE_WORDS,
    content_tokens,
    clean_key,
    keep_sentence,
    split_sentences,
    strip_patterns,
)
from sitelens.operators.graph import (
    connected_components,
    cooccurrence_edges,
    graph_view,
    k_core,
    node_degree,
    prune_by_degree,
    word_pairs,
)
from sitelens.operators.profile import null_profile
from sitelens.operators.rank import global_rank
from sitelens.operators.topk import top_k_per_group
from sitelens.session import cut_lineage, run_folder
from sitelens.sources.tables import read_table, write_outputs

TEXT_COL = "risk_description"


def sentence_tokens(df: DataFrame, text_col: str = TEXT_COL, keep_cols=("entry_id",)) -> DataFrame:
    """One row per row occurrence and kept sentence: (keep_cols..., sent_pos, tokens). Map-only.

    Tokens are computed inside the generator: a filter on a generator's output cannot be pushed
    below it, so the cleaning and splitting run once per sentence rather than once per reference.
    """
    per_sentence = F.transform(split_sentences(F.col(text_col)), lambda x: content_tokens(strip_patterns(x)))
    return (
        df.where(F.col(text_col).isNotNull())
        .select(*keep_cols, F.posexplode(per_sentence).alias("pos", "tokens"))
        .select(*keep_cols, (F.col("pos") + 1).alias("sent_pos"), "tokens")
        .where(keep_sentence(F.col("tokens")))
    )


def risk_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, tokenised sentences of the risk descriptions, one row per (entry_id, sent_pos).

    Repeated register rows collapse into one row with ``copies``; tokens travel through the shuffle
    instead of the raw text, and copies combine map-side.
    """
    rows = sentence_tokens(read_table(spark, tables_dir, "risk_register"))
    return rows.groupBy("entry_id", "sent_pos").agg(
        F.first("tokens").alias("tokens"), F.count(F.lit(1)).cast("int").alias("copies")
    )


class WordGraph(NamedTuple):
    edges: DataFrame  # pruned edges (src, dst, weight, total_weight)
    nodes: DataFrame  # surviving nodes (word, degree) with the degree before pruning
    all_edges: DataFrame  # edges before pruning
    null_profile: DataFrame  # missing values of the input columns


def word_graph(
    df: DataFrame,
    area: str = "total",
    area_col: str = "region",
    text_col: str = TEXT_COL,
    n_gram: int = 2,
    min_degree: int = 10,
) -> WordGraph:
    """The sheet-analysis graph: area filter, sentences, pairs, counted edges, one degree cut."""
    if area != "total":
        df = df.where(F.col(area_col) == F.lit(area))
    sent = sentence_tokens(df, text_col)
    # The edge table is far smaller than the text and is read three times (pruned edges and the
    # degree of each end), so it is materialised once instead of re-tokenising the input each time.
    edges = cut_lineage(cooccurrence_edges(word_pairs(sent, n_gram)))
    pruned = prune_by_degree(edges, min_degree)
    return WordGraph(pruned.edges, pruned.nodes, edges, null_profile(df))


def _register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_register")


def risk_word_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pruned co-occurrence edges of all risk descriptions (n_gram 2, min_degree 10).

    The surviving nodes and the null profile of the input are written under ``out_dir``, a new run folder
    if not given.
    """
    g = word_graph(_register(spark, tables_dir))
    write_outputs({"nodes": g.nodes, "null_profile": g.null_profile}, out_dir or run_folder(spark, "word_graph"))
    return g.edges


def word_graph_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per surviving node: degree before and after pruning, drawing size and edge widths."""
    g = word_graph(_register(spark, tables_dir))
    from sitelens.operators.graph import PrunedGraph

    return graph_view(PrunedGraph(g.nodes, g.edges))


def word_node_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the unpruned graph ranked by ascending degree then word, with the cut flag."""
    g = word_graph(_register(spark, tables_dir))
    nodes = node_degree(g.all_edges).select("word", F.col("degree").cast("bigint"))
    ranked = global_rank(nodes, ["degree", "word"])
    return ranked.select("word", "degree", "rank", (F.col("degree") < 10).alias("below_cut"))


def word_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens of kept sentences with occurrence and sentence counts (copies count each time)."""
    sent = sentence_tokens(_register(spark, tables_dir))
    occ = sent.select(F.explode("tokens").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    sen = sent.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("sentences")
    )
    return occ.join(sen, "word")


def risk_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value count of every register column (null, or NaN in floating columns)."""
    return null_profile(_register(spark, tables_dir))


def word_graph_kcore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the 10-core of the unpruned graph."""
    return k_core(word_graph(_register(spark, tables_dir)).all_edges, 10)


def word_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of words in the pruned graph, labelled by their smallest word."""
    return connected_components(word_graph(_register(spark, tables_dir)).edges)


def top_terms_by_region(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent content words per trimmed, lower-cased region."""
    df = _register(spark, tables_dir).where(F.col("region").isNotNull())
    sent = sentence_tokens(df, keep_cols=(clean_key(F.col("region")).alias("region"),))
    counts = (
        sent.select("region", F.explode("tokens").alias("word"))
        .groupBy("region", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["region"], [F.col("n").desc(), F.col("word")], k, spread_col="word")
    return ranked.select("region", F.col("rank").cast("int"), "word", "n")


def approx_distinct_terms_by_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative error) of distinct content words per board."""
    df = _register(spark, tables_dir).where(F.col("board_id").isNotNull())
    sent = sentence_tokens(df, keep_cols=("board_id",))
    return (
        sent.select("board_id", F.explode("tokens").alias("word"))
        .groupBy("board_id")
        .agg(F.approx_count_distinct("word", 0.01).cast("bigint").alias("distinct_words"))
    )


# Equivalent SQL (DuckDB) for the jobs above, over the table registered as a view ``risk_register``.
# DuckDB has no look-behind, so sentence breaks become a marker character before splitting.
_STOP_LIST_SQL = "[" + ", ".join(
    "'" + w.replace("'", "''") + "'" for w in sorted(set(ENGLISH_STOP_WORDS) | set(SHEET_DELETE_WORDS))
) + "]"

RISK_TOKENS_CTE_SQL = f"""
WITH pieces AS (
  SELECT entry_id, region, board_id,
         list_filter(string_split(regexp_replace(risk_description, '([.!?])[ \\t\\n\\r]+', '\\1' || chr(1), 'g'), chr(1)),
                     lambda x: x <> '') AS parts
  FROM risk_register WHERE risk_description IS NOT NULL
), sentences AS (
  SELECT entry_id, region, board_id, unnest(parts) AS sentence, unnest(generate_series(1, len(parts))) AS sent_pos
  FROM pieces
), cleaned AS (
  SELECT entry_id, region, board_id, sent_pos,
         lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           sentence, '<p>', '', 'g'), '</p>', '', 'g'), '\\n[1-9]', '', 'g'), '\\n', '', 'g'), '\\r', '', 'g'),
           '[-=+#/?:^$@*"※~&%ㆍ!』|…》().,]', '', 'g'), '[0-9]+', '', 'g')) AS cleaned
  FROM sentences
), tokenized AS (
  SELECT entry_id, region, board_id, sent_pos,
         list_filter(string_split_regex(cleaned, '\\s+'), lambda w: length(w) > 3 AND NOT list_contains({_STOP_LIST_SQL}, w)) AS tokens
  FROM cleaned
), kept AS (
  SELECT * FROM tokenized WHERE len(tokens) > 1 AND length(array_to_string(tokens, ' ')) > 3
)"""

RISK_SENTENCES_SQL = RISK_TOKENS_CTE_SQL + """
SELECT entry_id, sent_pos::INT AS sent_pos, first(tokens) AS tokens, count(*)::INT AS copies
FROM kept GROUP BY entry_id, sent_pos
"""

_EDGES_CTE_SQL = RISK_TOKENS_CTE_SQL + """
, pairs AS (
  SELECT entry_id, sent_pos, i, j, tokens[i + 1] AS a, tokens[i + j + 1] AS b
  FROM (SELECT *, unnest(range(0, CASE WHEN len(tokens) <= 2 THEN len(tokens) - 1 ELSE len(tokens) - 2 END)) AS i FROM kept) t,
       LATERAL (SELECT unnest(CASE WHEN len(t.tokens) <= 2 THEN range(1, len(t.tokens) - t.i) ELSE range(1, 3) END) AS j)
), directed AS (
  SELECT a, b, count(*) AS n, max({'e': entry_id, 's': sent_pos, 'i': i, 'j': j}) AS last FROM pairs GROUP BY a, b
), edges AS (
  SELECT least(a, b) AS src, greatest(a, b) AS dst, arg_max(n, last)::BIGINT AS weight, sum(n)::BIGINT AS total_weight
  FROM directed GROUP BY 1, 2
), degrees AS (
  SELECT word, count(*)::BIGINT AS degree FROM (SELECT src AS word FROM edges UNION ALL SELECT dst FROM edges) GROUP BY word
), pruned AS (
  SELECT e.* FROM edges e
  WHERE e.src IN (SELECT word FROM degrees WHERE degree >= 10) AND e.dst IN (SELECT word FROM degrees WHERE degree >= 10)
)"""

RISK_WORD_GRAPH_SQL = _EDGES_CTE_SQL + "\nSELECT src, dst, weight, total_weight FROM pruned\n"

WORD_NODE_RANKING_SQL = _EDGES_CTE_SQL + """
SELECT word, degree, row_number() OVER (ORDER BY degree, word)::BIGINT AS rank, degree < 10 AS below_cut FROM degrees
"""

WORD_GRAPH_VIEW_SQL = _EDGES_CTE_SQL + """
, after AS (
  SELECT word, count(*) AS d FROM (SELECT src AS word FROM pruned UNION ALL SELECT dst FROM pruned) GROUP BY word
), widths AS (
  SELECT word, sum(w) AS width_sum FROM (
    SELECT src AS word, weight * 2 AS w FROM pruned
    UNION ALL SELECT dst, weight * 2 FROM pruned WHERE src <> dst) GROUP BY word
)
SELECT d.word, d.degree AS degree_before, coalesce(a.d, 0)::BIGINT AS degree, (coalesce(a.d, 0) * 10)::BIGINT AS size,
       coalesce(w.width_sum, 0)::BIGINT AS width_sum
FROM degrees d LEFT JOIN after a USING (word) LEFT JOIN widths w USING (word) WHERE d.degree >= 10
"""

WORD_VOCABULARY_SQL = RISK_TOKENS_CTE_SQL + """
, occ AS (SELECT unnest(tokens) AS word FROM kept), sen AS (SELECT unnest(list_distinct(tokens)) AS word FROM kept)
SELECT o.word, o.occurrences, s.sentences FROM
  (SELECT word, count(*)::BIGINT AS occurrences FROM occ GROUP BY word) o
  JOIN (SELECT word, count(*)::BIGINT AS sentences FROM sen GROUP BY word) s USING (word)
"""

TOP_TERMS_BY_REGION_SQL = RISK_TOKENS_CTE_SQL + """
, counts AS (
  SELECT lower(trim(region)) AS region, word, count(*)::BIGINT AS n
  FROM (SELECT region, unnest(tokens) AS word FROM kept WHERE region IS NOT NULL) GROUP BY 1, 2
)
SELECT region, rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY n DESC, word) AS rank FROM counts) WHERE rank <= 10
"""

RISK_NULL_PROFILE_SQL = """
SELECT column_name, position::INT AS position, missing::BIGINT AS missing, rows::BIGINT AS rows FROM (
  SELECT unnest([
    {'column_name': 'entry_id', 'position': 1, 'missing': count(*) FILTER (entry_id IS NULL)},
    {'column_name': 'board_id', 'position': 2, 'missing': count(*) FILTER (board_id IS NULL)},
    {'column_name': 'risk_code', 'position': 3, 'missing': count(*) FILTER (risk_code IS NULL)},
    {'column_name': 'version', 'position': 4, 'missing': count(*) FILTER (version IS NULL)},
    {'column_name': 'region', 'position': 5, 'missing': count(*) FILTER (region IS NULL)},
    {'column_name': 'risk_category', 'position': 6, 'missing': count(*) FILTER (risk_category IS NULL)},
    {'column_name': 'risk_type', 'position': 7, 'missing': count(*) FILTER (risk_type IS NULL)},
    {'column_name': 'stakeholder', 'position': 8, 'missing': count(*) FILTER (stakeholder IS NULL)},
    {'column_name': 'risk_description', 'position': 9, 'missing': count(*) FILTER (risk_description IS NULL)},
    {'column_name': 'risk_driver', 'position': 10, 'missing': count(*) FILTER (risk_driver IS NULL)},
    {'column_name': 'risk_impact', 'position': 11, 'missing': count(*) FILTER (risk_impact IS NULL)},
    {'column_name': 'likelihood', 'position': 12, 'missing': count(*) FILTER (likelihood IS NULL)},
    {'column_name': 'consequence', 'position': 13, 'missing': count(*) FILTER (consequence IS NULL)},
    {'column_name': 'cost_exposure', 'position': 14, 'missing': count(*) FILTER (cost_exposure IS NULL OR isnan(cost_exposure))},
    {'column_name': 'risk_rating', 'position': 15, 'missing': count(*) FILTER (risk_rating IS NULL OR isnan(risk_rating))},
    {'column_name': 'lang', 'position': 16, 'missing': count(*) FILTER (lang IS NULL)},
    {'column_name': 'created_at', 'position': 17, 'missing': count(*) FILTER (created_at IS NULL)},
    {'column_name': 'loaded_at', 'position': 18, 'missing': count(*) FILTER (loaded_at IS NULL)}
  ], recursive := true), count(*) AS rows FROM risk_register)
"""
