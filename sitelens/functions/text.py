"""Text expressions: sentence splitting, cleaning, tokenising and word-count vectors.

All are built-in column expressions and higher-order functions, so they run on executors in the JVM
with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence boundary of the word-graph jobs: after '.', '!' or '?' followed by spaces, tabs or breaks.
SENTENCE_BREAK = r"(?<=[.!?])[ \t\n\r]+"

# Sentence boundary of the search jobs: after '.', '!' or '?' followed by any white space.
SEARCH_SENTENCE_BREAK = r"(?<=[.!?])\s+"

# Patterns the sheet analysis deletes from each sentence, in this order, before lower-casing:
# paragraph tags, a numbered line start, line breaks, listed punctuation, digit runs.
SHEET_DELETE_PATTERNS = (
    "<p>",
    "</p>",
    "\n[1-9]",
    "\n",
    "\r",
    '[-=+#/?:^$@*"※~&%ㆍ!』|…》().,]',
    "[0-9]+",
)

# Extra words the sheet analysis deletes besides the English stop words.
SHEET_DELETE_WORDS = ("must", "would", "might")

# English stop words of the NLTK corpus, which the sheet analysis removes (lower case).
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself "
    "yourselves he him his himself she she's her hers herself it it's its itself they them their "
    "theirs themselves what which who whom this that that'll these those am is are was were be been "
    "being have has had having do does did doing a an the and but if or because as until while of "
    "at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any "
    "both each few more most other some such no nor not only own same so than too very s t can will "
    "just don don't should should've now d ll m o re ve y ain aren aren't couldn couldn't didn "
    "didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't ma mightn mightn't mustn "
    "mustn't needn needn't shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn "
    "wouldn't"
).split()

# A word for search vectors: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def split_sentences(text: Column, pattern: str = SENTENCE_BREAK) -> Column:
    """Array of the non-empty sentence pieces of ``text``; the break is kept with the piece before it."""
    return F.filter(F.split(text, pattern, -1), lambda s: s != F.lit(""))


def strip_patterns(text: Column, patterns: Iterable[str] = SHEET_DELETE_PATTERNS) -> Column:
    """Delete each regex in turn (nothing replaces a match), then lower-case.

    The first pattern is deleted on its own, as what it leaves may join into a match for a later one
    (``</<p>p>``). The others run as one pass of ordered alternatives: what one of the sheet patterns
    joins together, a later one deletes either way.
    """
    first, *others = patterns
    text = F.regexp_replace(text, first, "")
    combined = "|".join(f"(?:{p})" for p in others)
    return F.lower(F.regexp_replace(text, combined, ""))


def content_tokens(
    cleaned: Column,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
    delete_words: Iterable[str] = SHEET_DELETE_WORDS,
    min_word_length: int = 3,
) -> Column:
    """White-space tokens of ``cleaned`` minus stop words, delete words and words of length <= min.

    Order and repeats are kept. The word list becomes a hash-set lookup (``IN`` over literals).
    """
    drop = sorted(set(stop_words) | set(delete_words))
    return F.filter(
        F.split(cleaned, r"\s+", -1),
        lambda w: (F.length(w) > min_word_length) & ~w.isin(drop),
    )


def keep_sentence(tokens: Column, min_sentence_length: int = 3) -> Column:
    """True for sentences with two or more tokens whose space-joined text exceeds the minimum."""
    return (F.size(tokens) > 1) & (F.length(F.array_join(tokens, " ")) > min_sentence_length)


def words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, in order with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Lower-case, collapse every white-space run (line breaks included) to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def clean_key(text: Column) -> Column:
    """Trimmed, lower-cased form of a category value, so case and edge spaces do not matter."""
    return F.lower(F.trim(text))
