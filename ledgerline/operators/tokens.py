"""Splitting names into positioned words for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def words(col: str, max_words: int = 15):
    """The first ``max_words`` words: trimmed text split at runs of spaces.

    Only the ASCII space separates words; a name that is empty after
    trimming gives one empty word.
    """
    return F.slice(F.split(F.trim(F.col(col)), " +"), 1, max_words)


def tokenize_words(df: DataFrame, id_col: str, col: str, max_words: int = 15) -> DataFrame:
    """One (id, 1-based position, word) row per word, up to ``max_words`` per row."""
    return df.select(
        F.col(id_col), F.posexplode(words(col, max_words)).alias("position", "word")
    ).select(id_col, (F.col("position") + 1).cast("int").alias("position"), "word")


def word_columns(df: DataFrame, col: str, keep: list[str], max_words: int = 15) -> DataFrame:
    """``keep`` columns plus ``word_1`` .. ``word_n``, NULL past the last word."""
    w = words(col, max_words)
    return df.select(
        *keep, *[F.get(w, i).alias(f"word_{i + 1}") for i in range(max_words)]
    )


def word_catalog(df: DataFrame, col: str, id_col: str, max_words: int = 15) -> DataFrame:
    """Distinct word sequences padded with '' and the smallest id carrying each."""
    w = words(col, max_words)
    padded = df.select(
        *[F.coalesce(F.get(w, i), F.lit("")).alias(f"word_{i + 1}") for i in range(max_words)],
        F.col(id_col),
    )
    keys = [f"word_{i + 1}" for i in range(max_words)]
    return padded.groupBy(*keys).agg(F.min(id_col).alias(id_col))
