"""Pairs of names that differ by few characters, found without comparing all pairs.

If at most k characters were changed, one of k + 1 pieces of a name is still
whole in the other, moved by k places at most.  Names therefore meet on pieces,
and only those that share one are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = 500  # whose pieces one task holds on average


def plain_form(names: Column) -> Column:
    """Names in composed Unicode form and lower case, without white space around them."""
    # Defined here so that Spark ships it to workers without this package.
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip())

    return F.pandas_udf(plain, "string")(names)


def similar_names(names: DataFrame, others: DataFrame, share: int = 5) -> DataFrame:
    """``name``, ``other`` and ``edits`` where ``edits`` is at most a ``share``-th of the name's length.

    Both tables have ``id`` (returned as ``name`` and ``other``) and ``text``, the form
    that is compared; an id may have several texts, of which the closest counts.
    Edits are insertions, deletions and replacements of one character.  Empty
    texts match nothing.
    """
    size, allowed = F.length("text"), F.floor(F.length("text") / F.lit(share)).cast("int")

    def piece(text: Column, length: Column, pieces: Column, number: Column, shift: Column) -> Column:
        """Piece ``number`` of a name of ``length`` characters, looked for ``shift`` places further on."""
        start = F.floor(length * number / pieces).cast("int")
        end = F.floor(length * (number + 1) / pieces).cast("int")
        return F.when((start + shift >= 0) & (end + shift <= F.length(text)), F.substring(text, start + shift + 1, end - start))

    ours = names.where(size > 0).select(
        "id", "text", size.alias("length"), allowed.alias("allowed"), F.explode(F.sequence(F.lit(0), allowed)).alias("number"))
    ours = ours.select(F.col("id").alias("name"), F.col("text").alias("asked"), "length", "allowed", "number",
                       piece(F.col("text"), F.col("length"), F.col("allowed") + 1, F.col("number"), F.lit(0)).alias("piece"))
    # A name that may match a text of n characters has n * share / (share + 1) to n * share / (share - 1) of them.
    lengths = F.sequence(F.ceil(size * share / (share + 1)).cast("int"), F.floor(size * share / (share - 1)).cast("int"))
    # A name has up to thousands of pieces, so the number of tasks follows from the names, not from their bytes.
    dealt = others.where(size > 0).repartition(1 + others.count() // NAMES, "id")
    theirs = dealt.select("id", "text", F.explode(lengths).alias("length")).withColumn(
        "allowed", F.floor(F.col("length") / F.lit(share)).cast("int"))
    theirs = theirs.withColumn("number", F.explode(F.sequence(F.lit(0), F.col("allowed")))).withColumn(
        "shift", F.explode(F.sequence(-F.col("allowed"), F.col("allowed"))))
    held = piece(F.col("text"), F.col("length"), F.col("allowed") + 1, F.col("number"), F.col("shift"))
    theirs = theirs.select(F.col("id").alias("other"), "text", "length", "number", held.alias("piece")).where(
        F.col("piece").isNotNull()).distinct()
    met = ours.join(theirs.hint("merge"), ["length", "number", "piece"]).select("name", "asked", "allowed", "other", "text").distinct()
    edits = F.levenshtein("asked", "text")
    return met.where(edits <= F.col("allowed")).groupBy("name", "other").agg(F.min(edits).alias("edits"))
