"""Matching of hand-typed names to known ones despite typing errors.

Two texts within k edits share a piece: if the known one is cut into k + 1 pieces, at
least one of them stands unchanged in the other, at most k places away. Pieces are
therefore joined by equality, and only texts that share one are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(c: Column | str) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _piece(text: str, length: Column, part: Column, parts: int, shift: Column | int = 0) -> Column:
    """Piece ``part`` of ``parts`` of a text of ``length`` characters, as it stands ``shift`` places further in ``text``."""
    first, last = (F.floor(length * (part + i) / parts) for i in (0, 1))
    return F.when(first + shift >= 0, F.substring(text, (first + shift + 1).cast("int"), (last - first).cast("int")))


def closest_names(typed: DataFrame, known: DataFrame, typed_col: str, known_col: str, most: int = 2) -> DataFrame:
    """``<typed_col>, match, distance`` for every distinct non-null text of ``typed_col``.

    ``distance`` is the smallest number of single-character insertions, deletions and
    substitutions to a known text, null if it exceeds ``most``. ``match`` is the known text at
    that distance, null if several share it.
    """
    parts = most + 1
    names = known.select(F.col(known_col).alias("name")).where("name is not null").distinct()
    texts = typed.select(F.col(typed_col).alias("typed")).where("typed is not null").distinct()
    every = F.explode(F.sequence(F.lit(0), F.lit(most)))
    pieces = names.withColumn("length", F.length("name")).withColumn("part", every).withColumn(
        "piece", _piece("name", F.col("length"), F.col("part"), parts))
    around = F.explode(F.sequence(F.lit(-most), F.lit(most)))
    probes = (texts.withColumn("shift", around).withColumn("length", F.length("typed") + F.col("shift")).where("length >= 0")
              .withColumn("part", every).withColumn("shift", around)
              .withColumn("piece", _piece("typed", F.col("length"), F.col("part"), parts, F.col("shift")))
              .select("typed", "length", "part", "piece").distinct())
    met = probes.join(pieces, ["length", "part", "piece"]).select("typed", "name").distinct()
    near = met.withColumn("distance", F.levenshtein("typed", "name", most)).where("distance >= 0")
    best = near.groupBy("typed", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name")).groupBy("typed").agg(
        F.min("distance").alias("distance"), F.min_by(F.struct("n", "name"), "distance").alias("first"))
    return texts.join(best, "typed", "left").select(
        F.col("typed").alias(typed_col), F.when(F.col("first.n") == 1, F.col("first.name")).alias("match"), "distance")


def match_session_instructors(sessions: DataFrame, known: DataFrame) -> DataFrame:
    """``session_id, typed_name, instructor, distance``: the known instructor meant by each session's ``typed_name``.

    ``known`` has one column ``name`` of normalized names. Each distinct typed name is matched
    once; sessions without one are left out.
    """
    matches = closest_names(sessions, known, "typed_name", "name")
    return sessions.join(matches, "typed_name").select("session_id", "typed_name", F.col("match").alias("instructor"), "distance")
