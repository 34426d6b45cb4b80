"""An exact edit-distance join that avoids a cross join.

If a name is split into ``d + 1`` segments, ``d`` edits must leave at least one unchanged, so any text within
distance ``d`` contains that segment near its original offset. Candidate pairs can therefore be generated by an
equi-join on segments (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import look_up


def edit_distance_join(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Return all distinct row pairs whose ``text_col`` and ``name_col`` are at most ``max_distance`` edits apart.

    The result has the columns of both sides plus ``distance``, which is measured in code points.
    """
    num_segments = max_distance + 1
    segment_index = names.select(
        "*",
        F.length(name_col).alias("name_length"),
        F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("segment"),
    ).withColumn("piece", _segment_substring(F.col(name_col), num_segments, F.lit(0)))
    probes = (
        texts.select("*", _segment_alignments(max_distance))
        .withColumn("name_length", F.length(text_col) - F.col("growth"))
        .withColumn(
            "piece", _segment_substring(F.col(text_col), num_segments, F.col("shift"))
        )
    )
    candidates = look_up(
        probes, segment_index, ["name_length", "segment", "piece"], "inner"
    )
    pairs = candidates.select(*texts.columns, *names.columns).distinct()
    return pairs.withColumn(
        "distance", F.levenshtein(text_col, name_col, max_distance)
    ).filter(F.col("distance") >= 0)


def _segment_substring(text: Column, num_segments: int, shift: Column) -> Column:
    """Return the substring of ``text`` at the bounds of ``segment`` for ``name_length``, offset by ``shift``."""
    start = F.expr(f"int(name_length * segment DIV {num_segments})")
    end = F.expr(f"int(name_length * (segment + 1) DIV {num_segments})")
    return text.substr(start + shift + 1, end - start)


def _segment_alignments(max_distance: int) -> Column:
    """Return a generator expression with one row per feasible length difference (``growth``), segment and shift.

    In any match, some unchanged segment ``i`` has at most ``i`` edits before it and ``max_distance - i`` after it.
    """
    alignments = [
        f"({length_diff}, {segment}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    return F.inline(F.expr(f"array({', '.join(alignments)})")).alias(
        "growth", "segment", "shift"
    )
