"""Pairing the columns of two tables by the values they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.rowcheck import _diff_text

_SKETCH_SIZE = 17  # exact up to two to this power distinct values


def _value_sketches(df: DataFrame) -> DataFrame:
    """A theta sketch of the distinct values of every column."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("name"), _diff_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                                         for f in df.schema.fields]))).where("value is not null")
    return cells.groupBy("name").agg(F.theta_sketch_agg("value", _SKETCH_SIZE).alias("sketch"))


def match_columns_by_value(source: DataFrame, target: DataFrame, least: float = 0.05) -> DataFrame:
    """Pairs (source_column, target_column, score) of columns that share
    values; names and positions play no part.

    The score is the number of distinct values that both hold over the number
    that at least one holds.  Values are compared as text, repeated ones count
    once and nulls not at all.  Pairs are formed from the highest score down,
    each column being used once, as long as it reaches ``least``.  Scores are
    exact for columns of up to 131,072 distinct values and estimates beyond:
    one scan a table makes a sketch of fixed size for each column."""
    others = _value_sketches(target).agg(F.collect_list(F.struct("name", "sketch")).alias("others"))  # one entry a column
    scored = _value_sketches(source).join(F.broadcast(others), F.lit(True)).select(F.col("name").alias("a"), "sketch", F.explode("others").alias("o"))
    share = F.theta_sketch_estimate(F.theta_intersection("sketch", "o.sketch")) / F.theta_sketch_estimate(F.theta_union("sketch", "o.sketch", _SKETCH_SIZE))
    pairs, used = [], (set(), set())
    for a, b, score in sorted(scored.select("a", "o.name", share).collect(), key=lambda r: (-r[2], r[0], r[1])):
        if score >= least and a not in used[0] and b not in used[1]:
            pairs.append((a, b, float(score)))
            used[0].add(a)
            used[1].add(b)
    return source.sparkSession.createDataFrame(pairs, "source_column string, target_column string, score double")
