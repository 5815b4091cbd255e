"""Where wrong warehouse rows pile up: values, or pairs of values, under which
rows differ from the source far more often than elsewhere."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.operators.repair import same_values
from parity.operators.rowcheck import DIFF_PAIRS
from parity.session import ensure_checkpoint_dir

ATTRIBUTES = ["batch_id", "acct_id", "currency_code", "status", "branch_code"]


def mismatch_hotspots(source: DataFrame, target: DataFrame, attributes: list[str] | None = None, min_rows: int = 50,
                      factor: int = 2, key: str = "txn_id") -> DataFrame:
    """Groups of target rows that share the value of one attribute, or of two,
    and are wrong at least ``factor`` times as often as all rows.

    A row is wrong if the source lacks its key or any paired column differs.
    Groups have at least ``min_rows`` rows; null is a value of its own.  A pair
    is only reported if neither of its values stands out alone.  Every row
    counts in all its groups, which are summed up before they are shuffled.
    The ledgers are joined once: groups that are large enough, far fewer than
    the rows, are checkpointed for the comparisons that follow."""
    attributes = attributes or ATTRIBUTES
    ensure_checkpoint_dir(target.sparkSession)
    judged = target.alias("t").join(source.alias("s"), F.col(f"t.`{key}`") == F.col(f"s.`{key}`"), "left")
    wrong = F.col(f"s.`{key}`").isNull() | ~same_values(F.struct("s.*"), F.struct("t.*"), DIFF_PAIRS)
    values = [F.col(f"`value_{a}`") for a in attributes]
    rows = judged.select(*[F.col(f"t.`{a}`").cast("string").alias(f"value_{a}") for a in attributes], wrong.alias("wrong"))
    # No attribute (all rows), one, or two.
    sets = [list(g) for n in range(3) for g in combinations(values, n)]
    shared = F.array_compact(F.array(*[F.when(F.grouping(v) == 0, F.struct(F.lit(a).alias("attribute"), v.alias("value")))
                                       for a, v in zip(attributes, values)]))
    counted = rows.groupingSets(sets, *values).agg(shared.alias("shared"), F.count("*").alias("rows"), F.count_if("wrong").alias("wrong_rows")).where(
        (F.col("rows") >= min_rows) & (F.col("wrong_rows") > 0)).select("shared", "rows", "wrong_rows").checkpoint()
    total = counted.where(F.size("shared") == 0).select(F.col("rows").alias("all_rows"), F.col("wrong_rows").alias("all_wrong"))
    share = F.col("wrong_rows").cast("decimal(38,0)") * F.col("all_rows") >= F.col("all_wrong").cast("decimal(38,0)") * F.col("rows") * factor
    first, second = F.get("shared", F.lit(0)), F.get("shared", F.lit(1))
    hot = counted.where(F.size("shared") > 0).join(F.broadcast(total), F.lit(True)).where(share).select(
        first["attribute"].alias("attribute"), first["value"].alias("value"),
        second["attribute"].alias("attribute2"), second["value"].alias("value2"), "rows", "wrong_rows")
    single, pairs = hot.where("attribute2 is null"), hot.where("attribute2 is not null")
    for a, v in (("attribute", "value"), ("attribute2", "value2")):
        alone = single.select(F.col("attribute").alias("a"), F.col("value").alias("v"))
        pairs = pairs.join(alone, (F.col(a) == F.col("a")) & F.col(v).eqNullSafe(F.col("v")), "left_anti")
    return single.union(pairs)
