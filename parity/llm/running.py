"""Running totals along large groups, such as turns of a long conversation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.llm.storage import stored

_WRAP = (1 << 64) - 1


def _signed(value: int) -> int:
    """The 64-bit pattern of ``value`` as a signed number."""
    value &= _WRAP
    return value - (1 << 64) if value >> 63 else value


def _within_parts(group: str, bases: dict[str, int]):
    """Totals since the first row of a group inside its range of rows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, rows, before = TaskContext.get().partitionId(), None, 0, dict.fromkeys(bases, 0)
        for batch in batches:
            key = batch.column(group).to_numpy()
            if not len(key):
                continue
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(first, len(key)))
            place = np.arange(len(key)) - np.repeat(first, size)
            goes_on = size[0] if key[0] == last else 0
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name, base in bases.items():
                power = np.full(size.max(), base & _WRAP, np.uint64)
                power[0] = 1
                term = columns[name].to_numpy().view(np.uint64) * np.multiply.accumulate(power)[place]
                total = np.cumsum(term)
                total -= np.repeat(total[first] - term[first], size)
                total[:goes_on] = total[:goes_on] * np.uint64(pow(base, rows, 1 << 64)) + np.uint64(before[name])
                before[name] = int(total[-1])
                # The last term of a continued group has the power of its place in the whole range.
                term[:goes_on] *= np.uint64(pow(base, rows, 1 << 64))
                columns[name] = pa.array(total.view(np.int64))
                columns[f"{name}_before"] = pa.array((total - term).view(np.int64))
            position = place + 1
            position[:goes_on] += rows
            last, rows = key[-1], int(position[-1])
            yield pa.record_batch([*columns.values(), pa.array(position), pa.array(np.full(len(key), part, np.int32))],
                                  names=[*columns, "position", "_part"])
    return scan


def _carried(bases: dict[str, int]):
    """Add what earlier ranges of the same group came to."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name in bases:
                power, start = (columns[c].to_numpy().view(np.uint64) for c in (f"_power_{name}", f"_start_{name}"))
                for total in (name, f"{name}_before"):
                    columns[total] = pa.array((columns[total].to_numpy().view(np.uint64) * power + start).view(np.int64))
            columns["position"] = pa.array(columns["position"].to_numpy() + columns["_rows"].to_numpy())
            keep = [c for c in columns if not c.startswith("_")]
            yield pa.record_batch([columns[c] for c in keep], names=keep)
    return add


def running_totals(df: DataFrame, group: str, order: list[str], bases: dict[str, int]) -> DataFrame:
    """``df`` with ``position``, the number of each row in its group (from 1),
    and with each column in ``bases`` replaced by its running total in the
    order of ``order``; ``<column>_before`` is the total before the row.

    The total after row i is the sum of ``x[j] * base ** j`` for j from 0 to
    i, modulo 2**64: base 1 gives a plain sum, an odd base a fingerprint of
    the sequence so far.  ``group`` and the summed columns are longs without
    nulls; null order keys come first, and rows equal in all order keys stand in any order.

    Rows are sorted in ranges, so that a group of any size is shared out
    between tasks; one row for each group that spans ranges, at most one a
    range, is gathered to link them.  Names that begin with an underscore are
    taken.  An empty table gives an empty one.
    """
    added = [T.StructField(f"{b}_before", T.LongType()) for b in bases]
    added += [T.StructField("position", T.LongType()), T.StructField("_part", T.IntegerType())]
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    local = stored(ranges.mapInArrow(_within_parts(group, bases), T.StructType([*df.schema.fields, *added])), "running")
    ends = local.groupBy(group, "_part").agg(F.max(F.struct("position", *bases)).alias("end"))
    spans = ends.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").select(group)
    links, last, rows, before = [], None, 0, dict.fromkeys(bases, 0)
    for row in ends.join(spans, group).orderBy(group, "_part").collect():
        if row[group] != last:
            last, rows, before = row[group], 0, dict.fromkeys(bases, 0)
        power = {name: pow(base, rows, 1 << 64) for name, base in bases.items()}
        links.append((row[group], row["_part"], rows, *map(_signed, power.values()), *map(_signed, before.values())))
        before = {name: row["end"][name] * power[name] + before[name] for name in bases}
        rows += row["end"]["position"]
    names = ["_rows", *(f"_power_{b}" for b in bases), *(f"_start_{b}" for b in bases)]
    link = df.sparkSession.createDataFrame(links, f"{group} long, _part int, " + ", ".join(f"{n} long" for n in names))
    default = {n: 1 if n.startswith("_power") else 0 for n in names}
    linked = local.join(F.broadcast(link), [group, "_part"], "left").fillna(default, names)
    return linked.mapInArrow(_carried(bases), T.StructType([linked.schema[c] for c in linked.columns if not c.startswith("_")]))
