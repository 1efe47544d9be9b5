"""Look up neighbouring rows of a whole table in order, without sorting it in one task."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_ranges(df: DataFrame, key: str) -> list[tuple]:
    """First and last key of each range when ``df`` is dealt into as many
    ranges as there are shuffle partitions. Reads the key alone and returns one
    row per partition."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(F.col(key).alias("k")).filter("k is not null").repartitionByRange(n, "k")
    rows = dealt.withColumn("part", F.spark_partition_id()).groupBy("part").agg(F.min("k"), F.max("k"))
    return sorted({(r[1], r[2]) for r in rows.collect()})


def range_of(key: Column, starts: list) -> Column:
    """The number of starts up to ``key``, found in two steps of about the
    square root of their number."""
    step = isqrt(len(starts)) + 1
    blocks = [starts[i:i + step] for i in range(0, len(starts), step)]
    block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda x: x <= key))
    inner = F.get(F.array(*[F.lit(b) for b in blocks]), block - 1)
    return F.when(block > 0, (block - 1) * step + F.size(F.filter(inner, lambda x: x <= key))).otherwise(0)


def with_neighbours(df: DataFrame, key: str, tie: str, ranges: list[tuple],
                    following: dict[str, str], preceding: dict[str, str] | None = None,
                    circular: bool = False) -> DataFrame:
    """Add columns of the next row by ``key``, then ``tie``, for each
    ``{column: name}`` of ``following``, and of the previous row for each of
    ``preceding``. With ``circular`` the first row follows the last one.

    The table is dealt into the given ranges of the key. Rows that open or
    close a range are sent to the range beside it as well, so every row finds
    its neighbours there. Rows with a null key come last."""
    starts, ends = [r[0] for r in ranges], [r[1] for r in ranges]
    value, last = F.col(key), F.lit(len(ranges))
    place = F.when(value.isNull(), last).otherwise(range_of(value, starts) if ranges else 0)

    def copy(to: Column, kind: int) -> Column:
        return F.struct(to.cast("int").alias("range"), F.lit(kind).alias("copy"))

    copies = [copy(place, 0)]
    if ranges:
        copies.append(F.when(value.isin(starts[1:]), copy(place - 1, 1)))
        if preceding:
            copies.append(F.when(value.isin(ends), copy(place + 1, 1)))
        if circular:
            copies.append(F.when(value == starts[0], copy(last, 2)))
    dealt = df.withColumn("at", F.explode(F.array_compact(F.array(*copies))))
    order = Window.partitionBy("at.range").orderBy(
        F.col("at.copy") == 2, value.asc_nulls_last(), tie)
    names = {n: F.lead(c).over(order) for c, n in following.items()}
    names |= {n: F.lag(c).over(order) for c, n in (preceding or {}).items()}
    return dealt.select("*", *[c.alias(n) for n, c in names.items()]).filter("at.copy = 0").drop("at")
