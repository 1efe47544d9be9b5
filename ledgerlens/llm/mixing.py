"""Mix text sources to target weights with an exact word budget per source.

Every text gets a random but repeatable key. Within its source, texts are
ordered by key, their sizes are summed up in ranges of the key that many tasks
share, and the mix takes words in this order until the source's budget is
spent. A source that must give more than it has is read again from the start.
All work is done with Spark SQL functions.

Defined results: a null text has no words; a null source is a source of its
own, last in order; repeated rows count each for itself; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
ROWS_PER_RANGE = 4000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight`` 1, 2, ..., cycle, 1, ... by the code points of the source
    name, null last. ``sources`` has one row per source."""
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def source_targets(sources: DataFrame, total: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: ``total`` words shared out by weight, where no source
    gives more than ``max_epochs`` times its size and the rest is shared anew.

    The level per unit of weight rises with every source that reaches its
    limit; each round is one aggregation that returns three numbers."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, full = 0.0, -1
    while True:
        free = limit > F.col("weight") * F.lit(level)
        spent, weight, now_full = sources.agg(
            F.coalesce(F.sum(F.when(~free, limit)), F.lit(0.0)),
            F.sum(F.when(free, F.col("weight"))), F.count(F.when(~free, 1))).first()
        if not weight or now_full == full:
            break
        level, full = (total - spent) / weight, now_full
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text",
                doc_id: str = "doc_id", max_epochs: int = MAX_EPOCHS, seed: int = 1,
                weights=cyclic_weights, carry: list[str] | None = None) -> DataFrame:
    """One row per input row: the row (or its columns ``carry``) as struct ``row``, ``size``,
    ``source_size``, ``target`` and ``taken``, the words the mix takes with
    repeats counted. ``weights`` turns the table of sources into weights.

    The text that crosses the budget is taken in part, so the words of a
    source add up to its target rounded down."""
    columns = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row")
    sized = materialize(docs.select(
        columns, F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key")), "sized-texts")
    sources = materialize(weights(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows"))), "sources")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = materialize(source_targets(sources, total, max_epochs).select(
        F.col("source").alias("t_source"), "source_size", "target",
        F.ceil(F.col("rows") / ROWS_PER_RANGE).alias("ranges")), "targets")

    # Keys are uniform, so equal steps of the key hold equally many rows.
    step = F.floor((F.shiftrightunsigned("key", 33) * F.col("ranges")) / F.lit(float(1 << 31)))
    ranged = sized.join(targets, F.col("source").eqNullSafe(F.col("t_source"))).withColumn("part", step)
    sums = ranged.groupBy("t_source", "part").agg(F.sum("size").alias("part_size"))
    before = sums.select(
        F.col("t_source").alias("b_source"), F.col("part").alias("b_part"),
        (F.sum("part_size").over(Window.partitionBy("t_source").orderBy("part")) - F.col("part_size"))
        .alias("before"))
    inside = Window.partitionBy("t_source", "part").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("upto", F.sum("size").over(inside)).join(
        before, F.col("t_source").eqNullSafe(F.col("b_source")) & (F.col("part") == F.col("b_part")))
    start = F.col("before") + F.col("upto") - F.col("size")
    budget = F.floor("target")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_rows(docs: DataFrame, source: str = "source", text: str = "text",
               doc_id: str = "doc_id", n_chars: str = "n_chars") -> DataFrame:
    """The mixed table itself: every row as often as the mix takes it. The one
    text per source that crosses the budget ends after its last taken word,
    and its ``n_chars`` follows. Texts without words take no budget and stay."""
    mixed = mix_sources(docs, source, text, doc_id)
    size, taken = F.col("size"), F.col("taken")
    copies = F.when(size == 0, F.lit(1)).otherwise(F.ceil(taken / size)).cast("int")
    each = mixed.filter((size == 0) | (taken > 0)).select(
        "row", "size", "taken", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "_"))
    words = F.least(size, taken - F.col("copy") * size)
    # Splitting after each word keeps the white space before the next one.
    pieces = F.split(F.col(f"row.{text}"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    each = each.withColumn("cut", F.when(
        words < size, F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")))
    new = {text: F.coalesce("cut", f"row.{text}"),
           n_chars: F.when(F.col("cut").isNull(), F.col(f"row.{n_chars}")).otherwise(F.length("cut"))}
    return each.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col(f"row.`{c}`")).alias(c)
                         for c in docs.columns])
