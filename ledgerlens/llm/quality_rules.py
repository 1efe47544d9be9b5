"""Rule-based quality filter whose limits adapt to each language and source.

Every text gets a set of rates (symbols, capitals, repeated windows, ...). For
each rate a quantile sketch is kept per language and source; the sketches are
merged upward per language and over everything, and the smaller a group, the
more it borrows from the quantiles of the level above. A text is rejected when a
rate lies far outside the middle half of its group. The middle half is taken from
the lower quartile and the median, which junk with high rates barely moves while
it makes up less than half of a group. All work is done with Spark SQL functions.

Defined results: a null text counts as empty and is rejected (too short); null
languages and sources form groups of their own; an empty table gives an empty
result; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rates judged against the group's quantiles. A text is far outside at SPREADS
# times the width of the middle half above it. Only where that half has no width,
# such as where hardly any text has symbols, the distance given here takes its place.
RATES = {
    "symbol_rate": 0.05,
    "capital_rate": 0.20,
    "repeat_rate": 0.25,
    "line_repeat_rate": 0.50,
    "same_word_rate": 0.20,
}
SPREADS = 12.0
NO_SPREAD = 0.002
BORROWED = 20  # texts that the level above counts for in a group's quantiles


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _measures(rows: DataFrame, text: str) -> DataFrame:
    """Add the counts of one text as columns ``m_*``. A window of eight words
    is represented by a 64-bit hash, so two different windows of one text are
    taken for equal with a chance below 1e-10 even in the longest texts."""
    t = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumn("m_text", t).withColumn(
        "m_words", F.array_remove(F.split("m_text", GAP), ""))
    rows = rows.withColumn("m_hash", F.transform("m_words", lambda w: F.xxhash64(w)))
    n = F.size("m_words")
    rows = rows.select(
        *[c for c in rows.columns if c not in ("m_text", "m_words")],
        n.cast("long").alias("m_n_words"),
        F.length(_without(F.col("m_text"), GAP_CHARS)).cast("long").alias("m_word_chars"),
        (F.length("m_text") - F.length(_without(F.col("m_text"), SYMBOLS)))
        .cast("long").alias("m_n_symbols"),
        F.length(F.regexp_replace("m_text", r"[^\p{Lu}]+", "")).cast("long").alias("m_n_capitals"),
        F.filter(F.split("m_text", "\n"), lambda x: _without(x, GAP_CHARS) != "").alias("m_lines"))
    rows = rows.withColumn("m_n_lines", F.size("m_lines").cast("long")).withColumn(
        "m_n_dup_lines", F.col("m_n_lines") - F.size(F.array_distinct("m_lines"))).drop("m_lines")

    # Hashes of 2, 4 and then 8 consecutive words, by pairing neighbours.
    rows = rows.withColumn("m_pairs", F.when(
        F.col("m_n_words") >= 2,
        F.zip_with("m_hash", F.slice("m_hash", 2, F.size("m_hash")), lambda a, b: F.xxhash64(a, b))))
    rows = rows.withColumn("m_same_words", F.when(F.col("m_n_words") >= 2, F.size("m_hash") - 1 - F.size(
        F.filter(F.zip_with("m_hash", F.slice("m_hash", 2, F.size("m_hash")), lambda a, b: a != b),
                 lambda x: x))).otherwise(0).cast("long"))
    for step in (2, 4):
        rows = rows.withColumn("m_pairs", F.when(
            F.col("m_n_words") > WINDOW,
            F.zip_with("m_pairs", F.slice("m_pairs", step + 1, F.size("m_pairs")),
                       lambda a, b: F.xxhash64(a, b))))
    rows = rows.withColumn("m_windows", F.slice("m_pairs", 1, F.col("m_n_words").cast("int") - WINDOW + 1))

    # Only texts with a repeated window go on: order windows by hash, keep the
    # positions whose neighbour is equal, and add up the words they cover.
    rows = rows.withColumn("m_sorted", F.when(
        F.size(F.array_distinct("m_windows")) < F.size("m_windows"),
        F.sort_array(F.transform("m_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("m_at", F.sort_array(F.transform(
        F.filter("m_sorted", lambda x, k: (x["h"] == F.get("m_sorted", k - 1)["h"])
                 | (x["h"] == F.get("m_sorted", k + 1)["h"])), lambda x: x["i"])))
    rows = rows.withColumn("m_n_repeat_words", F.coalesce(F.aggregate(
        F.zip_with("m_at", F.slice("m_at", 2, F.size("m_at")),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long"))
    return rows.drop("m_hash", "m_pairs", "m_windows", "m_sorted", "m_at")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def measure_texts(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per input row: the row itself (or its columns ``carry``) as
    struct ``row`` and its measures ``m_*``, with the rates named in RATES."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
                         F.col(text).alias("m_input"))
    rows = _measures(packed, "m_input").drop("m_input")
    return rows.withColumns({
        "symbol_rate": _share("m_n_symbols", "m_word_chars"),
        "capital_rate": _share("m_n_capitals", "m_word_chars"),
        "repeat_rate": _share("m_n_repeat_words", "m_n_words"),
        "line_repeat_rate": _share("m_n_dup_lines", "m_n_lines"),
        "same_word_rate": _share("m_same_words", "m_n_words"),
    })


def rate_limits(measured: DataFrame, lang: str = "lang", source: str = "source",
                borrowed: int = BORROWED) -> DataFrame:
    """Upper limits of every rate per language and source, one row per group.

    Sketches are built once per group and merged for the levels above. A group
    of n texts gives its own quantiles the weight n / (n + borrowed) and the rest
    to its language's, which lean on those of the whole table in the same way."""
    groups = measured.groupBy(F.col(f"row.{lang}").alias("g_lang"),
                              F.col(f"row.{source}").alias("g_source")).agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(r).alias(r) for r in RATES])
    # One row per group from here on: sketches are merged, not texts.
    langs = groups.groupBy(F.col("g_lang").alias("l_lang")).agg(
        F.sum("n").alias("n_l"), *[F.kll_merge_agg_double(r).alias(f"{r}_l") for r in RATES])
    overall = groups.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES]).first()
    levels = groups.join(langs, F.col("g_lang").eqNullSafe(F.col("l_lang")))

    def quantile(rate: str, rank: float) -> Column:
        table_sketch = F.lit(overall[rate] if overall["n"] else None).cast("binary")
        own, language, table = [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for sketch in (
            F.col(rate), F.col(f"{rate}_l"), table_sketch)]
        above = (F.col("n_l") * language + borrowed * table) / (F.col("n_l") + borrowed)
        return (F.col("n") * own + borrowed * above) / (F.col("n") + borrowed)

    def limit(rate: str) -> Column:
        low = quantile(rate, 0.25)
        spread = 2 * (quantile(rate, 0.5) - low)
        distance = F.when(spread > NO_SPREAD, SPREADS * spread).otherwise(RATES[rate])
        return (low + spread + F.when(low.isNotNull(), distance)).alias(f"max_{rate}")

    return levels.select("g_lang", "g_source", *[limit(r) for r in RATES])


def judge_texts(docs: DataFrame, text: str = "text", lang: str = "lang",
                source: str = "source", min_words: int = 20,
                max_repeat_percent: int = 30, carry: list[str] | None = None) -> DataFrame:
    """``measure_texts`` with ``base_failed`` (too short or mostly repeated
    windows) and ``kept`` (not failed, and every rate within its group's limit).

    The measures are written once; limits and verdicts read that table."""
    measured = materialize(measure_texts(docs, text, carry), "text-measures")
    limits = rate_limits(measured, lang, source)
    base_failed = (F.col("m_n_words") < min_words) | (
        100 * F.col("m_n_repeat_words") > max_repeat_percent * F.col("m_n_words"))
    within = F.lit(True)
    for r in RATES:
        within = within & (F.col(r) <= F.coalesce(F.col(f"max_{r}"), F.lit(float("inf"))))
    return measured.join(
        limits, F.col(f"row.{lang}").eqNullSafe(F.col("g_lang"))
        & F.col(f"row.{source}").eqNullSafe(F.col("g_source")), "left").withColumn(
        "base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & within).drop(
        "g_lang", "g_source", *[f"max_{r}" for r in RATES])


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    return judge_texts(docs, text, lang, source).filter("kept").select("row.*")
