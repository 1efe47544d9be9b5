"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed into a wide vector, and the fingerprint is the sum of
these vectors modulo powers of two. The order of paragraphs has no effect, and
a paragraph is inserted or deleted by adding or subtracting its vector. Part of
the vector are hashes of the whole paragraph, for equality; the rest are counts
of the hash bits of its word pairs, from which the likeness of two texts can be
estimated. All work is done with Spark SQL functions.

Defined results: a null text counts as empty; texts without words have the zero
vector; repeated rows get a fingerprint each; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import key_ranges, with_neighbours

GAP = r"[\x20\x09-\x0D]+"
IDENTITY_LANES = 4         # sums modulo 2^40 of hashes of whole paragraphs
COUNT_LANES = 32           # pairs of 32-bit counts of hash bits
IDENTITY_MASK = (1 << 40) - 1
PAIR_MASK = (1 << 32) + 1


def text_vectors(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``(*keys, vector)`` per row of ``texts``; ``keys`` must tell rows apart.

    The first IDENTITY_LANES entries identify the paragraphs, the next is the
    number of word pairs, the others hold two counts each. Rows are summed up
    before they are shuffled, so one row per text is sent."""
    lines = texts.select(*keys, F.explode(F.split(
        F.coalesce(F.col(text), F.lit("")), "\n")).alias("line"))
    words = F.transform(F.array_remove(F.split("line", GAP), ""), lambda w: F.xxhash64(w))
    hashed = lines.select(*keys, words.alias("words"), *[
        # The lane comes first, so that lines that collide in one lane differ in the others.
        F.xxhash64(F.lit(i), "line").bitwiseAND(F.lit(IDENTITY_MASK)).alias(f"i{i}")
        for i in range(IDENTITY_LANES)])
    # The last word is paired with null, so single words count too.
    pairs = hashed.select(*keys, *[f"i{i}" for i in range(IDENTITY_LANES)], F.posexplode_outer(F.zip_with(
        "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
        lambda a, b: F.xxhash64(a, b))).alias("at", "h"))
    sums = pairs.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("at") == 0, F.col(f"i{i}")).otherwise(0)).alias(f"i{i}")
          for i in range(IDENTITY_LANES)],
        F.count("h").alias("n"),
        *[F.coalesce(F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(PAIR_MASK))), F.lit(0)).alias(f"c{i}")
          for i in range(COUNT_LANES)])
    return sums.select(*keys, F.array(
        *[F.col(f"i{i}").bitwiseAND(F.lit(IDENTITY_MASK)) for i in range(IDENTITY_LANES)], "n",
        *[f"c{i}" for i in range(COUNT_LANES)]).alias("vector"))


def zero_vector() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), IDENTITY_LANES + 1 + COUNT_LANES)


def combine_vectors(a: Column, b: Column, sign: int = 1) -> Column:
    """The vector of a text after the paragraphs of ``b`` are inserted into
    that of ``a``, or with ``sign=-1`` deleted from it."""
    total = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(total, lambda x, i: F.when(
        i < IDENTITY_LANES, x.bitwiseAND(F.lit(IDENTITY_MASK))).otherwise(x))


def fingerprint_text(vector: Column) -> Column:
    """The vector in hexadecimal, counts modulo 2^16."""
    low = F.lit(0xFFFF)
    return F.lower(F.array_join(F.transform(vector, lambda x, i: F.when(
        i < IDENTITY_LANES, F.lpad(F.hex(x), 10, "0")).when(
        i > IDENTITY_LANES, F.lpad(F.hex(x.bitwiseAND(low).bitwiseOR(F.shiftleft(
            F.shiftrightunsigned(x, 32).bitwiseAND(low), 16))), 8, "0")).otherwise("")), ""))


def _centred(vector: Column) -> Column:
    """How far each of the 64 counts is from half the number of word pairs."""
    n = F.get(vector, F.lit(IDENTITY_LANES))
    counts = F.slice(vector, IDENTITY_LANES + 2, COUNT_LANES)
    return F.concat(F.transform(counts, lambda x: (2 * x.bitwiseAND(F.lit((1 << 32) - 1)) - n).cast("double")),
                    F.transform(counts, lambda x: (2 * F.shiftrightunsigned(x, 32) - n).cast("double")))


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word pairs, 0 to 1: the cosine between the
    counts, where chance agreement adds an error of about 0.12."""
    x, y = _centred(a), _centred(b)
    cosine = F.try_divide(_product(x, y), F.sqrt(_product(x, x) * _product(y, y)))
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last quarter is
    replaced by the start of the next document, and compare them.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ranges = key_ranges(docs, doc_id)
    n = F.length("text")
    tail = F.floor(n / 4).cast("int")
    edited = with_neighbours(
        rows, "doc_id", "tie", ranges, {"text": "next_text"}, circular=True).select(
        "doc_id", "tie", "text", n.cast("long").alias("n_chars"),
        F.concat(F.left("text", n - tail), F.left(F.coalesce("next_text", F.lit("")), tail)).alias("edited")
    ).withColumn("row", F.monotonically_increasing_id())

    # Both forms of a text are summed up under keys that carry its figures.
    forms = edited.select("row", "doc_id", "tie", "n_chars", F.explode(F.array(
        F.struct(F.lit(0).alias("form"), F.lit("").alias("sha"), F.col("text").alias("body")),
        F.struct(F.lit(1).alias("form"), F.sha2(F.encode("edited", "utf-8"), 256).alias("sha"),
                 F.col("edited").alias("body")))).alias("f")).select(
        "row", "doc_id", "tie", "n_chars", "f.*")
    vectors = text_vectors(forms, ["row", "doc_id", "tie", "n_chars", "form", "sha"], "body")
    sides = F.struct("form", "vector", "sha")
    pairs = vectors.groupBy("row", "doc_id", "tie", "n_chars").agg(
        F.min(sides).alias("own"), F.max(sides).alias("edited")).select(
        "doc_id", "tie", "n_chars", F.col("own.vector").alias("own"),
        F.col("edited.vector").alias("changed"), F.col("edited.sha").alias("edited_sha256"))
    return with_neighbours(
        pairs, "doc_id", "tie", ranges, {"own": "following"}, circular=True).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.coalesce("following", zero_vector())).alias("near_next"))
