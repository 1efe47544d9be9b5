"""Near-duplicate search with SimHash fingerprints and covering bit masks.

A text's 64-bit fingerprint sums up the hashes of its word shingles: similar
texts differ in few bits. Candidate pairs are found with masks from a covering
code: bit i carries a non-zero vector of r+1 bits, and each of the 2^(r+1)-1
masks keeps the bits whose vector has an odd product with the mask's number.
Any r differing bits leave at least one mask untouched, so every pair within
r bits agrees under some mask; none is missed.

Defined results: a null text counts as empty; a text without words has
fingerprint 0 and is linked like any other; repeated rows fall into one group;
an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize, ship_library

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 3
HASH_SEED = 42
ALL_BITS = (1 << BITS) - 1


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Majority vote, bit by bit, over the XXH64 hashes of all word shingles.
    Only A-Z are lower-cased; words end at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the fingerprint as a signed 64-bit column ``name``."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text).cast("binary")))


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the set bits of ``free`` such that any two values differing
    in at most ``radius`` of these bits agree under at least one mask.

    With few free bits left, the masks leave out every choice of ``radius``
    bits instead, so values that agree under a mask are within the radius."""
    bits = [i for i in range(BITS) if free >> i & 1]
    if len(bits) <= radius:
        return [0]
    if len(bits) <= 16:
        return [free & ~sum(1 << i for i in out) for out in combinations(bits, radius)]
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for at, i in enumerate(bits) if (1 + at % vectors & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` bits, one per value at most."""
    links, left = [], values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= radius
            links += [(int(x), int(y)) for y in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, group_limit: int = 1000) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of the single column
    ``fp``, enough to connect every two values within ``radius`` bits.

    Values are grouped by what they show under each mask. A group of up to
    ``group_limit`` values is searched in one task. A larger one is split by a
    covering of its remaining bits, as often as it takes; once at most
    ``radius`` bits are left, all its values are near and hang on one of them."""
    spark = prints.sparkSession
    ship_library(spark)
    link_type = "array<struct<a:long,b:long>>"

    @F.pandas_udf(link_type)
    def search(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _forest(np.sort(np.asarray(g, np.int64)), radius)]
                          for g in groups])

    @F.pandas_udf("array<long>")
    def finer(masks: pd.Series) -> pd.Series:
        known = {m: [_signed(m & ALL_BITS | x) for x in covering_masks(~m & ALL_BITS, radius)]
                 for m in masks.unique().tolist()}
        return masks.map(known)

    first = F.array(*[F.lit(_signed(m)) for m in covering_masks(ALL_BITS, radius)])
    keyed = prints.select("fp", F.explode(first).alias("mask"))
    found = None
    while True:
        keyed = keyed.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = materialize(keyed.groupBy("mask", "key").agg(
            F.count("*").alias("n"), F.min("fp").alias("low")).filter("n > 1"), "mask-groups")
        members = keyed.join(sizes, ["mask", "key"])
        all_near = F.bit_count(F.col("mask")) >= BITS - radius
        small = members.filter(~all_near & (F.col("n") <= group_limit)).groupBy("mask", "key").agg(
            F.collect_list("fp").alias("group")).select(F.explode(search("group")).alias("l")).select("l.*")
        stars = members.filter(all_near & (F.col("fp") != F.col("low"))).select(
            F.col("fp").alias("a"), F.col("low").alias("b"))
        links = small.union(stars)
        found = links if found is None else found.union(links)
        large = sizes.filter(~all_near & (F.col("n") > group_limit))
        if large.isEmpty():
            return found
        keyed = materialize(keyed.join(large.select("mask", "key"), ["mask", "key"]).select(
            "fp", F.explode(finer("mask")).alias("mask")).distinct(), "finer-groups")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    component_id is the smallest id that can be reached over links between
    fingerprints at most ``radius`` bits apart. Equal fingerprints are handled
    as one value, so copies never multiply."""
    prints = materialize(with_fingerprints(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "fp",
        shingle).select("doc_id", "fp"), "fingerprints")
    values = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "values")
    components = connected_components(near_links(values.select("fp"), radius))
    linked = materialize(components.join(values, F.col("node") == F.col("fp")).select(
        "fp", "component", "first_id"), "linked")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("low"))
    named = linked.join(lowest, "component").select("fp", "low")
    # Written, so that the join below can split a fingerprint that very many share.
    roots = materialize(values.join(named, "fp", "left").select(
        "fp", F.coalesce("low", "first_id").alias("component_id")), "roots")
    return prints.join(roots, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the
    one with the smallest id. Rows that repeat this id are reduced to one too;
    rows without an id are all kept, as nothing tells them apart."""
    groups = duplicate_groups(docs, doc_id, text)
    heads = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id").alias("head_id")).distinct()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = packed.join(heads, F.col(f"row.{doc_id}") == F.col("head_id"), "left_semi")
    unique = kept.groupBy(F.col(f"row.{doc_id}").alias("id")).agg(F.min("row").alias("row"))
    return unique.select("row.*").union(docs.filter(F.col(doc_id).isNull()))
