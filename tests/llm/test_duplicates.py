"""Near-duplicate groups against comparing all pairs."""

import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import simhash
from ledgerlens.llm.components import connected_components

from .corpus import SCHEMA, documents, table


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{value: smallest value reachable} by comparing every pair."""
    left, out = set(prints), {}
    while left:
        group, queue = set(), [left.pop()]
        while queue:
            x = queue.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= 3}
            left -= near
            queue += near
        out |= dict.fromkeys(group, frozenset(group))
    return out


def test_groups_match_comparing_all_pairs(spark):
    rows = documents()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    group = plain_groups(prints.values())
    low = {g: min(i for i, p in prints.items() if p in g) for g in set(group.values())}
    got = simhash.duplicate_groups(table(spark)).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(
        (i, f"{prints[i]:016x}", low[group[prints[i]]]) for i, *_ in rows)


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(2)
    for free in (simhash.ALL_BITS, 0xFFFF0F0F12345678, 0x8000000000FF00F1):
        masks = simhash.covering_masks(free, 3)
        bits = [i for i in range(64) if free >> i & 1]
        for _ in range(3000):
            differ = sum(1 << i for i in rng.sample(bits, rng.randint(1, 3)))
            assert any(differ & m == 0 for m in masks)


def test_large_groups_are_split_without_losing_links(spark):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    values = {base ^ sum(1 << b for b in rng.sample(range(20, 32), rng.randint(0, 6))) for _ in range(250)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    df = spark.createDataFrame([(simhash._signed(v),) for v in values], "fp long")
    links = simhash.near_links(df, 3, group_limit=8).collect()
    assert all(((a ^ b) & simhash.ALL_BITS).bit_count() <= 3 for a, b in links)
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found[r["component"]].add(r["node"] & simhash.ALL_BITS)
    assert {frozenset(g) for g in found.values()} == {g for g in plain_groups(values).values() if len(g) > 1}


def test_components_of_a_long_chain_and_no_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_one_row_per_group_stays(spark):
    docs = table(spark).withColumn("fp", F.lit("clash"))
    kept = simhash.keep_one_per_group(docs)
    groups = simhash.duplicate_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(
        r[0] for r in groups.select("component_id").distinct().collect())
    assert simhash.keep_one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
