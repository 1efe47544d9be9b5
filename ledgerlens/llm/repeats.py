"""Remove every stretch of a given length that occurs more than once in a corpus.

A suffix order of the whole corpus would show all repeats, but no task could
hold or merge it. Equal stretches are brought together by content instead. Each
window of LENGTH bytes picks an anchor, the part of ANCHOR bytes with the lowest
hash, so equal windows pick equal anchors at the same distance. Neighbouring
windows with one anchor form a run, a few dozen bytes long.

1. A run whose whole content occurs again is repeated as a whole.
2. Runs that share an anchor but not their content may have some windows in
   common. One run of each content is cut into blocks of BLOCK windows at fixed
   distances from the anchor. A block is kept as a hash of the bytes that all its
   windows share and the few bytes before and after them, which is all that tells
   them apart.
3. Blocks whose shared bytes occur nowhere else have no repeated window. If all
   blocks with the same shared bytes are equal, they are repeated as a whole.
   Only the others are compared window by window.

Runs are compared by 128 bits of hash, single windows by 64: among a billion
windows that need the comparison, the chance that any two different ones are
taken for equal is about 3 percent.

Defined results: a null text counts as empty; texts shorter than a window lose
nothing; repeated rows lose everything that is long enough; an empty table gives
an empty result. Matches never cross documents but may overlap in one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize, ship_library

LENGTH = 200
ANCHOR = 64
BLOCK = 16
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 24
CHUNK = (1 << PLACE_BITS) - 1


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, put together
    from hashes of 1, 2, 4, ... bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)

    def shift(size: int) -> np.uint64:
        return np.uint64(pow(BASE, size, 1 << 64))

    part, size, total, done = data.astype(np.uint64) + np.uint64(1), 1, np.zeros(n, np.uint64), 0
    part *= np.uint64(0xD6E8FEB86659FD93)
    part ^= part >> np.uint64(32)
    while done < length:
        if length & size:
            total = total * shift(size) + part[done:done + n]
            done += size
        if done < length:
            part = part[:-size] * shift(size) + part[size:]
            size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(29)


def runs(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor place and anchor hash of each run."""
    anchor = min(ANCHOR, length)
    anchors = window_hashes(np.frombuffer(data, np.uint8), anchor)
    n, span = len(data) - length + 1, length - anchor + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    picked = []
    for at in range(0, n, CHUNK - span):
        # The low bits hold the place, so the leftmost of equal anchors wins.
        low = anchors[at:at + min(CHUNK - span, n - at) + span - 1]
        low = low >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(low), dtype=np.uint64)
        size = 1
        while size * 2 <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        low = np.minimum(low[:len(low) - span + size], low[span - size:])
        picked.append((low & np.uint64(CHUNK)).astype(np.int64) + at)
    place = np.concatenate(picked)
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return start, np.diff(np.r_[start, n]), place[start], anchors[place[start]]


def contents(data: bytes, start: np.ndarray, count: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A hash of the whole content of each run. Its first and last window
    overlap, so they and the count fix it."""
    windows = window_hashes(np.frombuffer(data, np.uint8), length)
    return (windows[start] * np.uint64(BASE) ^ windows[start + count - 1]) + count.astype(np.uint64)


def blocks(data: bytes, start: np.ndarray, count: np.ndarray, place: np.ndarray,
           length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    """The blocks that cover the given runs: position of the first window (below
    0 if the text starts inside the block), hash of the bytes that all windows
    share, and the bytes before and after those."""
    size = min(BLOCK, length)
    first = (start - place) // size
    n = (start + count - 1 - place) // size - first + 1
    # Blocks of neighbouring runs may coincide; each position counts once.
    at = np.unique(np.repeat(place, n) + size * _expand(first, n))
    shared = window_hashes(np.frombuffer(data, np.uint8), length - size + 1)[at + size - 1]
    return (at, shared, [data[max(0, a):a + size - 1] for a in at.tolist()],
            [data[a:a + size - 1] for a in (at + length).tolist()])


def remove(data: bytes, starts: np.ndarray, length: int = LENGTH) -> tuple[int, int, bytes]:
    """Bytes removed, number of removed stretches, and the bytes that stay,
    given the starts of repeated windows."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(starts) + length, -1)
    gone = edge.cumsum()[:-1] > 0
    spans = int(np.count_nonzero(np.diff(np.r_[0, gone.view(np.int8)]) == 1))
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   length: int = LENGTH) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Every table between the steps holds hashes, places or the texts that have a
    repeated anchor. Equal contents are counted before they are shuffled."""
    ship_library(docs.sparkSession)
    size = min(BLOCK, length)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Rows with equal id and text have equal results, so they may share a key.
    texts = docs.select(F.xxhash64(F.col(doc_id), body).alias("key"), F.col(doc_id).alias("doc_id"), body.alias("body"))

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*runs(data, length), data) for data in batch["body"]]
            counts = [len(f[0]) for f in found]
            if sum(counts):
                yield pd.DataFrame({
                    "key": np.repeat(batch["key"].to_numpy(), counts),
                    "run": np.concatenate([np.arange(n, dtype=np.int32) for n in counts]),
                    "anchor": np.concatenate([f[3] for f in found]).view(np.int64),
                    "content": np.concatenate([contents(f[4], f[0], f[1], length) for f in found if len(f[0])])
                    .view(np.int64)})

    found = materialize(texts.select("key", "body").mapInPandas(
        list_runs, "key long, run int, anchor long, content long"), "runs")
    # Most anchors occur once; only the runs of the others go on. Counts are written
    # before they are joined, because Spark splits a frequent key only in a join that
    # shares no stage with a grouping.
    anchors = materialize(found.groupBy("anchor").agg(F.count("*").alias("total")).filter("total > 1"), "anchors")
    shared = materialize(found.join(anchors, "anchor"), "shared-runs")
    run_id = F.xxhash64("key", "run")
    forms = materialize(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.first("total").alias("of"), F.min(run_id).alias("owner")), "contents")
    # Of runs with one content, the owner alone is compared with other contents.
    marks = shared.join(forms, ["anchor", "content"]).groupBy("key").agg(
        F.collect_list(F.when(F.col("n") > 1, F.col("run"))).alias("whole"),
        F.collect_list(F.when((F.col("n") < F.col("of")) & (F.col("owner") == run_id), F.col("run"))).alias("show"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(body=[zlib.compress(data, 1) for data in batch["body"]])

    # Texts are shuffled in compressed form. Repeated rows stay: all they hold occurs again.
    packed = texts.filter(F.length("body") >= length).select("key", "body").mapInPandas(pack, "key long, body binary")
    marked = materialize(packed.join(marks, "key"), "marked-texts")

    def list_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, data, show in zip(batch["key"], map(zlib.decompress, batch["body"]), batch["show"]):
                start, count, place, _ = runs(data, length)
                at, shared, before, after = blocks(data, start[show], count[show], place[show], length)
                yield pd.DataFrame({"key": key, "at": at, "shared": shared.view(np.int64),
                                    "before": before, "after": after})

    cut_up = materialize(marked.filter(F.size("show") > 0).select("key", "body", "show").mapInPandas(
        list_blocks, "key long, at long, shared long, before binary, after binary"), "blocks")
    starts = repeated_places(cut_up, size).groupBy("key").agg(
        F.collect_list(F.when(F.col("whole"), F.col("start"))).alias("blocks"),
        F.collect_list(F.when(~F.col("whole"), F.col("start"))).alias("windows"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, data, whole, at, more in zip(batch["key"], map(zlib.decompress, batch["body"]),
                                                  *(batch[c] for c in ("whole", "blocks", "windows"))):
                start, count, *_ = runs(data, length)
                at = (np.asarray(at, np.int64)[:, None] + np.arange(size)).ravel()
                at = np.r_[_expand(start[whole], count[whole]), at[(at >= 0) & (at <= len(data) - length)],
                           np.asarray(more, np.int64)]
                removed, spans, kept = remove(data, at, length)
                rows.append((key, removed, spans, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["key", "n_removed", "n_spans", "kept"])

    none = F.array().cast("array<long>")
    changed = marked.join(starts, "key", "left").select(
        "key", "body", "whole", *[F.coalesce(c, none).alias(c) for c in ("blocks", "windows")]).mapInPandas(
        cut, "key long, n_removed long, n_spans long, kept string").dropDuplicates(["key"])
    return texts.select("key", "doc_id", F.length("body").cast("long").alias("n_bytes"),
                        F.sha2("body", 256).alias("full")).join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "full").alias("kept_sha256"))


def repeated_places(cut_up: DataFrame, size: int) -> DataFrame:
    """Key and start of each block that is repeated as a whole, and of each
    single window that occurs more than once among the other blocks."""
    cut_up = cut_up.withColumn("form", F.xxhash64("before", "after"))
    # Where all blocks with the same shared bytes are equal, no window needs a look.
    cores = materialize(cut_up.groupBy("shared").agg(
        F.count("*").alias("n"), (F.min("form") == F.max("form")).alias("whole")).filter("n > 1").drop("n"), "cores")
    again = materialize(cut_up.join(cores, "shared"), "repeated-blocks")
    left, right = F.lit(size - 1) - F.col("j"), F.col("j")
    windows = materialize(
        again.filter("not whole").withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
        .filter((F.length("before") >= left) & (F.length("after") >= right))
        .select("key", (F.col("at") + F.col("j")).alias("start"), F.xxhash64(
            "shared", "j", F.substring("before", F.length("before") - left + 1, left),
            F.substring("after", F.lit(1), right)).alias("window")), "windows")
    common = materialize(
        windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window"), "common-windows")
    return again.filter("whole").select("key", F.col("at").alias("start"), "whole").unionByName(
        windows.join(common, "window").select("key", "start", F.lit(False).alias("whole")))


def _expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All window positions of the given runs."""
    return np.repeat(start - np.r_[0, count.cumsum()[:-1]].astype(np.int64)[:len(start)], count) + np.arange(count.sum())
