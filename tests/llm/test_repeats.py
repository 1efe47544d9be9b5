"""Removal of repeated stretches against looking up every window."""

import hashlib
import random
from collections import Counter

from ledgerlens.llm.repeats import remove_repeats

from .corpus import SCHEMA, documents, table


def plain_removal(texts, length):
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if windows[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i in range(len(t)) if gone[i] and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_removes_what_occurs_twice(spark):
    rng = random.Random(5)
    rows = documents()
    passage = "".join(rng.choice("abcdefgh é") for _ in range(330))
    for k in range(12):  # shared passages cut at different places, some inside one text twice
        own = "".join(rng.choice("abcdefgh ") for _ in range(300))
        part = passage[rng.randint(0, 80):rng.randint(230, 330)]
        rows.append((5000 + k, own + part + own[:rng.randint(150, 260)] + part[:rng.randint(0, 250)], "en", "a", 0))
    expected = plain_removal([(t or "").encode() for _, t, *_ in rows], 200)
    got = remove_repeats(table(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], *e) for r, e in zip(rows, expected))
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
