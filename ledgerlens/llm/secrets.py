"""Find credentials in texts, linking the parts that only matter together.

Three kinds are reported wherever they stand: values assigned to a word such as
``password`` or ``token``, access identifiers and long hexadecimal strings.
Account names, opaque strings and endpoints are weak evidence on their own.
They are reported only when the parts they need stand in the same paragraph,
however far apart: a name needs a secret, an opaque string an identifier, and an
endpoint both. A part never confirms itself: what it needs must stand outside it.

Defined results: a null or empty text has no spans; repeated rows are scanned
each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_library

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "name", "opaque", "endpoint")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAME = re.compile(r"""(?i:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
                  re.ASCII)
OPAQUE = re.compile(r"(?<![\w+/=-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])[\w+/-]{24,}={0,2}",
                    re.ASCII)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]*://[^\s\"'<>]+|\b[a-z0-9-]+(?:\.[a-z0-9-]+)+:\d{2,5}\b",
                      re.ASCII)
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
# What a weak part needs in its paragraph: one kind out of every group.
IDENTIFIERS, SECRETS = {"access", "name"}, {"assign", "hex", "opaque"}
NEEDS = {"name": [{"assign", "hex"}], "opaque": [IDENTIFIERS], "endpoint": [IDENTIFIERS, SECRETS]}

Span = tuple[int, int, int]  # start, index in KINDS, end


def base_spans(text: str) -> list[Span]:
    spans = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts whose complementary parts stand beside them in the same paragraph,
    that is with no blank line between. No part spans a blank line itself."""
    weak = [(m.start(), KINDS.index(kind), m.end())
            for kind, pattern in (("name", NAME), ("opaque", OPAQUE), ("endpoint", ENDPOINT))
            for m in pattern.finditer(text)]
    if not weak:
        return []
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    # Where the first part of a kind ends in a paragraph, and where the last one starts.
    first_end: dict[tuple[int, str], int] = {}
    last_start: dict[tuple[int, str], int] = {}
    for start, k, end in base + weak:
        at = bisect_left(breaks, start), KINDS[k]
        first_end[at] = min(end, first_end.get(at, end))
        last_start[at] = max(start, last_start.get(at, start))

    def beside(start: int, end: int, kinds: set[str]) -> bool:
        places = [(bisect_left(breaks, start), kind) for kind in kinds]
        return any(at in first_end and (first_end[at] <= start or last_start[at] >= end) for at in places)

    return [(s, k, e) for s, k, e in weak if all(beside(s, e, kinds) for kinds in NEEDS[KINDS[k]])]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def redact(text: str, spans: list[Span], mark: str) -> str:
    """Replace every stretch covered by spans with ``mark``."""
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def scan_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: doc_id, the number of spans of each base kind, a SHA-256 of the
    base spans, and all spans as ``kind:start:end`` in code points."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts.fillna(""):
            base = base_spans(t)
            kinds = [k for _, k, _ in base]
            rows.append((*map(kinds.count, range(len(BASE_KINDS))),
                         hashlib.sha256(_joined(base).encode()).hexdigest(),
                         _joined(base + linked_spans(t, base))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), scanned(F.col(text)).alias("s")).select("doc_id", "s.*")


def redact_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars",
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark`` and ``n_chars``
    adjusted; texts without findings stay as they are."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(t: str | None) -> str | None:
            base = base_spans(t or "")
            spans = base + linked_spans(t or "", base)
            return redact(t, spans, mark) if spans else None
        return texts.map(clean)

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      redacted(F.col(text)).alias("new"))
    new = {text: F.coalesce("new", f"row.{text}"),
           n_chars: F.coalesce(F.length("new").cast(docs.schema[n_chars].dataType), F.col(f"row.{n_chars}"))}
    return row.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
