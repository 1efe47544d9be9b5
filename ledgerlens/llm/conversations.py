"""Repair the structure of conversations with the fewest changes.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Turns with faults can be kept, given another role or
deleted, and turns can be inserted, each at a cost. Among the cheapest repairs the
first in ASCII order of its edits is taken.

The search is iterative-deepening A*: a depth-first search tries the edits of each
turn in ASCII order and gives up where the cost so far plus a lower bound of the
rest exceeds the limit; the limit then rises to the least cost that exceeded it.
States that failed are remembered with the budget they failed on, so none is
searched twice in vain. The first path that reaches the end is the answer.

A conversation may be very long. Its turns are put in order by Spark's sort and
stream through one task, which keeps one letter per turn for the search; texts are
only held while they pass.

Defined results: turns are ordered by ``turn`` (nulls first), then role and text;
a null role or text counts as one space; repeated rows are duplicates; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize, ship_library

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# What the turns so far end with, and the roles that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

# One letter per turn: its role's initial (o: any other), upper case if the text
# is cut off; a turn that has to go is a dash.
MUST_GO = "-"


def lower_bounds(turns: str) -> list[tuple[int, int]]:
    """For the turns from each place on: the least cost when a user turn, and when
    an assistant turn, is due. System turns count as misplaced wherever they are,
    which leaves two states instead of four."""
    user_due, assistant_due = 0, COST[INSERT]
    bounds = [(user_due, assistant_due)]
    for turn in reversed(turns):
        as_user, as_assistant = COST[DELETE] + user_due, COST[DELETE] + assistant_due
        if turn != MUST_GO:
            cut = TRUNCATED * turn.isupper()
            as_user, as_assistant = (min(as_user, cut + (turn.lower() != "u") + assistant_due),
                                     min(as_assistant, cut + (turn.lower() != "a") + user_due))
        user_due = min(as_user, COST[INSERT] + as_assistant)
        assistant_due = min(as_assistant, COST[INSERT] + as_user)
        bounds.append((user_due, assistant_due))
    return bounds[::-1]


def cheapest_repair(turns: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair that comes first in ASCII order."""
    bounds, end = lower_bounds(turns), len(turns)

    def least(at: int, state: int) -> int:
        # A system turn can be kept at the start, which saves one deletion at most.
        return max(0, bounds[at][state == USER] - COST[DELETE] * (state == START))

    def steps(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        due = FOLLOWS[state][-1]
        turn = turns[at] if at < end else None
        if turn:
            yield DELETE, COST[DELETE], at + 1, state
        yield INSERT, COST[INSERT], at, AFTER[due]
        if turn and turn != MUST_GO:
            cut = TRUNCATED * turn.isupper()
            if turn.lower() in FOLLOWS[state]:
                yield KEEP, COST[KEEP] + cut, at + 1, AFTER[turn.lower()]
            yield REROLE, COST[REROLE] + cut, at + 1, AFTER[due]

    limit, failed = least(0, START), {}
    while True:
        path = [("", 0, 0, START, steps(0, START))]
        while path:
            _, spent, at, state, untried = path[-1]
            if at == end and state in (START, ASSISTANT):
                return spent, "".join(map(itemgetter(0), path))
            for edit, cost, to, after in untried:
                total = spent + cost
                if total + least(to, after) <= limit and failed.get((to, after), -1) < limit - total:
                    path.append((edit, total, to, after, steps(to, after)))
                    break
            else:
                failed[at, state] = limit - spent
                path.pop()
        limit += 1


def repaired(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of each turn after the edits."""
    turns, state = iter(turns), START
    for edit in edits:
        due = FOLLOWS[state][-1]
        role, text = (ROLE[due], "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == REROLE:
            role = ROLE[due]
        state = AFTER[role[0]]
        yield role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each conversation, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, itemgetter(0))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _turns(turns: DataFrame) -> DataFrame:
    """The columns used, with two keys that order texts without moving them: the
    first characters and, where these agree, a digest."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumns({"opening": F.left("text", F.lit(64)), "digest": F.unhex(F.sha2("text", 256))})


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("digest")]


REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
REPORT_TYPES = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(rows: Iterator[tuple]) -> tuple:
    """Counts, cost and edits of one conversation from its rows in order:
    (conv_id, turn, role's initial, fault)."""
    counts, letters = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, []
    first = last = before = None
    distinct = illegal = 0
    for _, turn, initial, fault in rows:
        if turn is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
        counts[fault] += 1
        letter = initial if initial in AFTER else "o"
        letters.append({"truncated": letter.upper(), None: letter}.get(fault, MUST_GO))
    cost, edits = cheapest_repair("".join(letters))
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, repair cost and edits of every conversation of ``turns`` (conv_id,
    turn, role, text).

    gaps: turn numbers missing between the first and the last; blank, duplicate,
    truncated: turns by their first fault; illegal: neighbours whose roles can't
    follow each other; audit: one letter per edit, in order."""
    ship_library(turns.sparkSession)
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    slim = _turns(turns).select("conv_id", "turn", "role", "opening", "digest", (stripped == "").alias("blank"),
                                (~F.right(stripped, F.lit(1)).isin(*SENTENCE_ENDS)).alias("cut"))
    said = Window.partitionBy("conv_id").orderBy("role", "digest", F.col("turn").asc_nulls_first())
    again = (F.lag("role").over(said) == F.col("role")) & (F.lag("digest").over(said) == F.col("digest"))
    marked = slim.repartition("conv_id").withColumn("again", F.coalesce(again, F.lit(False)))
    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("cut"), "truncated")
    rows = marked.sortWithinPartitions("conv_id", *_order(), "again").select(
        "conv_id", "turn", F.left("role", F.lit(1)), fault.alias("fault"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((conv_id, *_audit(rows)) for conv_id, rows in _conversations(batches)), REPORT)

    return rows.mapInArrow(audit, REPORT_TYPES)


def _with_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit row, then its turns in order."""
    facts = F.struct(*[c for c in audits.columns if c != "conv_id"])
    heads = audits.select("conv_id", facts.alias("facts"))
    rows = _turns(turns).unionByName(heads, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("facts").isNull(), *_order()).select("conv_id", "facts", "role", "text")


def repair_conversations(turns: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """The repaired turns (conv_id, turn from 0, role, text) of all conversations."""
    audits = audit_conversations(turns) if audits is None else audits

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            edits = next(rows)[1]["audit"]
            for turn, (role, text) in enumerate(repaired((row[2:] for row in rows), edits)):
                yield conv_id, turn, role, text

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _with_edits(turns, audits).mapInArrow(
        lambda batches: _in_batches(rows_of(batches), schema), "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation and the SHA-256 of its repaired turns, as
    lines ``role:text``."""
    audits = materialize(audit_conversations(turns), "audits")

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            facts = next(rows)[1]
            digest, joint = hashlib.sha256(), ""
            for role, text in repaired((row[2:] for row in rows), facts["audit"]):
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            yield conv_id, *facts.values(), digest.hexdigest()

    schema = REPORT.append(pa.field("repaired_sha256", pa.string()))
    return _with_edits(turns, audits).mapInArrow(
        lambda batches: _in_batches(rows_of(batches), schema), f"{REPORT_TYPES}, repaired_sha256 string")
