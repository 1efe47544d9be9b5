import hashlib
import itertools
import random
import re

from ledgerlens.llm.conversations import (audit_conversations, cheapest_repair, repair_conversations, repair_report,
                                           repaired)

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
SOUND = re.compile("(s?(ua)+)?")


def by_enumeration(turns):
    """All sequences of edits up to two insertions, cheapest and ASCII-least."""
    best = None
    for slots in itertools.product("DKR", repeat=len(turns)):
        for inserted in range(2):
            for places in itertools.combinations(range(len(turns) + 1), inserted):
                edits = list(slots)
                for at in reversed(places):
                    edits.insert(at, "I")
                cost, roles, rest = 0, [[""]], iter(turns)
                for e in edits:
                    if e == "I":
                        cost, options = cost + 5, "ua"
                    else:
                        t = next(rest)
                        cut = 5 * t.isupper()
                        options = {"D": [""], "K": [t.lower()], "R": "ua"}[e]
                        cost += {"D": 2, "K": cut, "R": 1 + cut}[e]
                        if t == "-" and e != "D":
                            cost += 1000
                    roles.append(options)
                if any(SOUND.fullmatch("".join(r)) for r in itertools.product(*roles)):
                    best = min(best or (10 ** 9, ""), (cost, "".join(edits)))
    return best


def test_repair_is_cheapest_and_first_in_ascii_order():
    rng = random.Random(3)
    cases = ["", "s", "u", "a", "sua", "uas", "ssua", "-", "U", "uA", "SUA"]
    cases += ["".join(rng.choice("suaoSUAO-") for _ in range(rng.randint(1, 6))) for _ in range(150)]
    for turns in cases:
        assert cheapest_repair(turns) == by_enumeration(turns), turns


def test_very_long_conversation():
    rng = random.Random(4)
    turns = "".join(rng.choice("suaUA-") for _ in range(20_000))
    cost, edits = cheapest_repair(turns)
    assert len(edits) == len(turns) and cost > 5000


# Made-up turns with one fault of each kind, ties, nulls and a clashing column name.
TURNS = [
    (1, 0, "user", "How are you?"), (1, 1, "assistant", "Fine."), (1, 1, "assistant", "Fine."),
    (1, 4, "user", "And now"), (1, 5, "assistant", " \t"), (1, 6, "assistant", "Still fine! \n"),
    (2, None, None, None), (2, 3, "system", "Be brief."), (2, 4, "user", "Hi."), (2, 5, "assistant", "Hi."),
    (3, 7, "user", "Alone."), (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
]


def frame(spark, rows=TURNS):
    return spark.createDataFrame([(*r, 9) for r in rows], SCHEMA).repartition(4)


def test_faults_edits_and_digests(spark):
    rows = {r["conv_id"]: r for r in repair_report(frame(spark)).collect()}
    r = rows[1]
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"]) == (2, 1, 1, 1)
    assert r["illegal"] == 2 and r["audit"] == "KDDDDK" and r["cost"] == 8
    assert r["repaired_sha256"] == hashlib.sha256(b"user:How are you?\nassistant:Still fine! \n").hexdigest()
    assert rows[2]["audit"] == "DKKK" and rows[2]["gaps"] == 0 and rows[2]["blank"] == 1
    assert rows[3]["audit"] == "D" and rows[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[None]["audit"] == "KK"


def test_repaired_turns(spark):
    turns = repair_conversations(frame(spark)).filter("conv_id = 2").orderBy("turn").collect()
    assert [tuple(t)[1:] for t in turns] == [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hi.")]
    assert list(repaired([("tool", "x"), ("user", "y")], "RR")) == [("user", "x"), ("assistant", "y")]
    assert list(repaired([("user", "x")], "KI")) == [("user", "x"), ("assistant", "")]


def test_empty_table(spark):
    assert repair_report(frame(spark, [])).count() == 0
    assert audit_conversations(frame(spark, [])).count() == 0
