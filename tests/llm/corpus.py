"""Small made-up corpora for the tests, with the odd rows every job must bear."""

import random

WORDS = "the of river stone under light many small boats carry salt from far coast and trade".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "er", "ing", "é"]) for _ in range(n)).capitalize() + "."


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): prose, copies, edits, junk, a null
    text, an empty one, a long one, a null source and language, repeated rows."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(4, 40)) for _ in range(rng.randint(1, 8))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " End", texts[2].replace("the", "a", 1)]
    texts += [None, "", "   \n\t ", "one", "two words", "same " * 300, "$$$ ### " * 40,
              "\n".join(sentence(rng, 30) for _ in range(400)), "漢字 и \U0001f600 \x0b tab\there"]
    rows = [(i * 3, t, rng.choice(["en", "fr", None]), "big" if i % 3 else rng.choice(["a", "B", "ß", None]),
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + rows[5:7]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows=None, **extra):
    df = spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
    return df.repartition(5)
