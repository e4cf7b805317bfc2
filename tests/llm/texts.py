"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, _id string, kept string, size int"


def sentences(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, seed: int = 1, rows: int = 60):
    """Random texts with copies, near copies, shared passages, nulls, blanks and one long text.

    The columns ``_id``, ``kept`` and ``size`` bear names that jobs might use themselves.
    """
    rng = random.Random(seed)
    texts = [sentences(rng, rng.randint(1, 120)) for _ in range(rows)]
    passage = sentences(rng, 30)
    for i in range(0, rows, 7):
        texts[i] = texts[i] + "\n" + passage
    for i in range(3, rows - 1, 9):
        words = texts[i].split(" ")
        texts[i + 1] = " ".join([*words[:-1], "changed"]) if i % 2 else texts[i].upper()
    texts += [None, "", " \n\t", "été çà", sentences(rng, 5000), passage, passage, "a b c", "A b\nc"]
    made = [(i * 3 + 1, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", "y", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(made, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
