"""Small tables made up for the tests: nulls, empty and long texts, repeated rows, and columns that clash with results."""

from __future__ import annotations

import random

EXTRA = "n_words string, SCORE int, part string, block string, fingerprint string, text_ string"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + EXTRA
VOCABULARY = [a + b for a in ("ba", "Do", "ki", "lu", "me", "é") for b in ("n", "ras", "t", "ß", "mo", "77")]


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choices(VOCABULARY, k=n))
    shared = say(50)
    found = [say(rng.randint(1, 90)) for _ in range(40)]
    found += [f"{say(20)}\n{shared}\t{say(5)}", f"{shared} {say(40)}", shared, "a b " * 40, "x" * 5000, say(9000)]
    return found + [found[3], found[3], found[3] + " more", None, "", "  \n", "!!! 12", "\u3000", "one"]


def documents(spark, seed: int = 1):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts(seed))]
    rows += [rows[5], rows[5], (None, rows[7][1], "en", "a", 1), (None, None, None, None, None)]
    return spark.createDataFrame([(*r, "own", 7, None, "b", "f", "t") for r in rows], SCHEMA).repartition(3)


def none(spark):
    return spark.createDataFrame([], SCHEMA)
