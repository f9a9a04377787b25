"""Small document tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def texts(seed: int = 1) -> list[str | None]:
    """Plain texts, copies, light and heavy edits, and odd ones."""
    rng = random.Random(seed)
    out: list[str | None] = [None, None, "", "", " \n\t ", "one", "One", "one two three", "ÄB äb",
                             "tab\tand\x0bothers", "x" * 3000, " ", "a b c d e", "a b c d f"]
    for _ in range(12):
        base = sentence(rng, rng.randrange(30, 300))
        out += [base] * rng.choice([1, 2, 3])
        out += [edited(rng, base, e) for e in (1, 2, 4, 8, 16)]
    base = sentence(rng, 120)
    out += [edited(rng, base, 3) for _ in range(40)]
    out.append(sentence(rng, 20_000))
    return out


def table(spark, rows: list[str | None], extra: list[tuple] = ()):
    data = [(i * 3 + 1, t, "en", None if i % 11 == 0 else f"s{i % 3}", 1) for i, t in enumerate(rows)]
    return spark.createDataFrame([*data, *extra], SCHEMA).repartition(5)
