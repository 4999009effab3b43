"""Invented documents for the tests: prose from a small vocabulary, copies, shared passages, and odd rows."""

from __future__ import annotations

import random

WORDS = "the of and to in river stone light under maple quiet harbor winter glass paper engine north field".split()
#: Made up for the tests: empty, blank and null texts, a lone word, odd spaces, capitals outside ASCII.
ODD = [None, "A, b. c., d!, É. <|endoftext|>, x.Y, ²,", "A <|ENDOFTEXT|> b<|EndOfText|>. <|endoftext|>.", "", "  \n\t", "Word", "a\x0bb\x0cc\r\nd", "ÉTÉ été Été   wide", "x" * 5000, "\n\n\n", "word word word word"]


def prose(rng: random.Random, n: int) -> str:
    out = []
    for i in range(n):
        word = rng.choice(WORDS) + rng.choice(["", "", "", "s", "ed", "Ing", "ÿ"])
        out.append(word + rng.choice([" ", " ", " ", " ", ". ", ", ", "\n", "  "]))
    return "".join(out)


def documents(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    passage, line = prose(rng, 30), "Subscribe to OUR letter"
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        kind = i % 6
        if kind == 0 or not rows:
            text = prose(rng, rng.randint(1, 300))
        elif kind == 1:
            text = rng.choice(rows)[1]
        elif kind == 2:
            words = (rng.choice(rows)[1] or "x").split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif kind == 3:
            text = prose(rng, 20) + passage + prose(rng, 40)
        elif kind == 4:
            text = f"{prose(rng, 10)}\n  {line.upper() if i % 4 else line}\t\n{prose(rng, 10)}"
        else:
            text = (prose(rng, 7) + " ") * rng.randint(1, 12)
        rows.append((i, text))
    rows += [(n + i, text) for i, text in enumerate(ODD)]
    return rows


def frame(spark, rows, columns: str = "doc_id long, text string", files: int = 4):
    return spark.createDataFrame(rows, columns).repartition(files)
