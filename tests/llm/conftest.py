"""A small invented corpus with odd rows, which all operator tests share."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark, workdir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(n: int, seed: int) -> list[str | None]:
    """Made-up prose for the tests, with copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choice(words) for _ in range(k)).capitalize() + "."
    passage = prose(60)
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "Two words", "x" * 700, "ab" * 400, "É é", "\x1c a\xa0b", "🙂 текст 日本語"]
    texts += [prose(rng.randint(1, 200)) for _ in range(n)]
    long = prose(9000)
    texts += [long, long.replace("a", "A", 3)]
    for i in range(0, n, 5):
        text = texts[11 + i]
        texts += [text, text.upper() if i % 2 else text.replace(" ", " so ", 1), prose(30) + passage + prose(20)]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows as lists, and as a DataFrame with columns named like the operators' own."""
    texts = invented_texts(60, 5)
    rows = [(i * 3, t, "xx", None if i % 11 == 0 else f"s{i % 4}", i) for i, t in enumerate(texts)]
    rows.append((9_000_000_000, rows[20][1], None, "s1", None))
    frame = spark.createDataFrame(rows, SCHEMA)
    for name in ("row", "digest", "fingerprint", "size", "start", "bucket", "_id", "score"):
        frame = frame.selectExpr("*", f"doc_id % 3 as {name}")
    return rows, frame.repartition(5).cache()


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
