"""Small tables that hold the odd rows every corpus operator must cope with."""

import random

import pytest

WORDS = "alpha beta gamma delta river stone cloud maple tiger lemon orbit piano quartz velvet window yonder".split()


def prose(seed: int, n: int = 60) -> str:
    """Made-up prose: distinct word sequences for distinct seeds."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, a clashing column name."""
    rows = [(1, prose(1), "x"), (2, prose(1), "x"), (3, None, None), (4, "", "x"), (5, " \n\t", "x"),
            (6, prose(6, 30_000), "x"), (7, "word", None), (7, "word", None), (None, prose(8), "x"),
            (9, "é" * 50 + " ́x " + prose(9), "x"), (10, "9" * 20_000, "x"), (11, "a" * 20_000 + "@", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, kept string")
