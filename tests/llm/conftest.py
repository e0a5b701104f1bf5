"""Small made-up documents with the odd rows that every text operator must take."""

import random

import pytest

WORDS = "The the of and RIVER stone été über niño cloud | ## <|endoftext|> 42 a, b. don't green light".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    texts = [None, "", " \n\t\n ", "one", "Two words", "...\n###", "\n\n", "naïve", *[prose(i, 40 + 7 * i) for i in range(20)]]
    texts += [texts[10]] * 12 + [texts[11] + " more", prose(99, 9000), "x" * 50_000, "same line\n" * 30]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[9]]  # one row repeated as a whole


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """With columns named like those that operators add."""
    return spark.createDataFrame(odd_texts, "doc_id long, text string, found string, shard int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
