"""Small made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The extra columns have names that the operators might use themselves.
SCHEMA = "doc_id long, text string, id string, key int, node string, shard int, lines string, low long"


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + i, t, "x", i, None, 1, "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int = 80, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(changes):
        words[rng.randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


ODD = [None, "", " ", "\n\n", "one", "Ünï çödé \U0001F600 text", "a" * 50_000, "word " * 20_000, prose(1), prose(1)]
