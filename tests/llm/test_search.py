"""Ranked search against SQL, and spelling groups against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest

from roadsense.llm.lexical_search import SEARCH_SQL, search
from roadsense.llm.spelling import spelling_variants

from .texts import ODD, documents, edited, prose

TEXTS = [*ODD, *(edited(prose(i % 7, 60, 90), i, i % 9) for i in range(400)), *[prose(3, 60, 90)] * 70, "W1 w1 w2, w3?"]
#: Items with few terms, no terms, a repeated text and one that no document matches.
ITEMS = [(0, prose(3, 40, 90)), (1, "w1 W2 w2"), (2, None), (3, ""), (4, "w1 W2 w2"), (5, "absent"), (6, "one text word")]


@pytest.mark.parametrize("part_chars", [100, 16_000_000])
def test_search_equals_its_sql(spark, part_chars):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = search(documents(spark, TEXTS), benchmark, part_chars=part_chars).collect()
    database = duckdb.connect()
    database.register("documents", pd.DataFrame({"doc_id": range(len(TEXTS)), "text": TEXTS}))
    database.register("benchmark", pd.DataFrame(ITEMS, columns=["item_id", "text"]))
    assert sorted(map(tuple, found)) == sorted(database.execute(SEARCH_SQL).fetchall())


def test_search_of_nothing(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(documents(spark, TEXTS).where("doc_id < 0"), benchmark).collect() == []
    assert search(documents(spark, TEXTS), benchmark.where("item_id < 0")).collect() == []


def misspelt_texts() -> list[str | None]:
    """Made-up words with slips, accents and ties, in documents of twenty words."""
    rng, letters = random.Random(5), "abe\u00e9\u00fc\u00d7"
    words = ["".join(rng.choices(letters, k=rng.randrange(4, 8))) for _ in range(60)]
    drawn = rng.choices(words, [1 / (i + 1) for i in range(60)], k=4000)
    for i in range(0, len(drawn), 9):
        at = rng.randrange(len(drawn[i]))
        drawn[i] = drawn[i][:at] + rng.choice(["", "a", "E", "ab"]) + drawn[i][at + 1:]
    return [*ODD, "a" * 300 + " " + "a" * 299, "a" * 300 + "," + "a" * 299, "a" * 300 + "1" + "a" * 299,
            *(" ".join(drawn[i:i + 20]) for i in range(0, len(drawn), 20))]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("pass_words", [100, 1_000_000])
def test_spelling_groups_equal_all_pairs(spark, pass_words):
    texts, lower = misspelt_texts(), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    forms = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    found = spelling_variants(documents(spark, texts), pass_words=pass_words).collect()
    assert len(forms) > 20
    assert sorted(map(tuple, found)) == sorted(
        (w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


def test_spelling_groups_of_nothing(spark):
    assert spelling_variants(documents(spark, [None, "", "a b", "once"])).collect() == []
