"""Near duplicates and shared lines against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from roadsense.llm import near_duplicates
from roadsense.llm.line_dedup import CuckooFilter, LineIndex, dedup_lines
from roadsense.llm.near_duplicates import near_duplicate_groups

from .texts import ODD, documents, edited, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def groups(texts: list[str | None], size: int, threshold: int) -> list[int]:
    """The smallest document reachable from each, over all pairs."""
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_those_over_all_pairs(spark, monkeypatch, small):
    """With tiny limits, nodes branch again and again and large groups are compared in parts."""
    if small:
        monkeypatch.setattr(near_duplicates, "NODE_DOCS", 6)
        monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 900)
    texts = [edited(prose(i % 3), i, i % 7) for i in range(60)] + [prose(100 + i) for i in range(20)] + ODD
    rows = near_duplicate_groups(documents(spark, texts), shingle=3, threshold=80).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups(texts, 3, 80)))


def test_groups_of_no_rows_and_of_rows_without_id(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, prose(1)), (5, prose(1)), (5, prose(2)), (7, prose(2))], "doc_id long, text string")
    found = near_duplicate_groups(rows).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (5, 5), (5, 5), (7, 5)]


def without_shared_lines(texts: list[str | None]) -> list[str]:
    holders: dict[str, set[int]] = {}
    keys = [[line.strip(" \t\n\x0b\x0c\r").lower() for line in (t or "").split("\n")] for t in texts]
    for i, own in enumerate(keys):
        for key in own:
            if len(key) >= 20:
                holders.setdefault(key, set()).add(i)
    last = {key: max(ids) for key, ids in holders.items() if len(ids) >= 3}
    return ["\n".join(line for line, key in zip((t or "").split("\n"), own, strict=True) if last.get(key, i) == i)
            for i, (t, own) in enumerate(zip(texts, keys, strict=True))]


SHARED = ["All of this line is shared", "\tALL of this line is shared  ", "too short", "another line that repeats"]
TEXTS = [f"{SHARED[i % 2]}\n{prose(i, 5)}\n{SHARED[2]}\n\n{SHARED[3] if i % 3 else ''}" for i in range(12)] + ODD


def test_shared_lines_equal_brute_force_and_keep_columns(spark):
    docs = documents(spark, TEXTS)
    cleaned = dedup_lines(docs)
    assert cleaned.columns == docs.columns
    assert [r.text or "" for r in cleaned.orderBy("doc_id").collect()] == without_shared_lines(TEXTS)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_line_index_takes_documents_back(spark):
    """After adding and removing a batch, and after opening the index again, results are as before."""
    index = LineIndex(spark, shards=4)
    docs, more = documents(spark, TEXTS), documents(spark, [SHARED[0], "a line of the second batch only"] * 3, first=100)

    def cleaned(i: LineIndex) -> list[str]:
        return [r.lines.text or "" for r in i.clean(docs).orderBy("doc_id").collect()]

    index.add(docs)
    before = cleaned(index)
    assert before == without_shared_lines(TEXTS)
    index.add(more)
    assert cleaned(index) != before
    assert index.clean(more).where("lines.n_dropped > 0").count() == 4
    index.remove(more)
    assert cleaned(LineIndex(spark, index.folder, shards=4)) == before


def test_cuckoo_filter_holds_what_was_added():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64)
    found = CuckooFilter.sized(5000)
    assert found.add(keys) and found.contains(keys).all()
    found.remove(keys[:2500])
    assert found.contains(keys[2500:]).all() and found.contains(keys[:2500]).mean() < 0.01
