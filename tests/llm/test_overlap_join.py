"""Groups of overlapping documents on small made-up texts, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridlake.llm import overlap_join
from gridlake.llm.buffers import mix
from gridlake.llm.near_duplicates import near_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None, size: int = 4) -> set[tuple[str, ...]]:
    words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if w]
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts: list[str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and group[a] != group[b] and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def prose(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(count)]


def edited(words: list[str], share: float, rng: random.Random) -> str:
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)


def groups(spark, texts: list[str | None]) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, size string, block string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.overlap_groups(docs).collect()}


def copies_of_one_text() -> list[str]:
    """Many copies near the limit, the text they were made from and a chain of small steps."""
    rng, words = random.Random(3), prose(1, 200)
    chain = [prose(2, 120)]
    for k in range(12):
        chain.append([*chain[-1][:k * 9], f"step{k}", *chain[-1][k * 9 + 1:]])
    return [*(edited(words, rng.choice([0.005, 0.015, 0.02, 0.03]), rng) for _ in range(60)), " ".join(words), *map(" ".join, chain)]


def texts_of_one_template() -> list[str]:
    """Texts that differ in one place only, some too much to be similar, with a second, shorter template."""
    rng, words = random.Random(4), prose(5, 150)
    fill = lambda count: [f"own{rng.random()}" for _ in range(count)]
    return [" ".join([*words[:70], *fill(rng.randint(1, 30)), *words[70:150 - 5 * (k % 2)]]) for k in range(60)]


def odd_texts() -> list[str | None]:
    long = prose(7, 20_000)
    return [None, "", " \n ", "a", "A", "a b", "a b c d e", "É", " ".join(long), " ".join(long[:-900]), " ".join(long[:-4000]), "x" * 70_000, "x" * 69_999, "a", None]


@pytest.mark.parametrize("texts", [copies_of_one_text(), texts_of_one_template(), odd_texts(), [*texts_of_one_template()[:20], *copies_of_one_text()[:30], *odd_texts()]])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    assert groups(spark, texts) == brute_groups(texts)


def test_no_documents(spark):
    assert groups(spark, []) == {}


def test_similar_rows_share_a_block():
    rng, bands = np.random.default_rng(1), overlap_join.SizeBands(85)
    for size in [*range(7, 60), 100, 300, 2000]:
        for _ in range(10):
            row = np.unique(mix(rng.integers(1, 1 << 62, size).astype(np.uint64)))
            drop = rng.integers(0, int(0.15 * len(row)) + 1)
            add = int((len(row) - drop) / 0.85 - len(row))
            other = np.unique(np.concatenate([row[rng.permutation(len(row))[drop:]], mix(rng.integers(1, 1 << 62, max(0, add)).astype(np.uint64))]))
            both = len(np.intersect1d(row, other))
            assert 100 * both >= 85 * (len(row) + len(other) - both)
            assert np.intersect1d(overlap_join.row_blocks(row, bands), overlap_join.row_blocks(other, bands)).size
            assert overlap_join.overlaps([other, row], [row, row], np.array([0, 1]), 85).tolist() == [both, len(row)]


@pytest.mark.parametrize("groups", [near_duplicates, overlap_join.overlap_groups])
def test_labels_are_not_sent_through_the_driver(spark, capsys, groups):
    words = prose(5, 60)
    docs = spark.createDataFrame([(k, " ".join(words[:60 - k])) for k in range(4)], "doc_id long, text string")
    found = groups(docs)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r.component_id for r in found.collect()} == {0}
