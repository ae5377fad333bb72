"""Order MinHash fingerprints against a plain version, and documents whose keys are sparse or repeated."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import xxhash

from gridlake.llm import order_minhash
from gridlake.llm.order_minhash import LONGEST_WORD, PLACE_BITS, SLOT_BITS


def _hash(*values, seed=42):
    """64-bit hash of texts and (number, bytes) pairs in turn, signed."""
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v[0].to_bytes(v[1], "little", signed=True), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text):
    words = [w for word in re.split(r"[ \t\n\x0b\f\r]+", text) for w in [word[:LONGEST_WORD], *word[LONGEST_WORD:]]]
    seen, slots = Counter(), defaultdict(list)
    for place in range(max(1, len(words) - 1)):
        kmer = _hash(*words[place:place + 2]) >> PLACE_BITS
        hash_ = _hash((seen[kmer], 4), (kmer, 8)) >> PLACE_BITS
        slots[hash_ >> (64 - SLOT_BITS - PLACE_BITS)].append((hash_, place))
        seen[kmer] += 1
    pairs = [sorted(sorted(found)[:2], key=lambda f: f[1]) for _, found in sorted(slots.items())]
    return "".join(f"{_hash(*[(h, 8) for h, _ in pair]) & (1 << 64) - 1:016x}" for pair in pairs)


def _edited(text, following):
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _report(spark, rows):
    return order_minhash.edit_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()


def test_equals_a_plain_version_at_any_distance_of_keys(spark):
    dice = random.Random(5)
    word = lambda: "".join(dice.choices("abcde", k=dice.choice([1, 2, 3, 40])))
    texts = ["", " ", "one", " two  words ", "a b " * 300, "x" * 500, "\U0001f600" * 40, "line\r\nline\n", "y" * LONGEST_WORD, "y" * LONGEST_WORD + " z"]
    texts += [" ".join(word() for _ in range(dice.randrange(200))) for _ in range(60)]
    keys = dice.sample(range(-10**15, 10**15), len(texts) - 20) + list(range(20))  # far apart and side by side
    order = sorted(zip(keys, texts), reverse=True)
    rows = {r.doc_id: r for r in _report(spark, order)}
    assert len(rows) == len(order)
    for (key, text), (_, following) in zip(order, order[1:] + order[:1]):
        edited = _edited(text, following)
        assert rows[key].edited_sha256 == _sha(edited)
        assert rows[key].fingerprint == plain_fingerprint(text)
        assert rows[key].edited_fingerprint == plain_fingerprint(edited)


def test_repeated_keys_give_one_row_for_each_document(spark):
    texts = ["first text of all", "second text, other", "third text, longer than them", "third text, longer than them"]
    rows = _report(spark, [(1, texts[0]), (7000, texts[1]), (7000, texts[2]), (7000, texts[3])])
    order = sorted(texts[1:], key=_hash) + texts[:1]  # by falling key, then by hash
    assert sorted(r.edited_sha256 for r in rows) == sorted(_sha(_edited(a, b)) for a, b in zip(order, order[1:] + order[:1]))


def test_texts_without_white_space_are_compared_by_characters(spark):
    dice = random.Random(6)
    # Made-up texts: characters drawn from a block of Chinese ones.
    a, b = ("".join(chr(dice.randrange(0x4E00, 0x5E00)) for _ in range(300)) for _ in range(2))
    rows = {r.doc_id: r for r in _report(spark, [(1, a), (2, b), (3, b[:150] + "一" + b[150:])])}
    assert rows[2].near_edited > 0.2 and rows[3].near_next > 0.7 and rows[2].near_next < 0.1
