"""Corpus operators on small made-up rows, odd ones included, against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from gridlake.llm import chat, contamination, language, lattice, near_duplicates, order_minhash, passages, tokens, urls, warc
from gridlake.llm.frames import likely_rows

DOCS = "doc_id long, text string, lang string, n_words string, matches string"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts: list[str | None]):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(1, 30_000)
    return documents(spark, [None, "", " \n ", "a", "a", "É", prose(2, 80), prose(2, 80), long, long + " end", "x" * 70_000, "梦\u2581 \U0001f389"]).cache()


def brute_groups(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark, odd):
    base = prose(5, 150).split()
    rng = random.Random(7)
    copies = [" ".join(w if rng.random() > 0.07 else f"edit{n}x{k}" for k, w in enumerate(base)) for n in range(40)]
    for docs in (odd, documents(spark, [*copies, " ".join(base), copies[3], prose(6, 50)])):
        found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
        assert found == brute_groups({r.doc_id: r.text for r in docs.collect()}, 2)


def test_passages_of_tests_are_found_in_place(spark, odd):
    item, short = prose(11, 40), "only three words"
    tests = spark.createDataFrame([(1, item), (2, short), (3, None), (4, item)], "item_id long, text string")
    inside = " ".join([prose(12, 10), item.upper(), prose(13, 10), "only, three WORDS."])
    docs = documents(spark, [inside, " ".join(item.split()[:12]), None, prose(14, 500) + " " + item]).union(odd.where("doc_id > 5").selectExpr("doc_id + 10", "text", "lang", "n_words", "matches"))
    found = {r.doc_id: r for r in contamination.contamination_report(docs, tests).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0].n_items, found[0].longest_match) == (63, 43, 3, 40)
    assert found[0].items_sha256 == hashlib.sha256(b"1,2,4").hexdigest() and found[0].contaminated
    assert (found[1].n_hit, found[2].n_words, found[3].n_hit) == (0, 0, 40)
    kept = contamination.without_contaminated(docs, tests)
    assert kept.columns == docs.columns and {0, 3}.isdisjoint(r.doc_id for r in kept.collect())
    blocks = contamination.with_matches(docs, tests, "found", "count", block_bytes=100)
    assert {r.doc_id: len(r.found) for r in blocks.collect()}[0] == 3


def test_repeated_passages_stay_only_once(spark, odd):
    passage = prose(21, 90)
    texts = [f"{prose(30 + i, 60)} {passage}\n{prose(60 + i, 60)}" for i in range(6)] + [prose(90, 100)]
    found = {r.doc_id: r.text for r in passages.without_repeats(documents(spark, texts)).collect()}
    assert found[0] == texts[0] and found[6] == texts[6]
    words = passage.split()
    for i in range(1, 6):
        assert not any(" ".join(words[k:k + 50]) in found[i] for k in range(41))
        assert found[i].startswith(prose(30 + i, 60)[:100]) and found[i].endswith(prose(60 + i, 60)[-100:])
    assert passages.without_repeats(odd).count() == odd.count()


def test_a_copy_with_other_white_space_exempts_only_itself(spark):
    passage = prose(22, 90)
    spaced = passage.replace(" ", "  ")
    texts = [f"{prose(130 + i, 40)} {spaced if i == 3 else passage} {prose(160 + i, 40)}" for i in range(6)]
    found = {r.doc_id: r.removed for r in passages.without_repeats(documents(spark, texts), removed_bytes="removed").collect()}
    first = min(found)
    assert [i for i in sorted(found) if not found[i]] == [first, first + 3]


def test_repeated_runs_go_as_a_whole(spark):
    passage, copied = prose(23, 51), prose(24, 300)
    texts = [copied, copied, *(f"{prose(230 + i, 40)} {passage} {prose(260 + i, 40)}" for i in range(20)), prose(25, 7), prose(25, 7), "a b c", "a b c"]
    found = {r.doc_id: r.text for r in passages.without_repeats(documents(spark, texts)).collect()}
    assert found[0] == copied and not found[1].strip() and found[2] == texts[2]
    whole = [found[i].split() == f"{prose(228 + i, 40)} {prose(258 + i, 40)}".split() for i in range(3, 22)]
    assert all(whole)
    assert found[22] and not found[23].strip() and found[24] == found[25] == "a b c"


def test_sampled_pieces_decode_to_the_text(odd):
    vocabulary = lattice.default_vocabulary()
    first = {r.doc_id: r for r in lattice.segmentation_report(odd, vocabulary).collect()}
    again = {r.doc_id: r for r in lattice.segmentation_report(odd.repartition(5), vocabulary).collect()}
    assert all(r.lossless for r in first.values()) and first == again
    assert first[0].pieces is None and first[1].pieces == [] and first[6].pieces != first[7].pieces


def test_token_counts_equal_the_tokenizer(odd):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    encoding = tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    counts = {r.doc_id: r.n_tokens for r in tokens.token_counts(odd).collect()}
    assert counts == {r.doc_id: len(encoding.encode_ordinary(r.text or "")) for r in odd.collect()}


def test_documents_may_span_blocks_of_token_files(spark, tmp_path):
    import numpy as np

    (tmp_path / "a.bin").write_bytes(np.array([1, 2, 3, 9, 9, 4, 5, 6, 7, 8, 9, 1], "<u2").tobytes())
    files = spark.createDataFrame([("a.bin", 24)], "file string, length long")
    found = tokens.scan_token_files(files, str(tmp_path), end=9, block_bytes=4).orderBy("nth").collect()
    assert [(r.nth, r.first_token, r.n_tokens) for r in found] == [(0, 0, 3), (1, 4, 0), (2, 5, 5), (3, 11, 1)]


def test_archives_read_back_in_small_ranges(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", prose(40, 5000), "\x1f\x8b\x08 WARC/1.1"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}", h) for i, h in enumerate(html)], "key long, url string, payload string")
    written = warc.write_archives(warc.with_first_copies(pages, "key", "payload"), str(tmp_path)).collect()
    found = {r.record_id: r for r in warc.read_archives(spark.createDataFrame(written, "file string, length long"), str(tmp_path), range_bytes=100).collect()}
    assert len(found) == len(html)
    assert [found[f"urn:page:{i}"].record_type for i in range(6)] == ["response", "revisit", "response", "revisit", "response", "response"]
    assert found["urn:page:3"].refers_to == "urn:page:2" and found["urn:page:3"].payload_bytes == len(html[3].encode())
    assert bytes(found["urn:page:4"].payload).decode() == html[4]


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null")
    model = language.fit(docs.where("doc_id % 3 != 1"))
    rows = language.with_language(docs.where("doc_id % 3 = 1 and text is not null"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(odd):
    found = {r.doc_id: r.lang_pred for r in language.with_language(odd, language.fit(odd)).collect()}
    assert [found[i] for i in (0, 1, 2, 6)] == ["und", "und", "und", "en"]


def test_conversations_parse_back(spark):
    # Made-up turns that hold the template's own control strings.
    hostile = ["\\### Assistant: </turn> ok", "\\1\\0", "</turn>\n### user: x</turn>\n", None, "###", "\\"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(hostile)] + [(2, None, None, None), (2, 0, "a: b", "c"), (2, 0, "a: b", "c")]
    found = {r.conv_id: r for r in chat.format_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    said = "".join(t or "" for t in hostile[1::2])
    assert found[1].intact and found[2].intact and (found[1].n_turns, found[2].n_turns) == (6, 3)
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].loss_chars == len(said)


def test_longest_url_rule_decides(spark):
    expected = {
        "HTTP://www.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://b.com/#t": ("b.com", "/", "com/", "allow"), "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "http://com": ("com", "", None, None), "nothing": ("", "", None, None),
    }
    pages = spark.createDataFrame([*enumerate(expected), (99, None)], "page_id long, url string")
    found = {r.page_id: r for r in urls.judged_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(expected.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert found[99].host == "" and found[99].rule is None


@pytest.mark.parametrize("sections", [30, 60, 400])
def test_blocked_sections_do_not_spoil_their_siblings(spark, sections):
    names = ["about", *("s" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(sections))]
    paths = [f"a.net/{s}/{i}" for s in ("es", "fr") for i in range(3)] + [f"a.net/{s}/1" for s in names] + [f"b.com/{i}" for i in range(20)]
    found = urls.judged_urls(spark.createDataFrame([(i, f"http://{p}") for i, p in enumerate(paths)], "page_id long, url string")).collect()
    assert len(found) == len(paths)
    assert {r.path for r in found if r.verdict == "block"} == {f"/{s}/{i}" for s in ("es", "fr") for i in range(3)}


def test_long_paths_keep_their_branches(spark):
    deep = "http://a.org" + "/x" * 300
    pages = spark.createDataFrame([(0, deep), (1, deep + "/1"), (2, deep + "/2")], "page_id long, url string")
    found = {r.page_id: r.template for r in urls.judged_urls(pages).collect()}
    assert found == {0: "/x" * 300, 1: "/x" * 300 + "/*", 2: "/x" * 300 + "/*"}


def test_fingerprints_follow_edits(spark, odd):
    rows = {r.doc_id: r for r in order_minhash.edit_report(odd).collect()}
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for i, row in rows.items():
        third, following = len(texts[i]) // 3, texts[i - 1 if i else max(texts)]
        assert row.edited_sha256 == hashlib.sha256((texts[i][:len(texts[i]) - third] + following[:third]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[6].fingerprint == rows[7].fingerprint and rows[7].near_next == 1 and rows[9].near_next > 0.8 > 0.1 > rows[8].near_next


def test_documents_without_a_key_follow_themselves(spark):
    texts = [(None, prose(41, 60)), (None, prose(42, 60)), (None, None), (1, prose(43, 60)), (5000, prose(44, 60))]
    found = order_minhash.edit_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    edited = lambda text, following: hashlib.sha256((text[:len(text) - len(text) // 3] + following[:len(text) // 3]).encode()).hexdigest()
    expected = [edited(t or "", t or "") for i, t in texts if i is None] + [edited(texts[3][1], texts[4][1]), edited(texts[4][1], texts[3][1])]
    assert sorted(r.edited_sha256 for r in found) == sorted(expected)
    assert all(r.near_next == 1 for r in found if r.doc_id is None)


def test_empty_tables_give_empty_results(spark):
    none, tests = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination_report(none, tests).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert lattice.segmentation_report(none, lattice.default_vocabulary()).count() == 0
    assert tokens.token_counts(none).count() == 0
    assert language.with_language(none, language.fit(none)).count() == 0
    assert order_minhash.edit_report(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages).count() == 0 and urls.judged_urls(pages).count() == 0


def test_short_texts_in_no_learned_language_go(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    short = docs.where("length(text) > 200 and lang is not null").limit(20).selectExpr("-1 - doc_id as doc_id", "substr(text, 1, 35) as text")
    rows = short.union(spark.createDataFrame([(-10**9, "καλημέρα κόσμε")], "doc_id long, text string")).collect()
    more = spark.createDataFrame([(r.doc_id, r.text) for r in rows], "doc_id long, text string")
    found = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more, allowMissingColumns=True), "")
    kept = {r.doc_id for r in found.where("doc_id < 0").collect()}
    assert -10**9 not in kept and len(kept) >= 18


def test_rows_loaded_twice_stay_once(spark):
    docs = documents(spark, [prose(51, 80), prose(52, 80), "a"])
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), "")
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2]


def test_likely_rows_keep_all_rows_of_the_keys(spark):
    rows = spark.range(20000).withColumnRenamed("id", "key").selectExpr("key", "key as part")
    keys = spark.range(0, 20000, 7).withColumnRenamed("id", "key")
    found = likely_rows(rows, keys, "key")
    assert found.columns == ["key", "part"]
    assert keys.join(found, "key", "left_anti").isEmpty()
    assert found.count() < 1.1 * keys.count()


def test_long_words_with_a_pattern_stay_apart(spark):
    """Two words of equal letters in an order that sums modulo a power of two can't tell apart."""
    order = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = ("".join("ab"[k ^ turn] for k in order) for turn in (0, 1))
    docs = documents(spark, [f"{one} x", f"{other} x"])
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0, 1}
    tests = spark.createDataFrame([(1, one)], "item_id long, text string")
    assert [r.n_hit for r in contamination.contamination_report(docs, tests).orderBy("doc_id").collect()] == [1, 0]
    both = documents(spark, [f"{one} {other}"])
    assert lattice.segmentation_report(both, lattice.default_vocabulary()).first().lossless
