"""Exact copies, near-duplicates and shared passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pulsegrid.llm import exact_dedup, passages, simhash
from pulsegrid.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def documents(spark, texts):
    """Documents with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", None, "x") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


ODD = [None, "", " \t\n", "a  b", "a b", "a\nb", "A b", "a b", "é b", "x" * 200_000, "x" * 200_000, "a b"]


@pytest.mark.parametrize("capacity,bits", [(20_000, 12), (1, 4)])
def test_exact_groups(spark, capacity, bits):
    groups = {}
    for i, text in enumerate(ODD):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = exact_dedup.deduplicate(documents(spark, ODD), capacity, bits).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(ODD)


def test_overfull_buckets_split(spark):
    entries = spark.range(1000).selectExpr("xxhash64(id) as key")
    table = exact_dedup.directory(entries, capacity=50, max_bits=8).distinct().collect()
    depths = {r["slot"]: r["depth"] for r in table}
    keys = [r["key"] & (2 ** 64 - 1) for r in entries.collect()]
    for slot, depth in depths.items():
        shared = [k for k in keys if k >> (64 - depth) == slot >> (8 - depth)]
        above = [k for k in keys if k >> (65 - depth) == slot >> (9 - depth)]
        assert len(shared) <= 50 < len(above)


def brute_components(prints, distance):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("distance,crowd", [(2, 1000), (2, 1), (1, 1)])
def test_links_connect_what_lies_close(spark, distance, crowd):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints)[:10]:  # chains and stars of near fingerprints
        for _ in range(12):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3))))
            prints.add(p)
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), distance, crowd)
    found = {r["node"] % 2 ** 64: r["component"] % 2 ** 64 for r in components(links).collect()}
    want = brute_components(prints, distance)
    for a in prints:
        for b in prints:
            assert (want[a] == want[b]) == (found.get(a, a) == found.get(b, b))


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    long = words(rng, 3000)
    texts = [None, "", long, long.upper(), f"{long} end", words(rng, 3000), "one two", "ONE\ttwo"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i]["component_id"] for i in range(8)] == [0, 0, 2, 2, 2, 5, 6, 6]
    assert rows[0]["fingerprint"] == "0" * 16
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_long_texts_hash_in_pieces(monkeypatch):
    text = words(random.Random(2), 500).encode()
    whole = simhash.fingerprint_of(text, 3)
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint_of(text, 3) == whole


def test_compact_windows_are_the_maximal_ranges_of_a_minimum():
    hashes = np.random.default_rng(3).permutation(300).astype(np.uint64)
    want = set()
    for anchor, value in enumerate(hashes):
        first = last = anchor
        while first and hashes[first - 1] > value:
            first -= 1
        while last + 1 < len(hashes) and hashes[last + 1] > value:
            last += 1
        if last - first + 1 >= 20:
            want.add((first, anchor, last))
    assert set(passages.compact_windows(hashes, 20)) == want


def test_shared_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    edited = passage.split()
    edited[30] = "changed"
    short = words(rng, 30)
    texts = [f"{words(rng, 80)} {passage} {words(rng, 40)}", words(rng, 300), None, "", passage,
             f"{words(rng, 10)} {' '.join(edited)}", f"{short} {words(rng, 90)}", f"{words(rng, 90)} {short}"]
    rows = passages.shared_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows} == {0, 4, 5}
    first = next(r for r in rows if r["doc_id"] == 0)
    assert (first["first_word"], first["end_word"]) == (80, 140)
    assert passages.shared_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("line,times", [(40, 30), (7, 60), (1, 400)])
def test_a_repeated_line_is_shared_from_end_to_end(spark, line, times):
    rng = random.Random(6)
    block = " ".join([words(rng, line)] * times)
    rows = passages.shared_passages(documents(spark, [f"{words(rng, 60)} {block} {words(rng, 70)}" for _ in range(2)])).collect()
    assert [(r["first_word"], r["end_word"]) for r in rows] == [(60, 60 + line * times)] * 2


def test_a_header_between_varied_records_hides_no_passage(spark):
    rng = random.Random(7)
    header = words(rng, 12)
    records = [f"{header} {words(rng, 8)}" for _ in range(240)]
    texts = [" ".join(records[:120]), " ".join(records[120:180] + records[50:54] + records[180:])]
    rows = {r["doc_id"]: r for r in passages.shared_passages(documents(spark, texts)).collect()}
    assert rows[0]["first_word"] <= 1000 and rows[0]["end_word"] >= 1080
    assert rows[1]["first_word"] <= 1200 and rows[1]["end_word"] >= 1280


def test_neighbouring_passages_keep_their_own_partners(spark):
    rng = random.Random(8)
    x, y, z = (words(rng, 80) for _ in range(3))
    rows = passages.shared_passages(documents(spark, [z, x, f"{z} {y}", f"{x} {y}"])).collect()
    assert {(r["doc_id"], r["first_word"], r["end_word"], r["other_id"]) for r in rows} == {
        (0, 0, 80, 2), (2, 0, 80, 0), (1, 0, 80, 3), (3, 0, 80, 1), (2, 80, 160, 3), (3, 80, 160, 2)}


def test_edited_passages_meet_behind_documents_with_the_same_phrases(spark):
    rng = random.Random(9)
    phrases, texts = [], []
    for i in range(12):
        passage = words(rng, 50).split()
        phrases += [f"{' '.join(passage[k:k + 5])} {words(rng, 3)}" for k in range(46)]
        edited = passage[:30] + ["changed"] + passage[30 + i % 2:]
        texts += [f"{words(rng, 60)} {' '.join(p)} {words(rng, 60)}" for p in (passage, edited)]
    rows = passages.shared_passages(documents(spark, [" ".join(phrases), *texts])).collect()
    found = {(r["doc_id"], r["other_id"]) for r in rows}
    assert len(found) >= 22 and found <= {(a, a + 1 if a % 2 else a - 1) for a in range(1, 25)}


def test_recall_of_exact_and_edited_passages_among_common_lines(spark):
    """Half of the passages hold a line of 30 words that stands in many other documents too."""
    rng = random.Random(10)
    line, want, texts = words(rng, 30), set(), []
    for i in range(60):
        passage = f"{words(rng, 25)} {line if i % 2 else words(rng, 30)} {words(rng, 25)}".split()
        edited = list(passage)
        for at in rng.sample(range(len(passage)), i % 3):  # none, one or two other words
            edited[at] = "changed"
        want |= {(len(texts), len(texts) + 1), (len(texts) + 1, len(texts))}
        texts += [f"{words(rng, 60)} {' '.join(p)} {words(rng, 60)}" for p in (passage, edited)]
    texts = [f"{words(rng, 40)} {line} {words(rng, 40)}" for _ in range(300)] + texts
    rows = passages.shared_passages(documents(spark, texts)).collect()
    found = {(r["doc_id"] - 300, r["other_id"] - 300) for r in rows}
    assert found <= want and len(found) >= 0.9 * len(want)


@pytest.mark.parametrize("few", [16, 0])
def test_no_passage_is_lost_behind_documents_with_the_same_line(spark, monkeypatch, few):
    """Each passage of 50 words has 40 in common with 18 other documents."""
    monkeypatch.setattr(passages, "FEW", few)
    rng = random.Random(11)
    texts = []
    for line in [words(rng, 40) for _ in range(8)]:
        shared = [words(rng, 10).split() for _ in range(10)]
        texts += [f"{words(rng, 60)} {' '.join(p[:5])} {line} {' '.join(p[5:])} {words(rng, 60)}" for p in shared for _ in range(2)]
    rows = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in rows} == {(i, i ^ 1) for i in range(len(texts))}


def test_copies_behind_a_document_with_the_same_line_are_not_paired(spark, monkeypatch):
    verified, links = passages.verified, []
    monkeypatch.setattr(passages, "verified", lambda found, *rest: links.append(found.count()) or verified(found, *rest))
    rng = random.Random(12)
    line = words(rng, 40)
    texts = [f"{words(rng, 60)} {line} {words(rng, 60)}"] + 40 * [f"{words(rng, 60)} {line} {words(rng, 60)}"]
    rows = passages.shared_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in rows if r["other_id"] == 1} == set(range(2, 41))
    assert links[1] <= 10 * len(texts)
