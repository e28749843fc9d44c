"""Shards, source mix, packing and token counts against their definitions."""

from __future__ import annotations

import heapq
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm import mixing, packing, sharding
from pulsegrid.llm.token_counts import TokenCounts
from pulsegrid.llm.tokens import BYTE_BPE, folder
from tests.llm.test_duplicates import documents, words


def test_shards_move_only_into_a_new_one(spark):
    docs = documents(spark, [None, "", "é"] + ["a"] * 3000)
    rows = sharding.place(docs, sharding.even_tree(16)).collect()
    assert [(r["size"], r["text_crc32"]) for r in sorted(rows)[:3]] == [(1, 0), (1, 0), (3, zlib.crc32("é".encode()))]
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(r["grown_shard"] == 16 for r in rows) < 260
    assert sharding.place(documents(spark, []), sharding.even_tree(16)).isEmpty()


def test_changed_weight_moves_rows_only_around_its_subtree(spark):
    before = sharding.even_tree(8, racks=2, per_rack=2)
    after = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in before]
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    moved = ids.select(sharding.shard_of("doc_id", before).alias("a"), sharding.shard_of("doc_id", after).alias("b"))
    region = {s.number: s.region for s in before}
    for a, b in moved.where("a <> b").distinct().collect():
        assert region[b] == "region-0"


def test_quotas_follow_the_highest_quotients(spark):
    rng = random.Random(6)
    target = {f"s{i:02}": rng.random() * 10 ** rng.randint(0, 4) for i in range(25)}
    for blocks in (0, 1, 30, 997):
        heap = [(-t, s, 0) for s, t in target.items()]
        heapq.heapify(heap)
        want = Counter()
        for _ in range(blocks):
            _, s, k = heapq.heappop(heap)
            want[s] += 1
            heapq.heappush(heap, (-target[s] / (2 * k + 3), s, k + 1))
        shares = spark.createDataFrame([(s, t, blocks) for s, t in target.items()], "source string, target double, blocks long")
        assert {r["source"]: r["quota"] for r in mixing.apportion(shares).collect()} == {s: want[s] for s in target}


def test_mix_meets_targets_and_gives_those_words(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, "", words(rng, rng.randint(1, 90))]), rng.choice(["a", "b", "c", "d", None]), 1)
            for i in range(400)] + [(1000, words(rng, 40), "small", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mixing.mix(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target, size = Counter(), {}, {}
    for r in mixed:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]], size[source[r["doc_id"]]] = r["target"], r["source_size"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["small"] == 3 * size["small"]
    for s in target:
        assert abs(taken[s] - target[s]) <= 20 and target[s] <= 3 * size[s]
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    words_out = Counter()
    for r in out.collect():
        words_out[r["doc_id"]] += len(r["text"].split())
    assert words_out == Counter({r["doc_id"]: r["taken"] for r in mixed if r["taken"]})
    assert mixing.mix(docs.limit(0)).isEmpty() and mixing.mixed_documents(docs.limit(0)).isEmpty()


def test_pack_keeps_every_token_once():
    rng = random.Random(8)
    for n in (1, 2, 7, 300):
        lengths = [rng.randint(1, 64) for _ in range(n)]
        sequences = packing.pack(lengths, 64)
        held = Counter((p, t) for parts in sequences for p, a, b in parts for t in range(a, b))
        assert held == Counter((p, t) for p, length in enumerate(lengths) for t in range(length))
        sizes = [sum(b - a for _, a, b in parts) for parts in sequences]
        assert max(sizes) <= 64
        assert sum(64 - s for s in sizes if s & (s - 1)) < 64


def test_packed_pieces_round_trip(spark):
    rng = random.Random(9)
    texts = [None, "", "<|endoftext|>", "漢字 and ελληνικά", words(rng, 2000)] + [words(rng, rng.randint(1, 300)) for _ in range(60)]
    fresh = Tokenizer.from_file(os.path.join(folder(), f"{BYTE_BPE}.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    packed = packing.pack_documents(documents(spark, texts), folder()).collect()
    shuffled = documents(spark, texts).repartition(7).orderBy(F.desc("doc_id"))
    assert sorted(packed) == sorted(packing.pack_documents(shuffled, folder()).collect())
    for r in packed:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*fresh.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(documents(spark, []), folder()).isEmpty()


def test_token_counts_after_changes_equal_a_recount(spark):
    rng = random.Random(10)
    first = documents(spark, [None, ""] + [words(rng, 20) for _ in range(40)])
    changed = documents(spark, [words(rng, 30) for _ in range(10)])
    gone = first.where("doc_id between 20 and 29")
    store = TokenCounts(spark, tempfile.mkdtemp(prefix="token-counts-"), folder(), BYTE_BPE)
    store.commit("1", first)
    store.commit("2", changed, deleted=gone)
    store.commit("2", changed, deleted=gone)
    whole = TokenCounts(spark, tempfile.mkdtemp(prefix="token-counts-"), folder(), BYTE_BPE)
    whole.commit("1", first.where("doc_id >= 10 and doc_id not between 20 and 29").union(changed))
    assert sorted(store.totals().collect()) == sorted(whole.totals().collect())
    assert store.totals().agg(F.sum("documents")).first()[0] == 32
