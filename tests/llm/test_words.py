"""URL verdicts, token alignment and collocations, against brute-force versions and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm import alignment, collocation, url_filter
from pulsegrid.llm.tokens import folder

DOCUMENTS = "doc_id long, text string, lang string, part string, score string"


def documents(spark, texts, langs=("en",)):
    """Documents with extra columns whose names clash with a result's."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y") for i, t in enumerate(texts)], DOCUMENTS)


RULES = {"org/": True, "example.org/es/": False, "com/de/": False, "b.com/de/x": True}


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://A.Example.ORG/es/1?q=/", "a.example.org", "/es/1", "example.org/es/"),
    ("https://example.org/en", "example.org", "/en", "org/"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("x://b.com/de/x://y", "b.com", "/de/x://y", "b.com/de/x"),
    ("http://a.com#/de/", "a.com", "", None),
    ("http://a.org", "a.org", "", None),
    ("a.org/es/", "", "", None), ("", "", "", None), (None, "", "", None),
])
def test_the_longest_rule_that_fits_a_url_wins(spark, url, host, path, rule):
    rows = spark.createDataFrame([(url,)], "url string").select(*[c.alias(n) for n, c in zip(("h", "p"), url_filter.address("url"))])
    assert tuple(rows.select("h", "p", url_filter.fitting_rule(F.col("h"), F.col("p"), RULES)).first()) == (host, path, rule)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")


def test_urls_without_a_rule_follow_those_they_resemble(spark):
    rng = random.Random(1)
    good, bad = (["".join(rng.choices(letters, k=12)) for _ in range(400)] for letters in ("abcdefg", "tuvwxyz"))
    urls = [f"http://{tld}/{word}" for tld in ("a.org", "b.com", "c.net") for word in good + bad]
    rules = {f"{host}/{letter}": ok for host in ("a.org", "b.com") for letters, ok in (("abcdefg", True), ("tuvwxyz", False)) for letter in letters}
    rows = url_filter.judge(pages(spark, [*urls, None, urls[0], urls[0]]), rules).collect()
    assert len(rows) == len(urls) + 3
    free = [r for r in rows if r["host"] == "c.net"]
    right = sum((r["verdict"] == "allow") == (r["path"][1] in "abcdefg") for r in free)
    assert len(free) == 800 and right > 780


def test_urls_are_allowed_where_nothing_was_learnt(spark):
    rows = url_filter.judge(pages(spark, ["http://a.net/", "http://a.org/" + "x" * 5000]), {"org/": True}).collect()
    assert {r["verdict"] for r in rows} == {"allow"}
    assert url_filter.judge(pages(spark, []), RULES).isEmpty()


ODD = [None, "", " ", "  ", "\n", " a b", "a  b", "a b ", "a \n b", "x▁ y", "▁", "a ▁b c", "<|endoftext|> x", "<s>", "é ü", "日本語 テキスト",
       "a\x1cb \x1c c", "=" * 3000, " " * 50 + "x", "ﬁ Å", "a\x00 b", "🙂 👩‍👩‍👧 x", "b\xa0 c", "tab\t x y", "a b", "a b", "long " * 20_000]


def aligned(text, byte_level, pieces, a_side, b_side):
    """Groups of a text by walking through both token lists."""
    a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    if not text or not b"".join(a_side.token[i] for i in a) == f" {text}".encode() == b"".join(b_side.token[i] for i in b):
        return []
    groups, ends = [([], [])], [0, 0]
    sides = ((iter(a), a_side), (iter(b), b_side))
    while min(ends) < len(f" {text}".encode()):
        side = ends.index(min(ends))
        token = next(sides[side][0])
        groups[-1][side].append(token)
        ends[side] += len(sides[side][1].token[token])
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("part_size", [8_000_000, 10])
def test_alignment_equals_a_walk_through_both_token_lists(spark, part_size):
    where = folder()
    byte_level = Tokenizer.from_file(os.path.join(where, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(where, "piece_bpe_32k.model"))
    found = [aligned(text, byte_level, pieces, *alignment.vocabularies(where)) for text in ODD]
    links = [Counter((a, b) for group in groups for a in group[0] for b in group[1]) for groups in found]
    count = Counter(pair for pairs in links for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for i, (groups, pairs) in enumerate(zip(found, links, strict=True)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(pairs.values()),
                     sum(n for p, n in pairs.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in pairs.items()),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    rows = alignment.align_documents(documents(spark, ODD), where, part_size).collect()
    assert sorted(map(tuple, rows)) == want
    assert alignment.align_documents(documents(spark, []), where).isEmpty()


def best_phrases(rows, least, top):
    """Collocations by counting every phrase of every text."""
    f, n, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= phrases[p[i:i + k]]}
        ranked = []
        for p in phrases.keys() - inner:
            score, k = min((1000 * phrases[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -phrases[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [12_000_000, 300])
def test_collocations_equal_a_count_of_all_phrases(spark, size):
    rng = random.Random(2)
    vocabulary = ["The", "the", "é", "É", "of", "to", "<b>", "a\xa0b", "x\x00", "New", "york", "city", "𝔘n", "zz", "zy"]
    passage = "in new york city the mayor of new york said"
    texts = [None, "", " \t", "...", "one", "word " * 5000, passage, passage]
    texts += [" ".join(rng.choice([*vocabulary, ".", "\n", passage, "\t,"]) for _ in range(rng.choice((3, 40, 200)))) for _ in range(60)]
    langs = ("en", "en", "en", None, "und", "de")
    rows = [(langs[i % 6], text) for i, text in enumerate(texts)]
    got = collocation.collocations(documents(spark, texts, langs), least=8, top=40, size=size).collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 8, 40)
    assert collocation.collocations(documents(spark, [])).isEmpty()


def test_collocations_of_texts_without_longer_phrases(spark):
    got = collocation.collocations(documents(spark, ["new york. city", "city"] * 2), least=2).collect()
    assert list(map(tuple, got)) == [("en", 1, "new york", 2, 2, 2, 8, 4000)]


def test_scores_beyond_64_bits_are_exact(spark):
    row = spark.createDataFrame([(10 ** 13 + 7, 3 * 10 ** 13 + 1, 10 ** 9 + 9, 10 ** 10 + 1)], "a long, n long, l long, r long")
    got = row.select(collocation.score("a", "n", "l", "r")).first()[0]
    assert got == 1000 * (10 ** 13 + 7) * (3 * 10 ** 13 + 1) // ((10 ** 9 + 9) * (10 ** 10 + 1))
