"""Near-duplicate passages that documents share, by compact windows.

The elements of a document are its shingles of five words. Under one hash
function, the sequences of at least 50 words fall into compact windows: all
sequences inside a window that contain its anchor have the anchor as min-hash.
They are the nodes of a Cartesian tree over the hashes, about two for every 50
words. Each window is an interval of places where a sequence can begin. Intervals of
different hash functions are joined: where two overlap, sequences have both anchors as
min-hashes, and together these are a signature. Documents meet where any two of the hashes
agree, which similar passages hardly miss. A common phrase or short line alone
gives no signature, as it seldom holds both anchors.

Windows that meet are first linked to the first other document with the signature, and to
the first that also has the same words to the right or to the left of the anchor. So a
passage that thousands of documents share costs each of them three links, and all are
connected through the first. Each link is verified on the words around its anchor: both
passages have ``least`` words or more, and their shingles have a Jaccard similarity of
``similarity`` or more.

Windows that share no passage with the first document of their signature, but only a common
line, are then compared with all others of the signature. Windows with the same words around
them are copies: each is linked to the first of them, and this one alone is compared with the
first of the others. Where there are many, only windows are compared that can have enough
shingles in common: these agree in one of their rarest.

Null and empty texts, and texts under ``least`` words, have no passages. Rows with
one id are one document; rows with a null id are left out. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tables import stored

SHINGLE = 5
HASHES = 3
FEW = 16  # so many windows of one signature are compared with all others of it
TOGETHER = 1_000_000  # bytes of texts whose windows are found at once
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                   0x27D4EB2F165667C5], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of SHINGLE words, in each column if there are several."""
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    return _mixed(sum((words[k:k + n] * _STEPS[k] for k in range(SHINGLE)), np.zeros_like(words[:n])))


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x = best(x[:-step], x[step:])
        span += step
    return x


def _without_short_periods(hashes: np.ndarray, anchors: list[int], values: list[int], near: int) -> list[int]:
    """Which anchors to keep where one text repeats every few words.

    An anchor goes only if the last kept one is under ``near`` hashes away and has the
    same hashes around it, so that it would find the same passages. Zeros, which end a
    text, all stay.
    """
    keep: list[int] = []
    for i, at in enumerate(anchors):
        if keep and values[i] == values[keep[-1]] != 0 and at - anchors[keep[-1]] < near <= anchors[keep[-1]]:
            last = anchors[keep[-1]]
            if at + near < len(hashes) and hashes[at - near:at + near + 1].tobytes() == hashes[last - near:last + near + 1].tobytes():
                continue
        keep.append(i)
    return keep


def compact_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(first, anchor, last) of the windows of ``least`` hashes or more.

    Only hashes that are the smallest of some ``least`` neighbours anchor one. The
    nearest smaller hash on either side of an anchor is an anchor too, so the
    Cartesian tree is built over the anchors alone. Texts that stand one after the other
    with zeros between them have the same windows as alone, and the zeros have their own.
    """
    n = len(hashes)
    if n < least:
        return []
    lowest = _sliding(hashes, least, np.minimum)
    around = np.concatenate([np.zeros(least - 1, np.uint64), lowest, np.zeros(least - 1, np.uint64)])
    anchors = np.flatnonzero(_sliding(around, least, np.maximum) == hashes).tolist()
    values = hashes[anchors].tolist()
    keep = _without_short_periods(hashes, anchors, values, least // 2)
    anchors, values = [anchors[i] for i in keep], [values[i] for i in keep]
    first, last, open_ = [0] * len(anchors), [n - 1] * len(anchors), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            last[open_.pop()] = anchors[i] - 1
        first[i] = anchors[open_[-1]] + 1 if open_ else 0
        open_.append(i)
    return list(zip(first, anchors, last, strict=True))


def joint_windows(trees: list[np.ndarray], width: int) -> tuple[list, list]:
    """Anchors of two windows each, where those of two hash functions overlap.

    The two lists hold, for every pair of functions, the function's number and its anchors.
    ``trees`` holds each function's compact windows as rows (first, anchor, last). A sequence of
    ``width`` hashes that begins in a window's interval has its anchor as min-hash.
    """
    begins = [np.maximum(first, anchor - width + 1) for first, anchor, _ in (t.T for t in trees)]
    # The later of two equal hashes can have no sequence of its own.
    begins = [np.minimum.accumulate(b[::-1])[::-1] for b in begins]
    sides: tuple[list, list] = ([], [])
    for a, b in combinations(range(len(trees)), 2):
        cuts = np.union1d(begins[a], begins[b])
        for side, k in zip(sides, (a, b), strict=True):
            side.append((k, trees[k][np.maximum(np.searchsorted(begins[k], cuts, "right") - 1, 0), 1]))
    return sides


def windows(documents: DataFrame, least: int) -> DataFrame:
    """sig, doc_id, at, left and right of every pair of overlapping compact windows.

    ``left`` and ``right`` are short hashes of the words beside the anchor: of any passage
    of ``least`` words, one side has half of them.
    """
    half = (least - SHINGLE) // 2
    width = least - SHINGLE + 1

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].notna()]
            for _, texts in batch.groupby(batch["text"].str.len().cumsum() // TOGETHER):
                yield found(texts["doc_id"].to_numpy(np.int64), list(map(word_hashes, texts["text"])))

    def found(ids: np.ndarray, texts: list[np.ndarray]) -> pd.DataFrame:
        words, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
        # No shingle begins in a text's last words. Zeros stand there and keep the texts apart.
        shingles = np.concatenate([shingle_hashes(words), np.zeros(min(SHINGLE - 1, len(words)), np.uint64)])
        starts = np.concatenate([[0], ends[:-1]])
        inside = np.ones(len(words), bool)
        for k in range(1, SHINGLE):
            inside[(ends - k)[ends - k >= starts]] = False
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * (words | np.uint64(1)), dtype=np.uint64)])
        hashes = [np.where(inside, _mixed(shingles ^ _STEPS[k]), np.uint64(0)) for k in range(HASHES)]
        trees = [np.array(compact_windows(h, width), np.int64).reshape(-1, 3) for h in hashes]
        rows = []
        for (a, at), (b, other) in zip(*joint_windows(trees, width), strict=True) if len(trees[0]) else ():
            within = inside[at] & inside[other]
            at, other = at[within], other[within]
            text = np.searchsorted(ends, at, "right")
            left, right = np.maximum(at - half, starts[text]), np.minimum(at + SHINGLE + half, ends[text])
            rows.append((_mixed(hashes[a][at] + _mixed(hashes[b][other])).view(np.int64), ids[text], at - starts[text],
                         (sums[at] - sums[left]).view(np.int64) >> 48, (sums[right] - sums[at + SHINGLE]).view(np.int64) >> 48))
        columns = map(np.concatenate, zip(*rows, strict=True)) if rows else [np.empty(0, np.int64)] * 5
        return pd.DataFrame(dict(zip(("sig", "doc_id", "at", "left", "right"), columns, strict=True)))

    texts = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(rows_of, "sig long, doc_id long, at int, left short, right short")


def _with_partner(windows_: DataFrame, name: str, *key: str) -> DataFrame:
    """The first window with the same key in another document, null if there is none.

    That is the very first document's, and for its own windows the second's.
    """
    same, here = Window.partitionBy(*key), F.struct("doc_id", "at")
    second = F.min(F.when(F.col("doc_id") != F.col("lowest.doc_id"), here)).over(same)
    return (windows_.withColumn("lowest", F.min(here).over(same)).withColumn("second", second)
            .withColumn(name, F.when(F.col("doc_id") == F.col("lowest.doc_id"), F.col("second")).otherwise(F.col("lowest")))
            .drop("lowest", "second"))


def with_partners(windows_: DataFrame) -> DataFrame:
    """The windows whose signature other documents have too, with the three partners of each."""
    met = _with_partner(windows_, "first", "sig").where("first is not null")
    for side in ("left", "right"):
        met = _with_partner(met, f"{side}_first", "sig", side)
    return met.drop("left", "right")


def _ends_of_runs(links: DataFrame, words: int) -> DataFrame:
    """The first and the last link of each ``words`` words of a diagonal of two documents.

    Each goes from the larger id to the smaller, whichever side it came from.
    """
    here, there = F.struct("doc_id", "at"), F.struct(F.col("other_id").alias("doc_id"), F.col("other_at").alias("at"))
    return (links.where("doc_id <> other_id").select(F.greatest(here, there).alias("a"), F.least(here, there).alias("b"))
            .select("a.doc_id", "a.at", F.col("b.doc_id").alias("other_id"), (F.col("a.at") - F.col("b.at")).alias("diagonal"))
            .groupBy("doc_id", "other_id", "diagonal", F.floor(F.col("at") / words).alias("part"))
            .agg(F.array_distinct(F.array(F.min("at"), F.max("at"))).alias("at"))
            .select("doc_id", F.explode("at").alias("at"), "other_id", "diagonal")
            .select("doc_id", "at", "other_id", (F.col("at") - F.col("diagonal")).alias("other_at")))


def candidate_links(met: DataFrame) -> DataFrame:
    """(doc_id, at, other_id, other_at): windows to verify against their partners."""
    return _ends_of_runs(met.select("doc_id", "at", F.explode(F.array("first", "left_first", "right_first")).alias("other"))
                         .select("doc_id", "at", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at")), 64)


def windows_apart(met: DataFrame, passages: DataFrame) -> DataFrame:
    """(sig, doc_id, at, apart) of each signature with windows that share no passage with its first document.

    ``apart`` marks these windows.
    """
    known = passages.select("doc_id", F.col("other_id").alias("first_id"), "first_word", "end_word")
    later = met.select("sig", "doc_id", "at", F.col("first.doc_id").alias("first_id")).where("doc_id > first_id")
    inside = (later["at"] >= known["first_word"]) & (later["at"] < known["end_word"])
    apart = stored(later.join(known, (later["doc_id"] == known["doc_id"]) & (later["first_id"] == known["first_id"]) & inside, "left_anti")
                   .select("sig", "doc_id", "at", F.lit(True).alias("apart")), "passage-rest")
    every = met.join(apart.select("sig").distinct(), "sig", "left_semi").select("sig", "doc_id", "at", F.lit(False).alias("apart"))
    return every.union(apart).groupBy("sig", "doc_id", "at").agg(F.max("apart").alias("apart"))


def _ends_of_repeats(found: DataFrame, least: int) -> DataFrame:
    """The windows without those amid a word or a few that a document repeats over and over.

    A passage that reaches out of the repeated words holds their first or last window. Of
    longer repeats, some windows between stay too.
    """
    repeats = Window.partitionBy("sig", "doc_id", "apart").orderBy("at")
    before, after, part = F.lag("at").over(repeats), F.lead("at").over(repeats), least - SHINGLE
    amid = (F.col("at") - before < SHINGLE) & (after - F.col("at") < SHINGLE) & (F.floor(F.col("at") / part) == F.floor(before / part))
    return found.withColumn("amid", F.coalesce(amid, F.lit(False))).where("not amid").drop("amid")


def remaining_links(rest: DataFrame, around: DataFrame, least: int) -> DataFrame:
    """Links to verify between the windows of ``windows_apart``, with the words ``around`` them.

    A passage of ``least`` words holds one end of any shorter run of links, so no passage lies between them.
    """
    copies = Window.partitionBy("sig", "context")
    grouped = stored(rest.join(around.select("doc_id", "at", F.xxhash64("words").alias("context")), ["doc_id", "at"])
                     .select("sig", "doc_id", "at", F.min(F.struct("doc_id", "at")).over(copies).alias("lead"),
                             F.max("apart").over(copies).alias("apart")), "passage-copies")
    to_lead = grouped.select("doc_id", "at", F.col("lead.doc_id").alias("other_id"), F.col("lead.at").alias("other_at"))

    leads = grouped.where("doc_id = lead.doc_id and at = lead.at").select("sig", "doc_id", "at", "apart")
    apart = F.sum(F.col("apart").cast("int")).over(Window.partitionBy("sig"))
    leads = stored(_ends_of_repeats(leads, least).withColumn("n", apart), "passage-leads")
    others = leads.select("sig", F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"))
    few = leads.where(F.col("apart") & (F.col("n") <= FEW)).join(others, "sig").select("doc_id", "at", "other_id", "other_at")

    many = leads.where(F.col("n") > FEW)
    rare = stored(rare_shingles(many, around, least), "rare-shingles")
    alike = (rare.where("apart").join(rare.select("sig", "shingle", F.col("doc_id").alias("other_id"), F.col("at").alias("other_at")),
                                      ["sig", "shingle"])
             .select("doc_id", "at", "other_id", "other_at"))
    return _ends_of_runs(to_lead.union(few).union(alike), least - SHINGLE)


def rare_shingles(crowd: DataFrame, around: DataFrame, least: int) -> DataFrame:
    """(sig, doc_id, at, apart, shingle): the rarest shingles around each window, among the windows of its signature.

    They are so many that two windows with enough shingles in common to share a passage
    have one of these in common. Shingles of a single window are left out.
    """
    width = 2 * least - SHINGLE
    shingles = width - SHINGLE + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _short_shingles(np.frombuffer(b"".join(batch["words"]), np.uint32).reshape(-1, width))
            inside = found != 0
            needed = inside.sum(axis=1) - _enough(least) + 1
            rows = pd.DataFrame({c: np.repeat(batch[c].to_numpy(), shingles) for c in ("sig", "doc_id", "at", "apart")}
                                | {"shingle": found.ravel().view(np.int32), "needed": np.repeat(needed, shingles)})
            yield rows[inside.ravel() & (rows["needed"] > 0)]

    rarest = Window.partitionBy("sig", "doc_id", "at").orderBy("n", "shingle")
    return (crowd.join(around, ["doc_id", "at"]).select("sig", "doc_id", "at", "apart", "words")
            .mapInPandas(cut, "sig long, doc_id long, at int, apart boolean, shingle int, needed int")
            .withColumn("n", F.count("*").over(Window.partitionBy("sig", "shingle")))
            .withColumn("rank", F.row_number().over(rarest))
            .where((F.col("rank") <= F.col("needed")) & (F.col("n") > 1))
            .select("sig", "doc_id", "at", "apart", "shingle").distinct())


def contexts(documents: DataFrame, anchors: DataFrame, least: int) -> DataFrame:
    """(doc_id, at, words): hashes of the words that a passage around each anchor can have.

    There are 2 * least - SHINGLE of them, the anchor's first word at least - SHINGLE;
    zeros stand for words before the document's first and after its last.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge = np.zeros(least, np.uint32)
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                words = np.concatenate([edge, word_hashes(text).astype(np.uint32) | np.uint32(1), edge])
                rows += [(doc_id, at, words[at + SHINGLE:at + 2 * least].tobytes()) for at in places]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "words"])

    # The anchors of one document, no more than it has words.
    places = anchors.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    return (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(places, "doc_id")
            .mapInPandas(cut, "doc_id long, at int, words binary"))


def _equal_runs(a: np.ndarray, b: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and from the anchor on are the same, for each row of words."""
    same = (a == b) & (a != 0)
    stop = np.zeros((len(a), 1), bool)
    return (np.hstack([same[:, :anchor][:, ::-1], stop]).argmin(axis=1),
            np.hstack([same[:, anchor:], stop]).argmin(axis=1))


def _passages(known: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The run of shingles around the anchor of which the other side has four fifths or more, for each row.

    ``known`` tells which shingles the other side has.
    """
    score = np.hstack([np.zeros((len(known), 1), int), np.cumsum(np.where(known, 1, -4), axis=1)])
    before, after = score[:, anchor::-1].argmin(axis=1), score[:, anchor + 1:].argmax(axis=1)
    # An edit near the end of a short passage costs more than the words behind it
    # bring. The longest run with eight ninths in common has it inside.
    short = np.flatnonzero((before + after < anchor) & (9 * known.sum(axis=1) >= 8 * anchor))
    if len(short):
        left, right = known[short, :anchor + 1], known[short, anchor:]
        score = np.hstack([np.zeros((len(short), 1), np.int16), np.cumsum(np.where(known[short], 1, -8), axis=1, dtype=np.int16)])
        fits = (score[:, None, anchor + 1:] >= score[:, :anchor + 1, None]) & left[:, :, None] & right[:, None, :]
        shingles = np.arange(anchor, -1, -1, dtype=np.int16)[:, None] + np.arange(right.shape[1], dtype=np.int16)
        length = np.where(fits, shingles, np.int16(-1)).reshape(len(short), -1)
        best = length.argmax(axis=1)
        longer = length[np.arange(len(short)), best] > before[short] + after[short]
        start, end = np.divmod(best[longer], right.shape[1])
        before[short[longer]], after[short[longer]] = anchor - start, end
    return before, after


def _enough(least: int) -> int:
    """Four fifths of a shortest passage's shingles, rounded up."""
    return -(-4 * (least - SHINGLE + 1) // 5)


def _short_shingles(words: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run of SHINGLE words, for each row of words; 0 outside the document."""
    n = words.shape[1] - SHINGLE + 1
    return sum(words[:, k:k + n] * (_STEPS[k].astype(np.uint32) | np.uint32(1)) for k in range(SHINGLE))


def _enough_in_common(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Whether four fifths of a shortest passage's shingles occur on both sides, for each row of words."""
    enough = np.zeros(len(a), bool)
    for at in range(0, len(a), 128):
        own, other = (_short_shingles(x[at:at + 128]) for x in (a, b))
        # What both sides have outside their documents is not in common.
        same = own[:, :, None] == np.where(other == 0, np.uint32(1), other)[:, None, :]
        known = np.minimum(same.any(axis=2).sum(axis=1), same.any(axis=1).sum(axis=1))
        enough[at:at + 128] = known >= _enough(least)
    return enough


def _different(hashes: np.ndarray) -> np.ndarray:
    """How many different hashes each row has."""
    in_order = np.sort(hashes, axis=1)
    return 1 + (in_order[:, 1:] != in_order[:, :-1]).sum(axis=1)


def edited_passages(a: np.ndarray, b: np.ndarray, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages around an anchor begin and end on both sides, and their similarity, for each row of words."""
    shingles = [shingle_hashes(words.T.astype(np.uint64)).T for words in (a, b)]
    same = shingles[0][:, :, None] == shingles[1][:, None, :]
    at, ends, sets = np.arange(same.shape[1]), [], []
    for words, own, known in ((a, shingles[0], same.any(axis=2)), (b, shingles[1], same.any(axis=1))):
        before, after = _passages(known, anchor)
        inside = words != 0
        ends += [np.maximum(anchor - before, inside.argmax(axis=1)),
                 np.minimum(anchor + after + SHINGLE, words.shape[1] - inside[:, ::-1].argmax(axis=1))]
        # The anchor's shingle, which is inside, stands for those outside.
        sets.append(np.where((at >= anchor - before[:, None]) & (at <= anchor + after[:, None]), own, own[:, anchor, None]))
    either = _different(np.hstack(sets))
    return np.stack(ends, axis=1), (_different(sets[0]) + _different(sets[1]) - either) / either


def verified(links: DataFrame, around: DataFrame, least: int, similarity: float) -> DataFrame:
    """doc_id, first_word, end_word, other_id and similarity, for both sides of each true link."""
    anchor, width = least - SHINGLE, 2 * least - SHINGLE

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(-1, width) for c in ("a_words", "b_words"))
            before, after = _equal_runs(a, b, anchor)
            alike = np.ones(len(batch))
            ends = np.stack([anchor - before, anchor + after] * 2, axis=1)
            # Passages that are not the same word for word are compared by their
            # shingles, if enough words occur on both sides at all.
            edited = np.flatnonzero(before + after < least)
            alike[edited] = 0
            edited = edited[_enough_in_common(a[edited], b[edited], least)]
            for some in np.split(edited, range(128, len(edited), 128)):
                ends[some], alike[some] = edited_passages(a[some], b[some], anchor)
            true = (alike > 0) & (alike >= similarity) & (ends[:, 1] - ends[:, 0] >= least) & (ends[:, 3] - ends[:, 2] >= least)
            for own, at, other, side in (("doc_id", "at", "other_id", 0), ("other_id", "other_at", "doc_id", 2)):
                start = batch[at].to_numpy() - anchor
                yield pd.DataFrame({"doc_id": batch[own], "first_word": start + ends[:, side],
                                    "end_word": start + ends[:, side + 1], "other_id": batch[other],
                                    "similarity": alike})[true]

    a = around.withColumnRenamed("words", "a_words")
    b = around.select(F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"), F.col("words").alias("b_words"))
    return links.join(a, ["doc_id", "at"]).join(b, ["other_id", "other_at"]).mapInPandas(
        compare, "doc_id long, first_word int, end_word int, other_id long, similarity double")


def shared_passages(documents: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage and partner: doc_id, first_word, end_word, n_words, other_id, similarity.

    The words [first_word, end_word) of the document also stand, nearly or exactly,
    in the document ``other_id``. Passages shared with one document that overlap are
    one; those shared with different documents stay apart, even where they overlap.
    """

    def words_around(anchors: DataFrame) -> DataFrame:
        return stored(contexts(documents, anchors.distinct(), least), "passage-words")

    def passages(links: DataFrame, around: DataFrame) -> DataFrame:
        return stored(verified(links, around, least, similarity).groupBy("doc_id", "other_id", "first_word", "end_word")
                      .agg(F.max("similarity").alias("similarity")), "passages")

    met = stored(with_partners(windows(documents, least)), "passage-windows")
    links = stored(candidate_links(met), "passage-links")
    parts = passages(links, words_around(links.select("doc_id", "at").union(links.select("other_id", "other_at"))))
    rest = stored(windows_apart(met, parts), "passage-rest")
    around = words_around(rest.select("doc_id", "at"))
    parts = parts.union(passages(remaining_links(rest, around, least), around))
    in_order = Window.partitionBy("doc_id", "other_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(0))
    return (parts.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(in_order))
            .groupBy("doc_id", "other_id", "passage")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.max("similarity").alias("similarity"))
            .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"),
                    "other_id", "similarity"))
