"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, again and again.  Single
words are counted from the first shard on.  A longer phrase joins the count as soon as
both phrases that it consists of, without its last and without its first word, have
been seen often enough, and it leaves after one full cycle.  So lengths are counted side
by side, and a phrase that cannot be frequent is hardly ever counted.

These scans count by hash, which takes little room.  Hashes of phrases that are
frequent so far stand in a bit map of fixed size.  A phrase takes part in a scan if its
parts are in the present map but were not in the one of a full cycle ago.  A last scan
counts the found phrases by their text, so hashes that agree do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.text_arrays import lower_ascii, mix64, slices, span_hashes
from flowsight.session import new_output_dir, saved

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
PAGE_BITS = 1 << 15  # of one row of Spark's bit maps
_STEP = np.uint64(0xA24BAED4963EE407)
COUNTED = "hash long, longest boolean, until int, n long"
NAMED = "lang string, words int, phrase string, n long"
# A task adds up about so many phrases before it passes their counts on.
HELD_PHRASES, HELD_COUNTS = 1 << 20, 1 << 18


def _bits_of(array: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    array = pc.cast(array, pa.large_string())
    if not len(array):
        return np.zeros(0, np.uint64)
    (_, data, rows), = slices(array, most_bytes=1 << 62)
    return span_hashes(data, rows[:-1], rows[1:])


def word_sequence(data: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case, the row of each, and whether it follows the word before it in the same piece."""
    data = lower_ascii(data)
    gap = GAPS[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    before, after = np.concatenate(([False], ~gap)), np.concatenate((~gap, [False]))
    starts, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
    owner = np.searchsorted(rows, starts, side="right") - 1
    broken = np.concatenate(([0], np.cumsum(BREAKS[data])))
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = (owner[1:] == owner[:-1]) & (broken[starts[1:]] == broken[ends[:-1]])
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    return words, owner, follows


class Phrases(NamedTuple):
    """All phrases of one length in a slice of texts: where they start, and a hash for equal ones."""
    length: int
    start: np.ndarray
    marks: np.ndarray
    parts: tuple[np.ndarray, np.ndarray] | None  # hashes without the last and without the first word
    number: np.ndarray  # of every word; equal words of one language have the same
    words: pa.Array
    lang: pa.Array

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One of each kind of the chosen phrases, and how many there are."""
        start, kinds = self.start[chosen], int(self.number.max()) + 1
        ids = self.number[start]
        for i in range(1, self.length):
            if kinds ** (i + 1) >= 1 << 63:
                _, ids = np.unique(ids, return_inverse=True)
            ids = ids * kinds + self.number[start + i]
        _, sample, n = np.unique(ids, return_index=True, return_counts=True)
        return chosen[sample], n


def phrases(text: pa.Array, lang: pa.Array, most_words: int) -> Iterator[Phrases]:
    """The phrases of whole texts by rising length, in slices of bounded size."""
    names = lang.dictionary_encode()
    name_hashes, name_of = _bits_of(names.dictionary), np.asarray(names.indices)
    for first_row, data, rows in slices(text):
        words, owner, follows = word_sequence(data, rows)
        if not len(words):
            continue
        spelled = words.dictionary_encode()
        word, tongue = np.asarray(spelled.indices).astype(np.int64), name_of[first_row + owner]
        hashes = _bits_of(spelled.dictionary)[word]
        number, langs = tongue * np.int64(len(spelled.dictionary)) + word, names.dictionary.take(pa.array(tongue))
        at, marks = np.arange(len(word)), mix64(name_hashes[tongue] + hashes)
        yield Phrases(1, at, marks, None, number, words, langs)
        for length in range(2, most_words + 1):
            # Two phrases of the last length that begin at neighbouring words make a longer one.
            pair = np.flatnonzero((np.diff(at) == 1) & follows[np.minimum(at[:-1] + length - 1, len(word) - 1)])
            parts = marks[pair], marks[pair + 1]
            at = at[pair]
            marks = mix64(parts[0] * _STEP + hashes[at + length - 1])
            yield Phrases(length, at, marks, parts, number, words, langs)


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    place = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _active(found: Phrases, maps: list[np.ndarray | None], step: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all phrases that take part in scan ``step``, and the last scan of each.

    ``maps`` are those of a full cycle ago up to now; None stands for the time before the first scan.
    """
    if found.parts is None:
        since = np.full(len(found.start), 0 if maps[0] is None else -1)
    else:
        # A phrase has been active since the first map that holds both its parts.
        held = [np.zeros(len(found.start), bool) if m is None else in_map(m, found.parts[0]) & in_map(m, found.parts[1])
                for m in maps]
        since = np.where(held[-1] & ~held[0], step + 1 - np.sum(held, axis=0), -1)
    chosen = np.flatnonzero(since >= 0)
    return found.marks[chosen], (since[chosen] + len(maps) - 2).astype(np.int32)


def _counted(held: list[tuple[np.ndarray, np.ndarray]], longest: bool) -> pa.RecordBatch:
    """Counts by hash of what ``_active`` found in several slices."""
    hashes, until = (np.concatenate(column) for column in zip(*held))
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return pa.RecordBatch.from_arrays([
        pa.array(hashes[first].view(np.int64)), pa.array(np.full(len(first), longest)),
        pa.array(np.maximum.reduceat(until[order], first)), pa.array(np.diff(first, append=len(hashes)))],
        names=["hash", "longest", "until", "n"])


def _scan(batches: Iterator[pa.RecordBatch], maps: list[np.ndarray | None], step: int, most_words: int) -> Iterator[pa.RecordBatch]:
    """Counts by hash of the phrases that take part in scan ``step``."""
    held: dict[bool, list] = {False: [], True: []}
    for batch in batches:
        for found in phrases(batch.column("text"), batch.column("lang"), most_words):
            longest, active = found.length == most_words, _active(found, maps, step)
            if len(active[0]):
                held[longest].append(active)
            if sum(len(hashes) for hashes, _ in held[longest]) >= HELD_PHRASES:
                yield _counted(held[longest], longest)
                held[longest] = []
    for longest, rest in held.items():
        if rest:
            yield _counted(rest, longest)


def _named(found: Phrases, bits: np.ndarray) -> pa.RecordBatch | None:
    """Counts by text of the phrases in the map."""
    sample, n = found.distinct(np.flatnonzero(in_map(bits, found.marks)))
    start = found.start[sample]
    columns = [found.words.take(pa.array(start + i)) for i in range(found.length)]
    phrase = columns[0] if found.length == 1 else pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string()))
    return pa.RecordBatch.from_arrays([
        found.lang.take(pa.array(start)).cast(pa.string()), pa.array(np.full(len(n), found.length, np.int32)),
        phrase.cast(pa.string()), pa.array(n)], names=["lang", "words", "phrase", "n"])


def _totals(found: Phrases) -> pa.RecordBatch:
    """The number of all words of each language, as a phrase of no words."""
    lang = found.lang.value_counts()
    return pa.RecordBatch.from_arrays([
        lang.field("values").cast(pa.string()), pa.array(np.zeros(len(lang), np.int32)), pa.array([""] * len(lang)),
        lang.field("counts")], names=["lang", "words", "phrase", "n"])


def _name(batches: Iterator[pa.RecordBatch], maps: tuple[np.ndarray, np.ndarray], most_words: int) -> Iterator[pa.RecordBatch]:
    """Counts by text of the phrases in the maps of shorter and of the longest ones, and of all words."""
    def added() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(["lang", "words", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return table.select(["lang", "words", "phrase", "n_sum"]).rename_columns(["lang", "words", "phrase", "n"]).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for found in phrases(batch.column("text"), batch.column("lang"), most_words):
            if found.length == 1:
                held.append(_totals(found))
            held.append(_named(found, maps[found.length == most_words]))
            if sum(map(len, held)) >= HELD_COUNTS:
                yield from added()
                held = []
    if held:
        yield from added()


def _with_bits(bits: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """The map with the hashes of more phrases.  No more than the map's size reaches the driver."""
    place, out = F.col("hash").bitwiseAND(F.lit(len(bits) * 8 - 1)), bits.copy()
    pages = frequent.groupBy(F.floor(place / PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(place % PAGE_BITS).alias("bits"))
    for row in pages.collect():
        start = row["page"] * PAGE_BITS // 8
        out[start: start + PAGE_BITS // 8] |= np.frombuffer(row["bits"], np.uint8)
    return out


def frequent_phrases(documents: DataFrame, most_words: int = 3, least_count: int = 10, shards: int = 2,
                     map_bits: int = 1 << 26) -> DataFrame:
    """(lang, words, phrase, n) of all phrases that occur often enough.

    Needs ``text`` and ``lang``, and reads them in every scan.  A phrase of no words stands
    for all words of its language.  ``map_bits``, a power of two from 32,768 on, bounds what
    is sent to the tasks.  A map that is too small for the corpus only means more counting.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "phrases")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text")).filter("text is not null")
    shard = F.pmod(F.xxhash64("text", "lang"), F.lit(shards))
    longest = np.zeros(map_bits // 8, dtype=np.uint8)
    maps: list[np.ndarray | None] = [None] * shards + [longest]
    step, open_counts = 0, None
    while maps[0] is None or (maps[0] != maps[-1]).any():
        sent = spark.sparkContext.broadcast(maps)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent, step=step) -> Iterator[pa.RecordBatch]:
            return _scan(batches, sent.value, step, most_words)

        new = texts.filter(shard == step % shards).mapInArrow(scan, COUNTED)
        # Counts go on until the phrase's cycle is over.  After that only frequent phrases matter.
        (new if open_counts is None else new.unionByName(open_counts)).groupBy("hash", "longest").agg(
            F.max("until").alias("until"), F.sum("n").alias("n")).filter(
            (F.col("until") > step) | (F.col("n") >= least_count)).write.parquet(f"{folder}/{step}")
        counts = spark.read.schema(COUNTED).parquet(f"{folder}/{step}")
        frequent, open_counts = counts.filter(F.col("n") >= least_count), counts.filter(F.col("until") > step)
        longest = _with_bits(longest, frequent.filter("longest"))
        maps = [*maps[1:], _with_bits(maps[-1], frequent.filter("not longest"))]
        sent.unpersist()
        step += 1
    sent = spark.sparkContext.broadcast((maps[-1], longest))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _name(batches, sent.value, most_words)

    return saved(texts.mapInArrow(name, NAMED).groupBy("lang", "words", "phrase")
                 .agg(F.sum("n").alias("n")).filter((F.col("n") >= least_count) | (F.col("words") == 0)))


def _weakest_cut(frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases, each cut where its parts explain it best."""
    cuts = frequent.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"),
                                               F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    part = F.explode(F.array(F.struct(F.lit(True).alias("first"), F.expr("substring_index(phrase, ' ', k)").alias("text")),
                             F.struct(F.lit(False).alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("text"))))
    known = frequent.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), F.col("n").alias("_n"))
    parts = cuts.withColumn("part", part).join(known, (F.col("lang") == F.col("_lang")) & (F.col("part.text") == F.col("_phrase")))
    both = parts.groupBy("lang", "phrase", "k").agg(
        F.first("a").alias("a"), F.max(F.when(F.col("part.first"), F.col("_n"))).alias("l"),
        F.max(F.when(~F.col("part.first"), F.col("_n"))).alias("r"))
    # Products pass 64 bits; div is exact on decimals.
    wide = lambda c: f"cast({c} as decimal(16, 0))"
    score = F.expr(f"cast(({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')}) as long)")
    weakest = F.min(F.struct(score.alias("score"), F.col("k"), F.col("a"), F.col("l"), F.col("r"))).alias("cut")
    return both.groupBy("lang", "phrase").agg(weakest).select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def _within_longer(frequent: DataFrame, most_words: int) -> DataFrame:
    """(lang, phrase, longest_n): for phrases inside longer ones, the count of the most frequent of those."""
    words = F.split("phrase", " ")
    inside = [F.array_join(F.slice(words, first + 1, size), " ") for size in range(2, most_words)
              for first in range(most_words - size + 1)]
    fits = [(F.col("words") > size) & (F.col("words") >= first + size) for size in range(2, most_words)
            for first in range(most_words - size + 1)]
    parts = F.array_compact(F.array(*[F.when(f, p) for f, p in zip(fits, inside)])) if inside else F.array().cast("array<string>")
    return (frequent.filter("words > 2").select(F.col("lang").alias("_lang"), "n", F.explode(parts).alias("_phrase"))
            .groupBy("_lang", "_phrase").agg(F.max("n").alias("longest_n")))


def _first_of_each(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their rank; no task ranks a large group whole."""
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in ([group, "_deal"], [group]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= most)
    return dealt.drop("_deal")


def collocations(documents: DataFrame, most_words: int = 3, least_count: int = 10, most_inside: int = 50,
                 best: int = 2000, shards: int = 2, map_bits: int = 1 << 26) -> DataFrame:
    """The strongest phrases of each language.

    Needs ``text`` and ``lang``; other columns are ignored.  Texts are cut at ``.,;:!?``
    and line ends, and into words at spaces and tabs, with A-Z in lower case.  Phrases of
    2 to ``most_words`` words that occur at least ``least_count`` times, a, are cut after
    each word into parts that occur l and r times; their score is the lowest of
    floor(1000000 a a / (l r)), of equal ones that of the first cut.  A phrase goes if a
    longer one holds it in at least ``most_inside`` % of its occurrences.

    Returns the first ``best`` phrases of each language: lang, rank, phrase, a, l, r, n (all
    words of the language) and score.  A NULL language is ``und``.  NULL and empty texts
    have no words, and an empty table gives an empty result.
    """
    found = frequent_phrases(documents, most_words, least_count, shards, map_bits)
    frequent, totals = found.filter("words > 0"), found.filter("words = 0")
    scored = _weakest_cut(frequent)
    longer = _within_longer(frequent, most_words)
    kept = scored.join(longer, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").filter(
        F.coalesce(100 * F.col("longest_n") < most_inside * F.col("a"), F.lit(True)))
    ranked = _first_of_each(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    totals = totals.select(F.col("lang").alias("_of"), "n")
    return ranked.join(totals, F.col("lang") == F.col("_of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
