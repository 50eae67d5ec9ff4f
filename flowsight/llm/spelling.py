"""Groups spelling variants: words that one inserted, deleted or replaced character sets apart.

Two such words share their first half or their last half.  So every word goes to the
groups of its halves, where padded matrices of code points are compared in tiles: a
common beginning and a common end that together reach the longer word's length minus
one leave room for a single edit.  Large groups are compared in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.steps import in_block_pairs, map_groups
from flowsight.session import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILE = 1 << 22


def words_of(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the whole texts, with A-Z in lower case."""
    text = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def common_lengths(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many leading code points each row of ``a`` shares with each of ``b``, ``most`` at most."""
    differs = a[:, None, :] != b[None, :, :]
    return np.where(differs.any(axis=2), np.minimum(differs.argmax(axis=2), most), most)


def _matrix(words: list[str], width: int) -> np.ndarray:
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def single_edits(words: list[str], left: np.ndarray, right: np.ndarray, short: int,
                 by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``left`` and ``right``, places in ``words``, that a single edit sets apart.

    All words have ``short`` or one more code points, and at least one word of a pair has
    ``short``.  Gives the pairs whose first halves are equal, or with ``by_end`` the others.
    """
    forward, backward = _matrix(words, short + 1), _matrix([w[::-1] for w in words], short + 1)
    size = np.array([len(w) for w in words])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, TILE // (max(1, len(right)) * (short + 1)))
    for at in range(0, len(left), step):
        a = left[at: at + step]
        start = common_lengths(forward[a], forward[right], short)
        whole = start + common_lengths(backward[a], backward[right], short)
        longer = np.maximum(size[a][:, None], size[right][None, :])
        near = (whole >= longer - 1) & ((start < short // 2) == by_end) & (
            np.minimum(size[a][:, None], size[right][None, :]) == short)
        i, j = np.nonzero(near)
        found.append((a[i], right[j]))
    return tuple(np.concatenate(side) if found else np.zeros(0, int) for side in zip(*found)) if found else (
        np.zeros(0, int), np.zeros(0, int))


def _near_in_group(table: pa.Table) -> pa.Table | None:
    """Per word: how many near words the group holds, and the most frequent of them."""
    words, n = table["word"].to_pylist(), np.asarray(table["n"])
    block, low, high = np.asarray(table["_block"]), table["_low"][0].as_py(), table["_high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = single_edits(words, left, right, table["short"][0].as_py(), table["by_end"][0].as_py())
    if low == high:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return None
    order = np.lexsort((np.unique(words, return_inverse=True)[1], -n))
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    best, count = np.full(len(words), len(words)), np.zeros(len(words), dtype=np.int64)
    for own, other in ((i, j), (j, i)):
        np.minimum.at(best, own, place[other])
        np.add.at(count, own, 1)
    some = np.flatnonzero(count)
    first = order[best[some]]
    pick = pa.array(words, type=pa.string())
    return pa.table({"word": pick.take(pa.array(some)), "n_near": count[some], "best": pick.take(pa.array(first)),
                     "best_n": n[first]})


def near_words(counts: DataFrame, block_rows: int = 2048) -> DataFrame:
    """(word, n_near, best, best_n) of every word that has near words.

    ``counts`` has distinct words with their numbers ``n`` and is read several times, so it should
    be a saved table.  ``best`` is the near word of largest n, of these the first by code points.
    """
    size = F.length("word")
    half = lambda short: F.floor(short / 2).cast("int")
    # As the shorter word or one of equal length, and as the longer one.
    keyed = counts.withColumn("short", F.explode(F.array(size, size - 1))).filter("short > 0").withColumn(
        "by_end", F.explode(F.array(F.lit(False), F.lit(True))))
    part = F.when(F.col("by_end"), F.right("word", half(F.col("short")))).otherwise(F.left("word", half(F.col("short"))))
    keyed = saved(keyed.withColumn("part", F.concat_ws(":", "short", "by_end", part)))
    groups = saved(keyed.groupBy(F.col("part").alias("_part")).agg(F.count("*").alias("_n"), F.min(F.length("word")).alias("_least"))
                   .filter("_n > 1").select("_part", F.ceil(F.col("_n") / block_rows).alias("blocks"), "_least"))
    # Groups without a word of the shorter length hold no pairs.
    met = in_block_pairs(keyed.join(groups, F.col("part") == F.col("_part")).filter("_least = short").drop("_part", "_least"),
                         "word", "blocks")
    found = map_groups(met, ["part", "_low", "_high"], ["word"], "word string, n_near long, best string, best_n long",
                       _near_in_group)
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.best").alias("best"), (-F.col("b.less")).alias("best_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from ``word`` to ``form`` end.

    Every pass doubles the links that a word has followed.
    """
    paths = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        paths = saved(paths.join(onward, F.col("root") == F.col("_from"), "left").select(
            "word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")))
        if not paths.filter("moved").take(1):
            return paths.drop("moved")
        paths = paths.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2,
                      block_rows: int = 2048) -> DataFrame:
    """Finds for every word the common spelling that it probably stands for.

    ``words`` has one row per occurrence in column ``word``; other columns are ignored.
    Words of fewer than ``least_length`` code points or ``least_count`` occurrences and
    NULLs are left out.  Returns one row per other word: word, n (occurrences), n_near
    (words that a single edit sets apart), form (the near word of largest n if it has at
    least ``ratio`` times the word's own n, else NULL; ties go to the first by code points),
    form_n, and root (where the forms lead in the end; the word itself if it has none).
    """
    counts = saved(words.select(F.col("word").cast("string").alias("word")).filter(F.length("word") >= least_length)
                   .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))
    near = near_words(counts, block_rows).withColumnRenamed("word", "_word")
    known = F.col("best_n") >= ratio * F.col("n")
    formed = saved(counts.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best")).alias("form"),
        F.when(known, F.col("best_n")).alias("form_n")))
    roots = last_forms(formed.filter("form is not null")).withColumnRenamed("word", "_word")
    return formed.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
