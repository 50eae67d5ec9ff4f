"""Language identification with error-correcting output codes.

Each language has a codeword, and a binary classifier over hashed byte n-grams
predicts every bit of it.  The language whose codeword costs least wins, where a
wrong bit costs more the surer its classifier is and the better that classifier did in
training.  Codewords differ in half of their bits, so single wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.text_arrays import lower_ascii, slices
from flowsight.session import saved

FEATURES = 4096
PROFILE_ROWS = 512  # whose profiles are in memory at once
# A text is in no known language from this share of the way on that leads from the farthest
# hundredth of labelled texts to a text whose bits tell nothing.
FARTHEST = 0.6


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def ngram_profile(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Unit vectors of the square roots of hashed 2- and 3-byte counts, one per row."""
    n = len(rows) - 1
    out = np.zeros((n, FEATURES), dtype=np.float32)
    wide = lower_ascii(data).astype(np.uint32)
    for width in (2, 3):
        grams = sum(wide[i: len(wide) - width + 1 + i] << np.uint32(8 * i) for i in range(width))
        if not isinstance(grams, np.ndarray) or not len(grams):
            continue
        place = (grams * np.uint32(0x9E3779B1 + 2 * width)) >> np.uint32(20)
        at = np.minimum(rows, len(place))
        owner = np.repeat(np.arange(n), np.diff(at))
        out += np.bincount(owner * FEATURES + place, minlength=n * FEATURES).reshape(n, FEATURES)
    out = np.sqrt(out)
    return out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class; any two differ in half of the places of a Hadamard matrix."""
    size = 1 << max(1, classes).bit_length()
    parity = np.array([[bin(i & j).count("1") % 2 for j in range(1, size)] for i in range(1, classes + 1)])
    code = 1 - 2 * parity.reshape(classes, size - 1)
    return code[:, (code != code[:1]).any(axis=0)]


class LanguageModel:
    """The bit classifiers and the codewords of the languages."""

    def __init__(self, x: np.ndarray, languages: list[str], steps: int = 300, rate: float = 20.0,
                 penalty: float = 1e-5):
        self.names = sorted(set(languages))
        self.code = codewords(len(self.names))
        target = self.code[[self.names.index(v) for v in languages]].astype(np.float32)
        share = np.bincount([self.names.index(v) for v in languages]).astype(np.float32)
        weight = (1 / share)[[self.names.index(v) for v in languages]][:, None] / len(share)
        self.middle = (x * weight).sum(axis=0)
        x = x - self.middle
        w, b = np.zeros((x.shape[1], target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
        for _ in range(steps):
            pull = weight * target / (1 + np.exp(np.clip(target * (x @ w + b), -30, 30)))
            w += rate * (x.T @ pull - penalty * w)
            b += rate / 10 * pull.sum(axis=0)
        self.w, self.b = w, b
        right = (weight * (np.sign(x @ w + b) == target)).sum(axis=0)
        self.trust = np.maximum(right - 0.5, 1e-3) / np.maximum(right - 0.5, 1e-3).sum() if len(right) else right
        usual = float(np.quantile(self._losses(x).min(axis=1), 0.99))
        self.too_far = usual + FARTHEST * (np.log(2) - usual) if len(right) else np.inf

    def _losses(self, x: np.ndarray) -> np.ndarray:
        """Distance of each centred profile to each codeword; log 2 if the bits tell nothing."""
        bits = np.clip(x @ self.w + self.b, -15, 15)
        return np.log1p(np.exp(-bits[:, None, :] * self.code[None])) @ self.trust

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the best language, the probability of each, and whether even the best is too far away."""
        loss = self._losses(x - self.middle)
        power = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), power / power.sum(axis=1, keepdims=True), loss.min(axis=1) > self.too_far


def fit_language_model(documents: DataFrame, rows_per_language: int = 400, most_rows: int = 16_000) -> LanguageModel | None:
    """Learns from at most ``rows_per_language`` labelled documents of each language.

    They are drawn by the hash of their id from those that are not held out.  With very
    many languages each has fewer, at least one, so that all profiles together, 8 KB each,
    are about ``most_rows``.  Returns None if there are none.
    """
    chosen = (documents.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
              .select("doc_id", "lang").withColumn("_deal", F.pmod(F.hash("doc_id"), F.lit(16))))
    # The first ones of each deal come before the first ones of all, so no task ranks a whole language.
    for group in (["lang", "_deal"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= rows_per_language)
    chosen = saved(chosen.select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang"), "_n"))
    chosen = chosen.filter(F.col("_n") <= max(1, most_rows // max(1, chosen.filter("_n = 1").count()))).drop("_n")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in slices(batch.column("text"), most_rows=PROFILE_ROWS):
                profile = ngram_profile(data, rows).astype(np.float16)
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(first, len(rows) - 1),
                    pa.array([v.tobytes() for v in profile], type=pa.binary())], names=["lang", "profile"])

    # The broadcast side holds the sample alone: a fixed number of ids for each language.
    got = (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
           .select(F.col("_lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
           .mapInArrow(profiles, "lang string, profile binary").collect())
    if not got:
        return None
    got.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    return LanguageModel(np.frombuffer(b"".join(r["profile"] for r in got), np.float16).astype(np.float32).reshape(len(got), -1),
                         [r["lang"] for r in got])


def _predicted(model: LanguageModel | None, text: pa.Array, letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text of a batch."""
    names, scores = np.full(len(text), "und", dtype=object), np.zeros(len(text))
    if model is not None:
        for first, data, rows in slices(text, most_rows=PROFILE_ROWS):
            best, chances, _ = model.predict(ngram_profile(data, rows))
            names[first: first + len(best)] = np.array(model.names, dtype=object)[best]
            scores[first: first + len(best)] = chances.max(axis=1)
        none = ~np.asarray(letters)
        names[none], scores[none] = "und", 0.0
    return names, scores


def _with_letters(documents: DataFrame) -> DataFrame:
    return documents.withColumn("_letters", F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))


def identify_languages(documents: DataFrame, rows_per_language: int = 400, least_score: float = 0.5) -> DataFrame:
    """Predicts the language of every whole text, from the text alone.

    Needs ``doc_id``, ``text`` and ``lang``, which trains the model; other columns are ignored.
    Returns one row per input row: doc_id, held_out, lang_pred, score (0 to 1) and
    ambiguous (the best language has a score under ``least_score``).  A text that is NULL
    or has no letter is ``und`` with a score of 0, and so are all if nothing is labelled.
    """
    model = fit_language_model(documents, rows_per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predicted(model, batch.column("text"), batch.column("_letters"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(names, type=pa.string()), pa.array(scores)],
                names=["doc_id", "held_out", "lang_pred", "score"])

    rows = _with_letters(documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                                          F.col("text").cast("string").alias("text")))
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double").withColumn(
        "ambiguous", F.col("score") < least_score)


def in_known_languages(documents: DataFrame, rows_per_language: int = 400, least_bytes: int = 50) -> DataFrame:
    """The documents, with all columns, whose text is in a language that the labelled ones show.

    A text goes if it has no letter or is NULL, or if it is far from every language's
    codeword.  Texts of fewer than ``least_bytes`` bytes tell too little and stay if they
    have a letter, as do all if at most one language is labelled.
    """
    model, columns = fit_language_model(documents, rows_per_language), documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.asarray(batch.column("_letters")).copy()
            for first, data, rows in slices(batch.column("text"), most_rows=PROFILE_ROWS) if model else ():
                far = model.predict(ngram_profile(data, rows))[2]
                kept[first: first + len(far)] &= ~far | (np.diff(rows) < least_bytes)
            yield batch.filter(pa.array(kept)).select(columns)

    return _with_letters(documents).mapInArrow(keep, documents.schema)
