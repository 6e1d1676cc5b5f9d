"""Language identification with string kernels.

Two texts are as similar as the byte n-grams they share: the kernel counts the n-grams of one to three bytes
present in both, relative to the geometric mean of how many each has. A Nyström approximation compares every
text with a few hundred landmark texts instead of all training texts, and one kernel ridge regression per
language, fitted against all others, turns those similarities into scores. Scoring a batch of texts is two
matrix products.

The model is fitted on a bounded sample: ``PER_LANGUAGE`` labelled rows of each language, chosen by a hash of
the id. Tasks send the sampled rows' n-gram bits to the driver, 4 KB a row, and no texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import ensure_shared_dir
from marketlake.sources.tables import checkpointed, table_path

GRAM_BITS = 15
GRAMS = 1 << GRAM_BITS
PER_LANGUAGE = 300
SPARE = 4
LANDMARKS = 64
RIDGE = 0.01
LEAST_SIMILAR = 0.1
UNKNOWN = "und"
BATCH = 128

LETTER = regex.compile(r"\p{L}")
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def has_letter(text: str | None) -> bool:
    return text is not None and LETTER.search(text) is not None


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three bytes a whole text has, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    present, grams = np.zeros(GRAMS, bool), codes + np.uint32(1)
    for size, factor in enumerate(FACTORS):
        if size:
            grams = (grams[:-1] << np.uint32(8)) + codes[size:]
        present[(grams * factor) >> np.uint32(32 - GRAM_BITS)] = True
    return present


@dataclass
class LanguageModel:
    """Landmarks (n-grams x landmarks, scaled) and one column of weights per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores from 0 to 1 of each language for rows of n-gram presence, and their similarity to the nearest landmark."""
        similar = (present.astype(np.float32) @ self.landmarks) / np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]
        features = np.hstack([similar, np.ones((len(present), 1), np.float32)])
        return np.clip((features @ self.weights + 1) / 2, 0, 1), similar.max(axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Language, score and similarity to the nearest landmark of each text."""
        languages, scores, nearest = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        known = [at for at, text in enumerate(texts) if has_letter(text)] if self.languages else []
        for start in range(0, len(known), BATCH):
            places = known[start : start + BATCH]
            found, similar = self.scores(np.stack([gram_presence(texts[at]) for at in places]))
            for at, row, similarity in zip(places, found, similar.tolist()):
                languages[at], scores[at], nearest[at] = self.languages[int(row.argmax())], float(row.max()), similarity
        return languages, scores, nearest


def fit(present: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit on rows of n-gram presence. Landmarks are taken evenly from all languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros((1, 0), np.float32))
    turn = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    chosen = np.argsort(turn, kind="stable")[: max(landmarks, len(languages))]
    scaled = present * (1 / np.sqrt(np.maximum(present.sum(axis=1), 1))).astype(np.float32)[:, None]
    marks = scaled[chosen].T
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(float))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = np.hstack([(scaled @ marks) @ whiten, np.ones((len(labels), 1))])
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return LanguageModel(languages, marks, np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE, **options) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``. Rows without language or letters teach nothing."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(gram_presence(text.as_py())).tobytes() for text in batch["text"]]
            yield pa.record_batch({"lang": batch["lang"], "bits": pa.array(bits, pa.binary())})

    ensure_shared_dir(labelled.sparkSession)
    # Of each language, the rows with the smallest digests are taken. Only those below a digest that leaves a few times as
    # many are ranked, so what one task ranks doesn't grow with the corpus.
    usable = labelled.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("digest")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lowest = usable.groupBy("lang").agg((F.lit(SPARE * per_language * 2.0**64) / F.count("*") - 2.0**63).alias("below"))
    lowest = checkpointed(lowest)  # a stored table's size is known, so Spark sends the few limits to the texts and not the texts to them
    order = Window.partitionBy("lang").orderBy("digest", "doc_id")
    sample = (
        usable.join(lowest, "lang")
        .where(F.col("digest").cast("double") <= F.col("below"))
        .withColumn("turn", F.row_number().over(order))
        .where(F.col("turn") <= per_language)
    )
    rows = sample.select("text", "lang").mapInArrow(grams, "lang string, bits binary").collect()
    rows.sort(key=lambda row: (row["lang"], row["bits"]))
    present = np.array([np.unpackbits(np.frombuffer(row["bits"], np.uint8)) for row in rows], bool).reshape(-1, GRAMS)
    return fit(present, [row["lang"] for row in rows], **options)


def predicted_language(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``similarity``; null texts and texts without letters are ``und`` with 0 and 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, similarity double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score", "similarity"), shared.value.predict(texts.tolist()))))

    return predict(text)


def identify_languages(docs: DataFrame, fold: int = 2, folds: int = 4, **options) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` for every document.

    Documents whose id falls in ``fold`` of ``folds``, by the checksum of the id as text, are held out of the
    training; predictions use the text alone. Repeated rows get the same prediction; of equally good languages the
    first in alphabetical order is taken.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    model = train(docs.where(~held_out), **options)
    return docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text"), docs.sparkSession).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of all documents, learned from three quarters of them."""
    return identify_languages(spark.read.parquet(table_path(tables_dir, "documents")))


def keep_known_languages(docs: DataFrame, least_similar: float = LEAST_SIMILAR, **options) -> DataFrame:
    """The documents in a language that the labelled ones have, with all their columns.

    A text without letters, or whose kernel value with every landmark is below ``least_similar``, is in none of them.

    Where no document has a language to learn from, all texts with a letter are kept.
    """
    model = train(docs, **options)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language(model, F.col("text"), docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.similarity") >= least_similar)).select("row.*")
