"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram is the
product of its letters' vectors, each rotated by its place; a text is the sum
of its n-grams, and a language the sum of its sample texts, each scaled to
length one.  A text gets the language whose profile has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.storage import one_by_one, prepare_workers

UNKNOWN = "und"
DIMENSIONS, NGRAM = 1024, 3
#: Labelled documents per language that the profiles are made from, on average.
SAMPLE_PER_LANGUAGE = 2000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


@lru_cache(maxsize=20_000)
def _letter_vectors(point: int) -> np.ndarray:
    """The letter's vector rotated by 0, 1, ... places."""
    vector = np.random.default_rng(point).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1
    return np.stack([np.roll(vector, place) for place in range(NGRAM)])


def text_vector(text: str | None) -> np.ndarray | None:
    """The whole text's bundled n-grams, scaled to length one; None for a text without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return None
    points = np.where(letters, points, 32)
    points = np.r_[np.uint32(32), points[np.r_[True, letters[1:] | letters[:-1]]], np.uint32(32)]
    alphabet, places = np.unique(points, return_inverse=True)
    base = len(alphabet)
    codes = places[:-2] * base * base + places[1:-1] * base + places[2:]
    grams, counts = np.unique(codes, return_counts=True)
    vectors = np.stack([_letter_vectors(int(point)) for point in alphabet])
    total = np.zeros(DIMENSIONS, np.float32)
    for start in range(0, len(grams), 4096):
        part = grams[start:start + 4096]
        bound = (vectors[part // (base * base), 2] * vectors[part // base % base, 1] * vectors[part % base, 0])
        total += counts[start:start + 4096].astype(np.float32) @ bound.astype(np.float32)
    length = float(np.linalg.norm(total))
    return total / length if length else total


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, list[float]]:
    """Profiles of the languages in ``labelled``, from about ``per_language`` rows of each.

    The sample is chosen by a hash of the key.  Tasks sum vectors per
    language; one vector per language reaches the driver.
    """
    prepare_workers()
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = rows.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    sample = (rows.join(F.broadcast(sizes), F.col(lang) == F.col("_lang"))
              .filter(draw * F.col("_rows") < per_language).select("_lang", F.col(text).alias("_text")))

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in one_by_one(batches):
            for language, words in zip(batch["_lang"], batch["_text"]):
                vector = text_vector(words)
                if vector is not None:
                    sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        for language, total in sums.items():
            yield pd.DataFrame({"lang": language, "place": range(DIMENSIONS), "value": total})

    summed = (sample.mapInPandas(partial_sums, "lang string, place int, value double")
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("profile")))
    return {row["lang"]: row["profile"] for row in summed.collect()}


def language_column(text: Column, profiles: dict[str, list[float]]) -> Column:
    """A struct of lang_pred and score (the cosine, 0 to 1).

    Null texts and texts without letters get ``und`` and 0, as does every
    text when there are no profiles.  Ties go to the first language by name.
    """
    prepare_workers()
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in one_by_one(batches):
            found = []
            for value in texts:
                vector = text_vector(value) if names else None
                if vector is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ vector
                    best = int(np.argmax(cosines))
                    found.append((names[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(text)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row is kept from learning: one of ``folds`` by the CRC of its key."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def with_known_language(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """The documents whose language can be told; texts that are null or have no letters go.

    The profiles come from the labels that the documents carry, and documents
    without a label get the predicted one.  If no row has a label, every text
    with a letter stays as it is.
    """
    profiles = learn_profiles(documents, text, lang, key)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    if not profiles:
        return documents.filter(F.col(text).rlike(r"\p{L}"))
    return (documents.select(row, language_column(F.col(text), profiles).alias("_found"))
            .filter(F.col("_found.lang_pred") != UNKNOWN)
            .select(*[(F.coalesce(f"_row.`{lang}`", "_found.lang_pred") if c == lang else F.col(f"_row.`{c}`")).alias(c)
                      for c in documents.columns]))


def identify_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language and score of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn_profiles(documents.filter(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             language_column(F.col("text"), profiles).alias("_found"))
            .select("doc_id", "held_out", "_found.lang_pred", "_found.score"))
