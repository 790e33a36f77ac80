"""Language-model scores from word classes: Brown class n-grams with exchange clustering.

The probability of a word is that of its class after the class before it,
times that of the word within its class.  Words are put in classes by
exchange: each in turn moves to the class in which the corpus becomes most
likely.  The most frequent words move one by one, rarer words together with
those of the same ending.

All words of the training texts are counted, and every count is used.  Tasks
hold the counts of the most frequent words; the others are joined.  The driver
sees sums over classes, whose number is fixed, and the most frequent words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.languages import held_out
from cardsweep.llm.storage import discard, prepare_workers, stored

CLASSES = 64
#: Words that are put in classes one by one, and groups of endings for the others.
SINGLE_WORDS, ENDINGS = 4096, 2048
#: Words whose counts every task holds; they have at most LONGEST_HELD bytes.
HELD_WORDS, LONGEST_HELD = 200_000, 64
ROUNDS = 6
#: Added to each word's count; a class holds one more word, which stands for all unseen ones.
ADDED = 0.1
#: Words handled at once, and distinct words or pairs summed up in a task before they are passed on.
BATCH_WORDS, HELD_SUMS = 500_000, 500_000
#: The word that ends every text, and stands before the first word of the next.
END = b""


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of the texts in the first column, each text closed by ``END``, and the texts' lengths in words."""
    words: list[bytes] = []
    lengths: list[int] = []
    for batch in batches:
        for value in batch.column(0).cast(pa.binary()):
            before = len(words)
            words += (value.as_py() or b"").lower().split()
            words.append(END)
            lengths.append(len(words) - before)
            if len(words) >= BATCH_WORDS:
                yield words, np.array(lengths)
                words, lengths = [], []
    if words:
        yield words, np.array(lengths)


def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """Each word's place among the held words, -1 for others."""
    return np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))


def _units(words: list[bytes], places: np.ndarray) -> np.ndarray:
    """What each word is clustered as: itself, or its ending."""
    units = places.copy()
    rest = np.flatnonzero((places < 0) | (places >= SINGLE_WORDS))
    units[rest] = [SINGLE_WORDS + crc32(words[i][-3:]) % ENDINGS for i in rest.tolist()]
    return units


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def count_words(texts: DataFrame) -> DataFrame:
    """Columns word (binary, A to Z in lower case) and n of all words in the only column of ``texts``."""
    prepare_workers()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for words, _ in _token_batches(batches):
            counts.update(words)
            if len(counts) > HELD_SUMS:
                yield rows()
                counts.clear()
        yield rows()

    return texts.mapInArrow(partial, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _follow(texts: DataFrame, held: object) -> DataFrame:
    """Columns before, after (units) and n: how often one follows the other."""
    span = SINGLE_WORDS + ENDINGS

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: i for i, word in enumerate(held.value)}
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            keys, counts = _summed(*map(np.concatenate, zip(*parts)))
            return pa.RecordBatch.from_arrays([pa.array(keys // span, pa.int32()), pa.array(keys % span, pa.int32()),
                                               pa.array(counts)], ["before", "after", "n"])

        end = None
        for words, _ in _token_batches(batches):
            units = _units(words, _numbered(words, numbers))
            end = units[-1:] if end is None else end
            parts.append(_summed(np.r_[end, units[:-1]] * span + units, np.ones(len(units), np.int64)))
            if sum(len(keys) for keys, _ in parts) > 8 * HELD_SUMS:
                yield rows()
                parts.clear()
        if parts:
            yield rows()

    return texts.mapInArrow(partial, "before int, after int, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


def _contexts(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each unit stands before, and after, each class."""
    units = len(classes)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * units * CLASSES, np.int64)
        for batch in batches:
            before, after, n = (c.to_numpy() for c in batch.columns)
            keys = np.r_[before * CLASSES + classes[after], (units + after) * CLASSES + classes[before]]
            sums += np.bincount(keys, np.r_[n, n], len(sums)).astype(np.int64)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["place", "n"])

    rows = pairs.mapInArrow(partial, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(2 * units * CLASSES)
    sums[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return tuple(sums.reshape(2, units, CLASSES))


def _xlogx(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def _transitions(follows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each class."""
    out = np.zeros((CLASSES, CLASSES))
    np.add.at(out, classes, follows)
    return out


def _likelihood(table: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    return float(_xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum())


def _exchange(follows: np.ndarray, precedes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The classes after each unit, most frequent first, has moved to the class that makes the corpus most likely."""
    classes, table = classes.copy(), _transitions(follows, classes)
    sizes = follows.sum(1)
    for unit in np.argsort(-sizes, kind="stable").tolist():
        if not sizes[unit]:
            break
        after, before, old = follows[unit], precedes[unit], classes[unit]
        table[old] -= after
        table[:, old] -= before
        np.maximum(table, 0, out=table)  # other units have moved since their contexts were counted
        rows, columns = table.sum(1), table.sum(0)
        gain = (_xlogx(table + after).sum(1) - _xlogx(table).sum(1)
                + _xlogx(table.T + before).sum(1) - _xlogx(table.T).sum(1)
                - _xlogx(rows + after.sum()) + _xlogx(rows) - _xlogx(columns + before.sum()) + _xlogx(columns))
        new = int(np.argmax(gain))
        classes[unit] = new
        table[new] += after
        table[:, new] += before
    return classes


@dataclass
class ClassModel:
    """A trained model: all words' counts, the most frequent words, classes by unit, and log10 probabilities."""

    counts: DataFrame
    held: list[bytes]
    held_counts: np.ndarray
    classes: np.ndarray
    #: From class (row) to class, with the share of one word of the new class taken out of it.
    steps: np.ndarray
    n_words: int
    n_distinct: int


def _class_sizes(counts: DataFrame, held: object, classes: np.ndarray) -> np.ndarray:
    """Sum of counts and number of distinct words of each class."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: i for i, word in enumerate(held.value)}
        sums = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            words = batch.column(0).to_pylist()
            found = classes[_units(words, _numbered(words, numbers))]
            np.add.at(sums, (0, found), batch.column(1).to_numpy())
            np.add.at(sums, (1, found), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, sums)], ["class", "n", "words"])

    rows = counts.mapInArrow(partial, "class int, n long, words long").groupBy("class").agg(F.sum("n"), F.sum("words")).collect()
    out = np.zeros((2, CLASSES))
    for place, n, words in rows:
        out[:, place] = n, words
    return out


def learn_classes(training: DataFrame, text: str = "text", rounds: int = ROUNDS) -> ClassModel:
    """Count the words of ``training`` and put them in classes; of all rounds' classes the most likely ones are kept."""
    spark = training.sparkSession
    texts = training.select(F.col(f"`{text}`").alias("text"))
    counts = stored(count_words(texts), "words")
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = (counts.filter(F.octet_length("word") <= LONGEST_HELD).orderBy(F.desc("n"), "word").limit(HELD_WORDS)).toArrow()
    held = top["word"].to_pylist()
    shared = spark.sparkContext.broadcast(held)

    pairs = stored(_follow(texts, shared), "pairs")
    units = np.arange(SINGLE_WORDS + ENDINGS)
    classes = np.minimum(units, CLASSES - 1)
    best, best_classes, table = -np.inf, classes, np.zeros((CLASSES, CLASSES))
    for done in range(rounds + 1):
        follows, precedes = _contexts(pairs, classes)
        found = _transitions(follows, classes)
        if _likelihood(found) > best:
            best, best_classes, table = _likelihood(found), classes, found
        if done < rounds:
            classes = _exchange(follows, precedes, classes)
    discard(pairs)

    sizes, distinct = _class_sizes(counts, shared, best_classes)
    usual = (sizes + 1) / (sizes.sum() + CLASSES)
    # The more different classes have followed a class, the more of its chance goes by their usual shares.
    varied = np.maximum((table > 0).sum(1, keepdims=True), 1)
    chance = (table + varied * usual) / (table.sum(1, keepdims=True) + varied)
    return ClassModel(counts, held, top["n"].to_numpy().astype(float), best_classes,
                      np.log10(chance) - np.log10(sizes + ADDED * (distinct + 1)), int(n_words), int(n_distinct))


def score_texts(documents: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """The input without its text, with columns that replace columns of these names.

    n_tokens counts the words and one end; n_known those that the training texts
    hold; train_tokens all their words.  ``score`` is the text's log10
    probability by word classes, ``base_score`` that by word counts alone, and
    ``perplexity`` the score as an even choice among so many words.  A null or
    empty text has only its end.  Repeated rows are scored each on its own.
    """
    prepare_workers()
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model.held)
    logs, classes, steps = np.log10(model.held_counts + ADDED), model.classes, model.steps

    @F.arrow_udf("n_tokens long, n_known long, words double, classes double, others array<binary>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = {word: i for i, word in enumerate(shared.value)}
        end = classes[_units([END], _numbered([END], numbers))]
        for batch in batches:
            parts = []
            for words, lengths in _token_batches(iter([pa.RecordBatch.from_arrays([batch], ["text"])])):
                places = _numbered(words, numbers)
                found = classes[_units(words, places)]
                starts = np.r_[0, np.cumsum(lengths)[:-1]]
                known = places >= 0
                rest = np.flatnonzero(~known)
                others = pa.array([words[i] for i in rest.tolist()], pa.binary())
                cuts = np.r_[np.searchsorted(rest, starts), len(rest)]
                parts.append(pa.StructArray.from_arrays([
                    pa.array(lengths), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.where(known, logs[places] if len(logs) else 0.0, 0.0), starts)),
                    pa.array(np.add.reduceat(steps[np.r_[end, found[:-1]], found], starts)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), others),
                ], ["n_tokens", "n_known", "words", "classes", "others"]))
            yield pa.concat_arrays(parts)

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (*added, text)]
    measured = stored(documents.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), measure(F.col(f"`{text}`")).alias("m"))
                      .select(F.monotonically_increasing_id().alias("id"), "row", "m.*"), "measured")
    rarer = (measured.select("id", F.explode("others").alias("word")).join(model.counts, "word", "left")
             .groupBy("id").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("logs")))
    total = float(np.log10(model.n_words + ADDED * (model.n_distinct + 1)))
    words = F.col("words") + F.coalesce("logs", F.lit(0.0))
    return (measured.drop("others").join(rarer, "id", "left")
            .select(*[F.col(f"row.`{c}`") for c in documents.columns if c not in (*added, text)], "n_tokens",
                    (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(model.n_words).cast("long").alias("train_tokens"),
                    (words - F.col("n_tokens") * total).alias("base_score"), (words + F.col("classes")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class-model and word-count scores of every document, learned from nine tenths of them."""
    documents = (spark.read.parquet(f"{sf_dir}/documents.parquet")
                 .select("doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "text"))
    return score_texts(documents, learn_classes(documents.filter("NOT held_out")))
