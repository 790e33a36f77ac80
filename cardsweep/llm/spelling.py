"""Groups of spelling variants: words that differ by one letter, found with permuterm rotations.

A word with an end mark has one rotation for each of its places.  Sorted, the
rotations of words that differ in one character stand together: the part
before the edited character is the same for a replacement, and equals a whole
rotation of the shorter word for an insertion or deletion.  One scan of these
groups gives each word its number of near words and the most frequent one.  A
group holds one word for each character of the alphabet and one shorter word,
so its size does not grow with the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsweep.llm.storage import discard, stored

#: Stands at the end of a word; no word may hold it.
END_MARK = "\x00"
LETTERS = r"[A-Za-zÀ-ÿ]"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other letter as it is."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def letter_runs(documents: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """One row for each run of at least ``min_length`` Latin letters, in column word, with the input's other columns."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "word")]
    found = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return documents.select(*kept, F.explode(found).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Columns word and n: the distinct words that are long and frequent enough."""
    return (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def near_words(counted: DataFrame) -> DataFrame:
    """For each word with near words: their number n_near, and the most frequent one as near with its near_n.

    Near words differ by one inserted, deleted or replaced character.  Of
    equally frequent ones the first in code-point order is taken.
    """
    cut = F.expr(f"""transform(sequence(1, length(word)), i -> struct(
        concat(substr(word, i + 1), '{END_MARK}', substr(word, 1, i - 1)) AS rotation,
        true AS edited, i = 1 OR substr(word, i, 1) <> substr(word, i - 1, 1) AS counts))""")
    whole = F.expr(f"""transform(sequence(0, length(word)), i -> struct(
        concat(substr(word, i + 1), '{END_MARK}', substr(word, 1, i)) AS rotation, false AS edited, false AS counts))""")
    rotations = counted.select("word", "n", F.explode(F.concat(cut, whole)).alias("r")).select("word", "n", "r.*")
    group = Window.partitionBy("rotation")
    by_count = group.orderBy(F.desc("n"), "word")
    # Taking away either of two equal letters in a row gives the same word: the first one of them counts.
    near = F.when(F.col("edited"), F.col("n_edited") - 1 + F.when(F.col("counts"), F.col("n_words") - F.col("n_edited"))
                  .otherwise(0)).otherwise(F.col("n_counts"))
    first, second = F.struct(-F.first("n").over(by_count), F.first("word").over(by_count)), \
        F.struct(-F.lead("n").over(by_count), F.lead("word").over(by_count))
    scanned = rotations.select(
        "word", "edited", "counts", F.count(F.lit(1)).over(group).alias("n_words"),
        F.count_if("edited").over(group).alias("n_edited"), F.count_if("counts").over(group).alias("n_counts"),
        F.when(F.row_number().over(by_count) == 1, second).otherwise(first).alias("best"))
    best = F.min("best")
    return (scanned.filter("n_words > 1").select("word", near.alias("n_near"), "best")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.col2").alias("near"), (-F.col("best.col1")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root: the end of each word's chain of forms.  Each pass doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(reached)
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def group_variants(counted: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word of ``counted`` (columns word and n) with the usual form it is a variant of.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often.  ``root`` is the end of the chain of forms, the
    word itself without one, so the words of one root are one group.
    ``n_near`` counts near words, ``form_n`` is the form's n.  Null words are left out; words must be distinct.
    """
    words = stored(counted.filter(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    linked = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    discard(words)
    roots = _roots(linked.filter("form IS NOT NULL"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
