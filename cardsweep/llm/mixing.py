"""Mix sources to target weights by capped water-filling.

Each source asks for its weight's share of the corpus.  A source may be
repeated at most ``max_epochs`` times, so a target above that is clamped, and
what it can't fill is shared among the others by weight until no target is
above its cap.  A source's target divided by its size says how often each of
its documents is repeated: the whole part applies to every document, the
fraction to a seeded sample.

Only DataFrame operations are used.  The driver sees one row of sums per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardsweep.llm.storage import stored
from cardsweep.operators.numbering import assign_row_ids

WORD = r"[^\x20\x09-\x0D]+"
#: Hash buckets of documents of similar length; the fractional sample takes whole buckets.
BUCKETS = 256


def _measured(documents: DataFrame, key: str, source: str, text: str, seed: int) -> DataFrame:
    """Key, source, number of words, size class (powers of two) and seeded bucket of every document."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return (documents.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))
            .withColumns({"size_class": F.length(F.bin("size")),
                          "bucket": F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(BUCKETS)).cast("int")}))


def cyclic_weights(documents: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for the sources in code-point order, null last."""
    sources = documents.select(F.col(source).alias("source")).distinct()
    numbered = assign_row_ids(sources, [F.col("source").asc_nulls_last()], id_col="place")
    return numbered.select("source", (F.pmod(F.col("place") - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Columns source, source_size and target (words) for a table of sources and sizes.

    Sources without a weight get target 0.  If every source is clamped, the
    mix stays smaller than the corpus.
    """
    named = weights.select(F.col("source").alias("_source"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(named, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")), "sources")
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = float(total or 0) / weight if weight else 0.0
    while True:
        clamped = F.col("cap") <= F.col("weight") * F.lit(level)
        filled, left = sources.agg(F.sum(F.when(clamped, F.col("cap"))), F.sum(F.when(~clamped, F.col("weight")))).first()
        raised = (float(total) - (filled or 0.0)) / left if left else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def repetition_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often a source's documents repeat: ``whole`` times, once more up to a bucket per size class.

    Classes are filled from the longest documents to the shortest and each
    passes its rounding error on, so the words taken miss the target by about
    half of a bucket of the shortest documents.
    """
    cells = sizes.groupBy("source", "size_class", "bucket").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source", "size_class").orderBy("bucket")
    steps = cells.select("source", "size_class", F.struct(F.sum("words").over(upto).cast("double").alias("words"),
                                                          F.col("bucket")).alias("step"))
    none = F.struct(F.lit(0.0).alias("words"), F.lit(-1).alias("bucket"))
    classes = (steps.groupBy("source", "size_class").agg(F.collect_list("step").alias("steps"))
               .select("source", F.struct("size_class", F.array_max("steps")["words"].alias("words"),
                                          F.concat(F.array(none), F.col("steps")).alias("steps")).alias("cls")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate"))
            .join(classes.groupBy("source").agg(F.reverse(F.array_sort(F.collect_list("cls"))).alias("classes")),
                  F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("whole", F.floor("rate").cast("int")))

    def fill(state, cls):
        need = cls["words"] * (F.col("rate") - F.col("whole")) + state["carry"]
        best = F.array_min(F.transform(cls["steps"], lambda s: F.struct(
            F.abs(s["words"] - need).alias("off"), s["bucket"].alias("bucket"), s["words"].alias("words"))))
        return F.struct((need - best["words"]).alias("carry"), F.concat(state["cuts"], F.array(F.struct(
            cls["size_class"].alias("size_class"), best["bucket"].alias("bucket")))).alias("cuts"))

    start = F.struct(F.lit(0.0).alias("carry"), F.array().cast("array<struct<size_class:int,bucket:int>>").alias("cuts"))
    cuts = F.aggregate("classes", start, fill, lambda s: s["cuts"])
    return plan.select("_source", "source_size", "target", "whole", F.map_from_entries(cuts).alias("cuts"))


def _repeats() -> F.Column:
    extra = F.col("bucket") <= F.coalesce(F.element_at("cuts", F.col("size_class")), F.lit(-1))
    return F.col("whole") + F.when(extra, 1).otherwise(0)


def mix_sizes(documents: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17, key: str = "doc_id",
              source: str = "source", text: str = "text") -> DataFrame:
    """One row per document: key, size, source_size, target, repeats and taken (size times repeats).

    A null text has size 0 and a null source is a source of its own.  Rows
    with the same key are repeated equally often.  An empty table gives an
    empty result.  The same seed gives the same sample.
    """
    sizes = stored(_measured(documents, key, source, text, seed), "document-sizes")
    plan = stored(repetition_plan(sizes, source_targets(sizes, weights, max_epochs)), "repetitions")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repeats", _repeats())
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).cast("long").alias("taken"), "repeats"))


def mix_documents(documents: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17,
                  key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: the input's columns, each document as often as ``mix_sizes`` repeats it."""
    sizes = stored(_measured(documents, key, source, text, seed), "document-sizes")
    plan = stored(repetition_plan(sizes, source_targets(sizes, weights, max_epochs)), "repetitions")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    marked = documents.select(row, F.col(source).alias("source"), F.length(F.bin(size)).alias("size_class"),
                              F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BUCKETS)).cast("int").alias("bucket"))
    repeated = (marked.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("repeats", _repeats())
                .filter("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))))
    return repeated.select("_row.*")


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighted 1, 2, 3 in turn, three epochs at most."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sizes(documents, cyclic_weights(documents))
