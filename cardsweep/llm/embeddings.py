"""Near-duplicate vectors by NN-descent.

Vectors that lie close around one of them are gathered into a ball first.  A
ball is so narrow that all its members are linked with each other, so even a
group with a third of all rows becomes a few balls, and links inside a ball are
counted without comparing anything.

A neighbour graph of the balls starts from sorting them by random hyperplanes
and comparing neighbours in that order.  Each round then sends every ball to
the lists it stands in, where neighbours of neighbours are compared and nearer
ones enter the lists.  A list holds every ball within reach of a link and the
nearest ones beyond, so a list full of links grows until it ends with balls
that can't be linked.

The audit plants a fixed number of vectors just above the threshold beside
vectors of the table, where nothing but the search can find them.  Rounds with
new sort orders follow until enough of the planted pairs are found.  No step
compares all vectors with each other.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.llm.components import connected_components
from cardsweep.llm.storage import discard, key_runs, prepare_workers, stored

#: Neighbours kept beyond the links of a list, sort orders of a round, and rows compared as one block.
NEIGHBOURS, ORDERS, BLOCK = 8, 6, 512
#: Times that balls are gathered into larger ones; each divides a dense group by up to ``BLOCK``.
GATHERINGS = 3
#: Planted pairs, the share of them to find, and rounds after which the search stops with a warning.
PLANTED, RECALL, MAX_ROUNDS = 512, 0.98, 30
#: Angles closer than this to a bound are settled by comparing the vectors themselves.
MARGIN = 1e-6
_LINKS = "a long, b long, gap double, span double"


def _usable(vector: Column) -> Column:
    """Whether a vector can link at all: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _in_orders(points: DataFrame, orders: int, seed: int) -> DataFrame:
    """Points (columns id, vector, width and radius) once for each of several orders by random hyperplanes, sorted so that near ones stand together."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                planes = np.random.default_rng([seed, int(width)]).standard_normal((int(width), 31 * orders))
                sides = (_unit(part["vector"]) @ planes > 0).reshape(len(part), orders, 31) @ (1 << np.arange(31))
                for order in range(orders):
                    yield part.assign(order=order, place=sides[:, order])

    keys = ["width", "order", "place", F.xxhash64("id", "order", F.lit(seed))]
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (points.select("id", "vector", "width", "radius")
            .mapInPandas(place, "id long, vector array<float>, width int, radius double, order int, place long")
            .repartitionByRange(parts, *keys).sortWithinPartitions(*keys))


def _gathered(vectors: DataFrame, widest: float, seed: int) -> DataFrame:
    """Columns id, head and off: the vector in the middle of each vector's ball, and the angle to it, ``widest`` at most."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in key_runs(batches, ["width", "order"], BLOCK):
            rows = _unit(block["vector"])
            near = rows @ rows.T >= math.cos(widest)
            head, free = np.arange(len(rows)), np.ones(len(rows), bool)
            for middle in np.flatnonzero(near.sum(axis=1) > 1):
                if free[middle]:
                    members = near[middle] & free
                    head[members], free[members] = middle, False
            moved = np.flatnonzero(head != np.arange(len(rows)))
            ids = block["id"].to_numpy()
            yield pd.DataFrame({"head": ids[moved], "nearer": ids[head[moved]], "middle": block["vector"].to_numpy()[head[moved]]})

    @F.pandas_udf("double")
    def angle(one: pd.Series, other: pd.Series) -> pd.Series:
        found, widths = np.empty(len(one)), one.map(len).to_numpy()
        for width in np.unique(widths):
            found[widths == width] = _angles((_unit(one[widths == width]) * _unit(other[widths == width])).sum(axis=1))
        return pd.Series(found)

    placed = vectors.select("id", F.col("id").alias("head"), F.lit(0.0).alias("off"))
    heads = vectors
    for turn in range(GATHERINGS if widest > 0 else 0):
        moves = stored(_in_orders(heads.withColumn("radius", F.lit(0.0)), 1, seed + turn).mapInPandas(
            gather, "head long, nearer long, middle array<float>"), "moves")
        if moves.isEmpty():
            break
        near = (placed.join(moves, "head").join(vectors.select("id", "vector"), "id")
                .select("id", "nearer", angle("vector", "middle").alias("angle")).filter(F.col("angle") <= widest))
        placed = stored(placed.join(near, "id", "left").select(
            "id", F.coalesce("nearer", "head").alias("head"), F.coalesce("angle", "off").alias("off")), "balls")
        discard(moves)
        heads = vectors.join(placed.select(F.col("head").alias("id")).distinct(), "id", "left_semi")
    return placed


def _near(block: pd.DataFrame, reach: float) -> pd.DataFrame:
    """For each ball of a block all others within reach and the nearest beyond.

    ``gap`` is the smallest angle that members of both balls can have, ``span`` the largest.
    """
    ids, rows, radius = block["id"].to_numpy(), _unit(block["vector"]), block["radius"].to_numpy()
    angles, spread = _angles(rows @ rows.T), radius[:, None] + radius
    gaps = angles - spread
    np.fill_diagonal(gaps, np.inf)
    chosen = gaps <= reach
    keep = min(NEIGHBOURS, len(ids))
    np.put_along_axis(chosen, np.argpartition(gaps, keep - 1, axis=1)[:, :keep], True, axis=1)
    if "worst" in block:
        chosen &= (gaps <= reach) | (gaps < block["worst"].to_numpy()[:, None])
    np.fill_diagonal(chosen, False)
    a, b = np.nonzero(chosen)
    return pd.DataFrame({"a": ids[a], "b": ids[b], "gap": gaps[a, b], "span": (angles + spread)[a, b]})


def _first_lists(balls: DataFrame, reach: float, seed: int) -> DataFrame:
    """Neighbours of each ball in several random sort orders."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in key_runs(batches, ["width", "order"], BLOCK):
            yield _near(block, reach)

    return _in_orders(balls, ORDERS, seed).mapInPandas(compare, _LINKS)


def _lists(found: DataFrame, reach: float) -> DataFrame:
    """Each ball's list: all others within reach, and the nearest of those beyond."""
    pairs = found.groupBy("a", "b").agg(F.min("gap").alias("gap"), F.max("span").alias("span"))
    place = F.row_number().over(Window.partitionBy("a").orderBy("gap", "b"))
    beyond = pairs.filter(F.col("gap") > reach).withColumn("place", place).filter(F.col("place") <= NEIGHBOURS).drop("place")
    return pairs.filter(F.col("gap") <= reach).union(beyond)


def _descend(lists: DataFrame, balls: DataFrame, reach: float, seed: int) -> DataFrame:
    """New neighbours from comparing the balls that stand together in a list or share a neighbour.

    A ball in very many lists is met by its neighbours in several blocks, dealt anew in each round.
    """
    full = F.count_if(F.col("gap") > reach) >= NEIGHBOURS
    worst = lists.groupBy(F.col("a").alias("id")).agg(F.when(full, F.max("gap")).otherwise(math.inf).alias("worst"))
    meetings = lists.select(F.col("a").alias("pivot"), F.col("b").alias("id")).union(
        lists.select(F.col("b").alias("pivot"), F.col("a").alias("id"))).distinct()
    blocks = meetings.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = meetings.join(blocks, "pivot").select("pivot", "id", F.pmod(F.xxhash64("id", F.lit(seed)), "blocks").alias("block"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = [], 0
        for met in key_runs(batches, ["pivot", "block"], 2 * BLOCK):
            if len(met) > 1:
                found.append(_near(met, reach))
                rows += len(found[-1])
            if rows > 100_000 or len(found) > 2000:
                yield pd.concat(found)
                found, rows = [], 0
        if found:
            yield pd.concat(found)

    return (dealt.join(balls.select("id", "vector", "radius").join(worst, "id"), "id")
            .repartition("pivot", "block").sortWithinPartitions("pivot", "block").mapInPandas(compare, _LINKS))


def _planted(balls: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Up to ``PLANTED`` made-up vectors, each just above the threshold beside the ball ``beside``, with negative ids."""
    cosine = threshold + 0.01 * (1 - threshold)

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                rows = _unit(part["vector"])
                aside = np.random.default_rng([seed, int(width)]).standard_normal(rows.shape)
                aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
                aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
                yield part.assign(vector=list((cosine * rows + math.sqrt(1 - cosine ** 2) * aside).astype(np.float32)))

    chosen = balls.orderBy(F.xxhash64("id", F.lit(seed))).limit(PLANTED).select(
        (-1 - F.monotonically_increasing_id()).alias("id"), "vector", "width", F.lit(0.0).alias("radius"), F.col("id").alias("beside"))
    return stored(chosen.mapInPandas(plant, "id long, vector array<float>, width int, radius double, beside long"), "planted")


def neighbour_lists(balls: DataFrame, threshold: float, seed: int = 5) -> tuple[DataFrame, float]:
    """Neighbour lists of balls (columns id from 0 on, vector, width and radius), and the share of planted pairs that the search found."""
    reach = math.acos(threshold) + MARGIN
    planted = _planted(balls, threshold, seed)
    points = stored(balls.select("id", "vector", "width", "radius").union(planted.drop("beside")), "points")
    wanted, recall, lists = planted.count(), 0.0, None
    for turn in range(MAX_ROUNDS):
        found = _first_lists(points, reach, seed + 100 * (turn + 1))
        start = stored(_lists(found if lists is None else lists.union(found), reach), "neighbours")
        better = stored(_lists(start.union(_descend(start, points, reach, seed + turn)), reach), "neighbours")
        for old in filter(None, (start, lists)):
            discard(old)
        lists = better
        hits = lists.join(planted, (F.col("a") == F.col("id")) & (F.col("b") == F.col("beside"))).filter(F.col("gap") <= reach).count()
        recall = hits / wanted if wanted else 1.0
        if recall >= RECALL:
            break
    else:
        warnings.warn(f"the neighbour search found {recall:.0%} of the planted pairs in {MAX_ROUNDS} rounds", stacklevel=2)
    made_up = planted.select("id")
    return lists.join(made_up, F.col("a") == F.col("id"), "left_anti").join(made_up, F.col("b") == F.col("id"), "left_anti"), recall


def _counted(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Columns id, ball, other and links: how many members of the ball ``other`` a vector of the ball ``ball`` is linked with.

    ``pairs`` (columns a and b) holds the balls of which some members may be linked and others not.
    """
    held = members.join(pairs.select(F.col("b").alias("ball")).distinct(), "ball", "left_semi").withColumn("other", F.col("ball"))
    asked = members.join(pairs.select(F.col("a").alias("ball"), F.col("b").alias("other")), "ball")

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / (4 * BLOCK)).alias(name))

    sizes = blocks(asked, "rows").join(blocks(held, "columns"), "other")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks)

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    vector = ["id", "ball", "vector", "copies"]
    cells = asked.join(sizes, "other").select("other", own("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"), *vector).union(
        held.join(sizes, "other").select("other", every("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("asks"), *vector))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in key_runs(batches, ["other", "row", "column"]):
            ours, others = cell[cell["asks"]], cell[~cell["asks"]]
            if len(ours) and len(others):
                links = (_unit(ours["vector"]) @ _unit(others["vector"]).T >= threshold) @ others["copies"].to_numpy()
                yield ours.assign(links=links)[["id", "ball", "other", "links"]][links > 0]

    return (cells.repartition("other", "row", "column").sortWithinPartitions("other", "row", "column")
            .mapInPandas(compare, "id long, ball long, other long, links long")
            .groupBy("id", "ball", "other").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                           seed: int = 5) -> DataFrame:
    """Key, n_links, component_id and kept of every row.

    Vectors are linked when their cosine is at least ``threshold`` (above 0) and
    they have equally many components.  Null and zero vectors, those with null
    or non-finite components and rows without a key have no links.  Equal
    vectors are compared once; rows that repeat a key count as rows of their own.
    """
    prepare_workers()
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    usable = rows.filter(_usable(F.col("vector")) & F.col("id").isNotNull())
    vectors = stored(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .select(F.monotonically_increasing_id().alias("id"), "first", "copies", "vector", F.size("vector").alias("width")), "vectors")
    limit = math.acos(threshold)
    placed = _gathered(vectors, limit / 2 - MARGIN, seed)
    heads = placed.join(vectors.select("id", "first", "copies"), "id").groupBy("head").agg(
        F.min("first").alias("first"), F.sum("copies").alias("size"), F.max("off").alias("radius"))
    balls = stored(heads.join(vectors.select(F.col("id").alias("head"), "vector", "width"), "head").withColumnRenamed("head", "ball"), "balls")
    members = placed.select("id", F.col("head").alias("ball")).join(vectors.select("id", "vector", "copies"), "id")
    lists, _ = neighbour_lists(balls.withColumnRenamed("ball", "id"), threshold, seed)
    near = stored(lists.filter(F.col("gap") <= limit + MARGIN), "near-balls")
    whole = F.col("span") <= limit - MARGIN
    counted = stored(_counted(near.filter(~whole), members, threshold), "vector-links")
    groups = stored(connected_components(near.filter(whole).select("a", "b").union(counted.select("ball", "other"))), "vector-groups")
    around = near.filter(whole).join(balls.select(F.col("ball").alias("b"), "size"), "b").groupBy(F.col("a").alias("ball")).agg(
        F.sum("size").alias("around"))
    grouped = balls.join(groups, F.col("ball") == F.col("node"), "left").select("ball", "size", "first", F.coalesce("component", "ball").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    by_ball = stored(grouped.join(firsts, "group").join(around, "ball", "left").select(
        "ball", "component_id", (F.col("size") - 1 + F.coalesce("around", F.lit(0))).alias("inside")), "ball-links")
    by_vector = (members.join(by_ball, "ball").join(counted.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .select("vector", "component_id", (F.col("inside") + F.coalesce("links", F.lit(0))).alias("n_links")))
    linked = usable.join(by_vector, "vector").select("id", "n_links", "component_id")
    unusable = ~F.coalesce(_usable(F.col("vector")) & F.col("id").isNotNull(), F.lit(False))
    others = rows.filter(unusable).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(others).select(F.col("id").alias(key), "n_links", "component_id",
                                       F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
