"""SimHash near-duplicates through a hierarchical index in Gray order.

Two fingerprints that differ in at most d bits agree on one of d + 1 blocks of
bits, so only fingerprints with an equal block meet.  Within a block value
they are sorted by Gray rank, which puts similar ones side by side, and every
16 neighbours are joined under a node that keeps the bits they share.  A pair
of nodes whose shared bits already differ too often is dropped with all that
stands below it.  Each task returns links that connect its groups, not all pairs.

A block value that very many fingerprints share is split without losing a
link: what differs lies outside the block, so the remaining bits are cut into
d + 1 blocks again, and two fingerprints in reach agree on one of these too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.components import connected_components
from cardsweep.llm.storage import one_by_one, prepare_workers, stored

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
#: Children of a node of the index, and pairs of nodes compared at once.
FANOUT, PAIRS_AT_ONCE = 16, 1 << 21
#: Fingerprints with one block value above which they must agree on a second block to meet.
CROWDED = 100_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    ends = ends[min(shingle_words, len(words)) - 1:] - 1
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())]
        set_bits += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as a long; a null text counts as empty."""
    prepare_workers()
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in one_by_one(batches):
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray sequence, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(groups: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """From the leaves up: shared bit pattern, mask of shared bits, and first child of each node (one more at the end)."""
    pattern, shared = prints, np.full(len(prints), ~np.uint64(0))
    levels = [(pattern, shared, np.arange(len(prints) + 1))]
    while True:
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        if len(first) == len(groups):
            return levels
        within = np.arange(len(groups)) - np.repeat(first, np.diff(np.r_[first, len(groups)]))
        starts = np.flatnonzero(within % FANOUT == 0)
        all_set, any_set = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & ~(all_set ^ any_set)
        pattern = all_set & shared
        levels.append((pattern, shared, np.r_[starts, len(groups)]))
        groups = groups[starts]


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after linking a[i] with b[i]; a root is the lowest place of its component."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(roots, a, b)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def spanning_links(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all fingerprints with chains of at most ``max_distance`` bits a step."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    levels = _levels(groups, prints)
    top = np.arange(len(levels[-1][0]))
    roots, work = np.arange(len(prints)), [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if level == 0:
            roots = _join(roots, a, b)
            continue
        first = levels[level][2]
        pattern, shared, _ = levels[level - 1]
        pairs = (first[a + 1] - first[a]) * (first[b + 1] - first[b])
        if len(a) > 1 and pairs.sum() > PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        owner = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        wide = (first[b + 1] - first[b])[owner]
        left, right = first[a][owner] + nth // wide, first[b][owner] + nth % wide
        keep = left < right if level == 1 else left <= right
        left, right = left[keep], right[keep]
        differing = np.bitwise_count((pattern[left] ^ pattern[right]) & shared[left] & shared[right])
        keep = differing <= max_distance
        if keep.any():
            work.append((level - 1, left[keep], right[keep]))
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def _cut(bits: Column, width: int, pieces: int) -> list[tuple[Column, Column]]:
    """Each of the pieces that ``bits`` is cut into, and the bits left when it is taken out."""
    edges = [width * i // pieces for i in range(pieces + 1)]

    def low(value: Column, count: int) -> Column:
        return value.bitwiseAND(F.lit((1 << count) - 1)) if count < 64 else value

    return [(low(F.shiftrightunsigned(bits, lo), hi - lo),
             low(bits, lo) if hi == width else low(bits, lo).bitwiseOR(F.shiftleft(F.shiftrightunsigned(bits, hi), lo)))
            for lo, hi in zip(edges, edges[1:])]


def _in_blocks(prints: DataFrame, max_distance: int, crowded: int) -> DataFrame:
    """Fingerprints with the hash of each block they may meet others in; a shared hash only adds comparisons."""
    pieces = max_distance + 1
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.xxhash64(F.lit(i), piece).alias("block"), rest.alias("rest"))
        for i, (piece, rest) in enumerate(_cut(F.col("fingerprint"), 64, pieces))])).alias("at")).select(
        "fingerprint", "at.block", "at.rest")
    # At most one row for every ``crowded`` rows of ``keyed``, and with 5 blocks never more than 5 * 2^13.
    full = keyed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > crowded)
    again = F.array(*[F.xxhash64("block", F.lit(i), piece)
                      for i, (piece, _) in enumerate(_cut(F.col("rest"), 64 - 64 // pieces, pieces))])
    return keyed.join(F.broadcast(full), "block", "left").select(
        "fingerprint", F.explode(F.when(F.col("n").isNotNull(), again).otherwise(F.array("block"))).alias("block"))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fingerprint) within ``max_distance`` bits."""
    keyed = _in_blocks(prints, max_distance, crowded)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links_of(part: pd.DataFrame) -> pd.DataFrame:
            a, b = spanning_links(part["block"].to_numpy(), part["fingerprint"].to_numpy().view(np.uint64), max_distance)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        held: list[pd.DataFrame] = []  # the last block value goes on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            whole = batch["block"] != batch["block"].iloc[-1]
            if whole.any() or held and held[-1]["block"].iloc[-1] != batch["block"].iloc[0]:
                yield links_of(pd.concat([*held, batch[whole]]))
                held = []
            held.append(batch[~whole])
        if held:
            yield links_of(pd.concat(held))

    return (keyed.repartition("block").sortWithinPartitions("block")
            .mapInPandas(link, "a long, b long").distinct())


def _grouped(documents: DataFrame, key: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Columns key, fingerprint, component (a fingerprint that stands for the group) and component_id."""
    printed = stored(documents.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle_words)
                                      .alias("fingerprint")), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    members = connected_components(near_links(distinct, max_distance))
    grouped = distinct.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    ids = stored(grouped.join(smallest, "component").select("fingerprint", "component", "component_id"), "components")
    return printed.join(ids, "fingerprint")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Key, fingerprint (16 hex digits) and component_id (the smallest key that links reach) of every document.

    Null and empty texts have fingerprint zero and are linked with each
    other.  Rows with equal keys and texts give equal rows.  Exact copies are
    reduced to one fingerprint before any comparison.
    """
    return _grouped(documents, key, text, shingle_words, max_distance).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: each group keeps its row with the smallest key.

    Of rows that repeat this key in one group one stays.  A group in which no
    row has a key keeps one of its rows.
    """
    groups = stored(_grouped(documents, key, text, shingle_words, max_distance), "groups")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    chosen = groups.filter("key = component_id").groupBy(F.col("key").alias("_key")).agg(
        F.min("component").alias("_least"), F.max("component").alias("_most"))
    keyed = documents.select(F.col(key).alias("_key"), row).join(chosen.filter("_least = _most"), "_key", "left_semi")
    # Rows without a key, and those whose key stands for several groups, are told apart by their texts.
    shared = chosen.filter("_least <> _most").select("_key")
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), row)
    others = rows.filter("_key is null")
    if not shared.isEmpty():
        others = others.union(rows.join(shared, "_key", "left_semi"))
    prints = groups.filter("component_id <=> key").select(F.col("key").alias("_group_key"), "fingerprint", "component").distinct()
    told = others.select("_key", fingerprint_column(F.col("_text"), shingle_words).alias("fingerprint"), "_row").join(
        prints, "fingerprint").filter("_key <=> _group_key")
    return keyed.dropDuplicates(["_key"]).select("_row.*").union(told.dropDuplicates(["component"]).select("_row.*"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
