"""Fingerprints of spot signatures: what stands behind common words.

Menus and adverts hold few articles and conjunctions, running text holds many.
Each common word is an anchor, and the chain of content words that follow it
is one signature.  A text's fingerprint is the set of its signatures, so the
likeness of two texts is the Jaccard similarity of their fingerprints.

To find all alike texts of a corpus, fingerprints are partitioned by their
length, since sets of very different lengths can't be alike.  Within a
partition an inverted index over each set's rarest signatures brings
candidates together, and the Jaccard similarity is computed for these alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsweep.llm.components import connected_components
from cardsweep.llm.storage import key_runs, prepare_workers, stored

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on or that the this to was with
    auf das dem den der des die ein eine er für ich im ist mit nicht sich und von zu
    au aux avec ce dans de du elle est et il la le les ne par pas pour que qui sur un une
    al con del el en es lo los las más no o para por se su una y""".split())
CHAIN_WORDS = 2
#: Sets compared as one block, and signatures laid out at once to compare them.
BLOCK, COLUMNS = 256, 4096


@lru_cache(maxsize=8)
def signatures(text: str) -> np.ndarray:
    """Sorted 32-bit hashes of the text's signatures.

    A text without any anchor followed by content words is represented by its
    words, and one without words by the empty set.
    """
    words = text.lower().split()
    content = [(place, word) for place, word in enumerate(words) if word.strip(".,;:!?|\"'()") not in ANCHORS]
    places = np.array([place for place, _ in content], np.int64)
    chains = [word for _, word in content]
    hashed = xxhash.xxh32_intdigest
    # The anchor stands right before a content word; its chain starts there.
    heads = np.flatnonzero(np.diff(np.r_[-1, places]) > 1)
    heads = heads[heads + CHAIN_WORDS <= len(chains)]
    found = [hashed(" ".join([words[places[at] - 1], *chains[at:at + CHAIN_WORDS]]).encode("utf-8", "surrogatepass"))
             for at in heads.tolist()]
    return np.unique(np.array(found or [hashed(w.encode("utf-8", "surrogatepass")) for w in words], np.uint32))


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 if their sizes alone keep it below ``at_least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < at_least * large:
        return 0.0
    if a[-1] < b[0] or b[-1] < a[0]:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (small + large - common)


def compared(text: Column, others: Sequence[Column], at_least: float = 0.0) -> Column:
    """The text's fingerprint, and fingerprint and likeness of each other text.

    A struct of fingerprint, others (an array of fingerprints) and likeness (an
    array of doubles, 0 to 1).  A fingerprint is the hex form of the sorted
    signatures.  Null counts as an empty text; two texts without words have
    likeness 1.
    """
    prepare_workers()
    @F.pandas_udf("fingerprint string, others array<string>, likeness array<double>")
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for first, *rest in zip(*columns):
                own = signatures(first or "")
                sets = [signatures(t or "") for t in rest]
                rows.append((own.astype(">u4").tobytes().hex(), [s.astype(">u4").tobytes().hex() for s in sets],
                             [jaccard(own, s, at_least) for s in sets]))
            yield pd.DataFrame(rows, columns=["fingerprint", "others", "likeness"])

    return compare(text, *others)


def _signature_sets(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Columns key and signatures of every document."""
    prepare_workers()

    @F.pandas_udf("array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([signatures(t or "").astype(np.int64) for t in texts], dtype=object)

    return documents.select(F.col(key).alias("key"), signed(F.col(text)).alias("signatures"))


def _common(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many signatures each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[lo:hi], column[lo:hi] - start] = 1
        shared += holds @ holds.T
    return shared


def _candidates(sets: DataFrame, at_least: float) -> DataFrame:
    """Each set once for every rare signature and length partition in which it may meet an alike set.

    Alike sets share a signature among the rarest of both.  Partitions are as
    wide as alike lengths may differ, so a set also visits the next one.
    """
    held = sets.select("id", F.explode("signatures").alias("signature"))
    counts = held.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = (held.join(counts, "signature").groupBy("id")
                    .agg(F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("ordered")))
    length = F.size("ordered")
    first = F.slice("ordered", 1, (length - F.ceil(length * F.lit(at_least) - 1e-9) + 1).cast("int"))
    band = F.floor(F.log(length.cast("double")) / F.lit(-math.log(at_least) * (1 + 1e-9))).cast("int")
    return (rarest_first.select("id", F.col("ordered.signature").alias("ordered"), band.alias("home"),
                                F.explode(F.filter(first, lambda s: s["n"] > 1)["signature"]).alias("signature"))
            .withColumn("band", F.explode(F.array("home", F.col("home") + 1))))


def _linked_sets(sets: DataFrame, at_least: float) -> DataFrame:
    """Columns id, other and links: a set, one that stands for its group, and documents linked, by block compared."""
    met = stored(_candidates(sets, at_least), "signature-index")
    cell = ["signature", "band"]
    sizes = met.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    placed = (met.join(sizes.filter("n > 1"), cell).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("own", "block"), "high": F.greatest("own", "block")})
              .join(sets.select("id", "copies"), "id")
              .select(*cell, "low", "high", "own", "home", "id", "copies", "ordered"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in key_runs(batches, [*cell, "low", "high"]):
            ordered, own = block["ordered"].tolist(), block["own"].to_numpy()
            lengths = np.array([len(s) for s in ordered])
            common = _common(ordered)
            alike = common >= at_least * (lengths[:, None] + lengths - common) - 1e-9
            # A pair counts where its rarest common signature is, in the partition of the longer set.
            alike &= _common([s[:np.flatnonzero(s == block["signature"].iloc[0])[0]] for s in ordered]) == 0
            alike &= np.maximum.outer(*[block["home"].to_numpy()] * 2) == block["band"].iloc[0]
            if block["low"].iloc[0] != block["high"].iloc[0]:
                alike &= own[:, None] != own
            np.fill_diagonal(alike, False)
            ids, linked = block["id"].to_numpy(), alike.any(axis=1)
            group = np.arange(len(ids))
            while True:  # the lowest place that links reach
                lower = np.minimum(group, np.where(alike, group, len(ids)).min(axis=1))
                if (lower == group).all():
                    break
                group = lower
            yield pd.DataFrame({"id": ids, "other": ids[group], "links": alike @ block["copies"].to_numpy()})[linked]

    return (placed.repartition(*cell, "low", "high").sortWithinPartitions(*cell, "low", "high")
            .mapInPandas(compare, "id long, other long, links long"))


def alike_documents(documents: DataFrame, at_least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, n_links (other documents at least so alike) and component_id (smallest key that links reach) of every document.

    ``at_least`` lies between 0 and 1.  Documents with equal signatures are
    compared once and linked with each other, as are all texts without words.
    Rows without a key are linked like others but never name a component.
    """
    signed = stored(_signature_sets(documents, key, text), "signatures")
    sets = stored(signed.groupBy("signatures").agg(F.min("key").alias("first_key"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("id", F.monotonically_increasing_id()), "signature-sets")
    links = stored(_linked_sets(sets, at_least), "signature-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (sets.join(groups, F.col("id") == F.col("node"), "left").join(counted, "id", "left")
             .select("signatures", "first_key", F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = found.groupBy("component").agg(F.min("first_key").alias("component_id"))
    return signed.join(found.join(named, "component"), "signatures").select(F.col("key").alias(key), "n_links", "component_id")
