"""Token counts of byte-level BPE vocabularies by rank-synchronous array merging.

Words that a worker has not counted yet are held together as one ragged numpy
array of symbols.  In each step every word applies its own lowest-rank pair
wherever it occurs; words without a pair are done, and the symbols left are
counted.  The number of steps follows the longest word, not the number of words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.storage import prepare_workers
from cardsweep.llm.byte_bpe import BATCH_CHARS, CACHED_WORDS, SPLIT_PATTERN


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class RaggedMerger:
    """Counts tokens for one tokenizer file with a byte-level BPE model."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or before["add_prefix_space"]:
            raise ValueError("the file must hold a byte-level BPE model without normalizer and prefix space")
        vocabulary = model["vocab"]
        self.size = len(vocabulary) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, -1)
        self.result = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.none = len(merges)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, int] = {}

    def ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with its right neighbour in the same word."""
        out = np.full(len(symbols), self.none)
        inside = np.flatnonzero(words[:-1] == words[1:])
        keys = symbols[inside] * self.size + symbols[inside + 1]
        at = np.searchsorted(self.keys, keys)
        out[inside] = np.where(self.keys[at] == keys, self.rank[at], self.none)
        return out

    def count_words(self, words: Sequence[bytes]) -> np.ndarray:
        """Tokens of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        counts = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            ranks = self.ranks(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            merge = (ranks == np.repeat(lowest, sizes)) & (ranks < self.none)
            # Where places overlap (one symbol repeated), every second one from the left is taken.
            places = np.flatnonzero(merge)
            if len(places):
                run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
                nth = np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))
                places = places[nth % 2 == 0]
            symbols[places] = self.result[ranks[places]]
            stay = np.repeat(lowest < self.none, sizes)
            counts -= np.bincount(owner[places], minlength=len(words))
            stay[places + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def learn(self, words: set[str]) -> None:
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(words)
        if new:
            self.known.update(zip(new, self.count_words([w.encode() for w in new]).tolist()))

    def count(self, texts: Sequence[str]) -> Iterator[int]:
        """Tokens of each text; strings of added tokens count as one token each."""
        held: list[tuple[int, list[str]]] = []
        size = 0
        for text in texts:
            parts = self.special.split(text or "") if self.special else [text or ""]
            held.append((len(parts) - 1, [w for part in parts for w in self.split(part)] if len(parts) > 1 else self.split(parts[0])))
            size += len(text or "")
            if size >= BATCH_CHARS:
                yield from self._count_split(held)
                held, size = [], 0
        yield from self._count_split(held)

    def _count_split(self, held: list[tuple[int, list[str]]]) -> Iterator[int]:
        self.learn(set().union(*[words for _, words in held]))
        for special, words in held:
            yield special + sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _merger(tokenizer_json: str) -> RaggedMerger:
    return RaggedMerger(tokenizer_json)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """The input with columns n_bytes, n_tokens and over_limit, which replace columns of these names.

    A null text counts as empty.  Texts of any length are counted whole.
    """
    prepare_workers()
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = _merger(spec.value)
        for texts in batches:
            yield pd.Series(list(merger.count(texts)), dtype="int64")

    counted = {"n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"), "n_tokens": tokens(F.col(text))}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in {*counted, "over_limit"}]
    return (documents.select(*kept, *[c.alias(n) for n, c in counted.items()])
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_corpus(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes, tokens and whether it passes the context length, for every document.

    The default tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file).drop("text")
