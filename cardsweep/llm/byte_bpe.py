"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Texts are cut into words by the vocabulary's split pattern.  All words of a
batch that have not been seen yet are laid out in one sequence of byte
symbols, and an inverted index lists, for each merge rank, the positions of
the pairs it joins.  Merges are applied in rank order; a merge looks up only
the two pairs beside it and adds them to the index.  Known words are kept in
a bounded cache from which recurring words do not go, so a worker merges them once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.llm.storage import one_by_one, prepare_workers

#: Contractions, words, numbers and other signs with one leading space; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept per worker (about 40 MB), and characters whose words are merged together.
CACHED_WORDS, BATCH_CHARS = 200_000, 500_000
#: Words whose ids a worker keeps (about 100 MB).
KEPT_IDS = 500_000
# Code points that the regex package takes for letters and numbers, but the tokenizer library's older Unicode tables do not.
LATER_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 "
    "16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 "
    "1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F")
LATER_NUMBERS = (
    "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6")

# For texts of Latin letters, Python's own expressions split alike in half the time.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r" \t-\r\x85\xa0"
_LATIN_TEXT = re.compile("[\t\n\r -~\xa0-ɏ]*").fullmatch
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                          rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+").findall


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Cuts a text into words as the tokenizer library does with ``pattern``."""
    def known(kind: str, later: str) -> str:
        ranges = "".join("-".join(f"\\U{int(end, 16):08X}" for end in part.split("-")) for part in later.split())
        return rf"[\p{{{kind}}}--[{ranges}]]"

    words = regex.compile("(?V1)" + pattern.replace(r"\p{L}", known("L", LATER_LETTERS))
                          .replace(r"\p{N}", known("N", LATER_NUMBERS))).findall
    if pattern != SPLIT_PATTERN:
        return words
    return lambda text: _LATIN_WORDS(text) if _LATIN_TEXT(text) else words(text)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the session lives; tasks get them with the function."""
    with open(path, "rb") as file:
        return file.read()


class MergeReplay:
    """Encodes words and decodes ids for one vocabulary of byte strings and ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = splitter(pattern)
        self.known: dict[str, bytes] = {}
        self.recurring: set[str] = set()
        #: Stands after each word; no pair holds it.  Pairs are keyed by left * span + right.
        self.end = max(self.tokens) + 1
        self.span = self.end + 1
        self.pairs: dict[int, int] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.span + right] = rank
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[self.pairs.get(a * self.span + b, -1) for b in self.of_byte.tolist()]
                                    for a in self.of_byte.tolist()])

    def merge_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Token ids of each word, merged together in rank order."""
        if not words:
            return []
        lengths = np.array([len(word) for word in words])
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(ends[-1] + 1, bool)
        inside[ends] = False
        text = np.zeros(len(inside), np.uint8)
        text[inside] = np.frombuffer(b"".join(words), np.uint8)
        first = np.where(inside, self.of_byte[text], self.end)
        ranks = np.where(inside[:-1] & inside[1:], self.byte_pairs[text[:-1], text[1:]], -1)
        places = np.argsort(ranks, kind="stable")
        values, starts = np.unique(ranks[places], return_index=True)
        index = {rank: at.tolist() for rank, at in zip(values.tolist(), np.split(places, starts[1:])) if rank >= 0}

        span, rank_of = self.span, self.pairs.get
        symbols = first.tolist()
        following = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))  # before the first word stands the last word's end
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            places = index.pop(rank)
            places.sort()
            from_rank, lower = rank * span, False
            for at in places:
                right = following[at]
                if rank_of(symbols[at] * span + symbols[right]) != rank:
                    continue  # another merge took one of the two
                if lower:  # a pair of lower rank has appeared: it comes first, and this place waits for its turn
                    index.setdefault(rank, []).append(at)
                    continue
                after, prev = following[right], before[at]
                symbols[at], symbols[right] = rank, -1
                following[at], before[after] = after, at
                new = rank_of(symbols[prev] * span + rank)
                if new is not None:
                    if new in index:
                        index[new].append(prev)
                    else:
                        index[new] = [prev]
                        heapq.heappush(waiting, new)
                    lower = new < rank
                new = rank_of(from_rank + symbols[after])
                if new is not None:
                    if new in index:
                        index[new].append(at)
                    else:
                        index[new] = [at]
                        heapq.heappush(waiting, new)
                    lower = lower or new < rank
            if rank in index:
                heapq.heappush(waiting, rank)
        merged = np.array(symbols)
        merged = merged[merged >= 0]
        ends = np.flatnonzero(merged == self.end)
        ids = merged.astype("<u4").tobytes()
        return [ids[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]

    def learn(self, words: set[str]) -> None:
        """Put the ids of new words in the cache, as little-endian unsigned 32-bit integers.

        When the cache is full, the words that came in several batches stay.
        """
        new = words - self.known.keys()
        self.recurring |= words - new
        if len(self.known) + len(new) > KEPT_IDS:
            stay = self.recurring if len(self.recurring) < KEPT_IDS // 2 else words - new
            self.known = {word: self.known[word] for word in stay}
            self.recurring = set()
        encoded = [word.encode("utf-8", "surrogatepass") for word in new]
        to_merge = []
        for word, raw in zip(new, encoded):
            whole = self.ranks.get(raw)
            if whole is None:
                to_merge.append((word, raw))
            else:
                self.known[word] = whole.to_bytes(4, "little")
        self.known.update(zip([word for word, _ in to_merge], self.merge_words([raw for _, raw in to_merge])))

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(self.split(text or ""))
            size += len(text or "")
            if size >= BATCH_CHARS:
                yield from self._encode_split(held)
                held, size = [], 0
        yield from self._encode_split(held)

    def _encode_split(self, held: list[list[str]]) -> Iterator[bytes]:
        self.learn(set().union(*held))
        for words in held:
            yield b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _replay(rank_file: bytes, pattern: str) -> MergeReplay:
    return MergeReplay(rank_file, pattern)


def round_trip(documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, text: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """The input with columns n_tokens, ids_sha256 and decoded_sha256, which replace columns of these names.

    Every text is encoded and its ids are decoded again.  ``keep_ids`` adds the
    ids themselves as binary column ids, little-endian unsigned 32-bit integers.  A null text counts
    as empty and has no tokens; any text of any length is encoded whole.
    """
    prepare_workers()
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replay = _replay(ranks.value, pattern)
        for texts in one_by_one(batches):
            yield pd.DataFrame([(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(replay.decode(ids)).hexdigest(), ids)[:len(names)]
                                for ids in replay.encode(texts)], columns=names)

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in names]
    return documents.select(*kept, digest(F.col(text)).alias("_digest")).select(
        *kept, *[F.col("_digest")[n].alias(n) for n in names])


def multilingual_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_corpus(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(documents, rank_file or multilingual_ranks()).drop("text")
