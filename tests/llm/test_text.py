"""Operators on texts against the tokenizer libraries, brute force and exact expectations."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsweep.llm import byte_bpe, languages, mixing, simhash, spot_signatures, token_counts
from cardsweep.llm.spot_signatures import alike_documents, compared, jaccard, signatures

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key string, fingerprint string, size long"
#: Made-up texts: odd spaces, repeats, several scripts, special strings, a very long word.
TEXTS = [None, "", "   ", "a", "Hello, hello world's  end\n\n x", "aaaaaaaaaaaaaaa", "Größe naïve 東京 🙂🙂   x", "<|endoftext|>a <|endoftext|>",
         "ab" * 3000, "1234567 !!??--==", "\x00\x1c\x85 tab\tend "]


@pytest.fixture()
def odd(spark):
    """Odd rows, with nulls, repeats and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None, "k", "f", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[0]], DOCUMENTS)


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(32, 127), *range(0xA0, 0x180), 0x3042, 0x4E00, 0x1F600, 9, 10, 13]]
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(n)]


def test_ids_equal_tiktoken():
    replay = byte_bpe.MergeReplay(byte_bpe.read_ranks(byte_bpe.multilingual_ranks()))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=replay.ranks, special_tokens={})
    texts = [t or "" for t in TEXTS] + random_texts(2000)
    for text, ids in zip(texts, replay.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert replay.decode(ids) == text.encode()


def test_letters_of_later_unicode_versions():
    """One letter or number of every range that only the regex package knows, between others."""
    replay = byte_bpe.MergeReplay(byte_bpe.read_ranks(byte_bpe.multilingual_ranks()))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=replay.ranks, special_tokens={})
    later = [chr(int(part.split("-")[0], 16)) for part in (byte_bpe.LATER_LETTERS + " " + byte_bpe.LATER_NUMBERS).split()]
    texts = [f"{a}{c}{b}" for c in later for a, b in (("a", "a"), ("1", "1"), (" §", "§"))]
    for text, ids in zip(texts, replay.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_ids_do_not_depend_on_the_cache(monkeypatch):
    texts = random_texts(300) * 3
    replay = byte_bpe.MergeReplay(byte_bpe.read_ranks(byte_bpe.multilingual_ranks()))
    whole = list(replay.encode(texts))
    monkeypatch.setattr(byte_bpe, "KEPT_IDS", 200)
    monkeypatch.setattr(byte_bpe, "BATCH_CHARS", 300)
    assert list(byte_bpe.MergeReplay(byte_bpe.read_ranks(byte_bpe.multilingual_ranks())).encode(texts)) == whole


def test_counts_equal_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        merger = token_counts.RaggedMerger(file.read())
    texts = [t or "" for t in TEXTS] + random_texts(2000)
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(merger.count(texts)) == [len(e.ids) for e in library]


def test_encoding_keeps_rows_and_columns(odd):
    out = byte_bpe.round_trip(odd, byte_bpe.multilingual_ranks())
    assert out.columns == [*odd.columns, "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = out.collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in rows)
    assert byte_bpe.round_trip(odd.limit(0), byte_bpe.multilingual_ranks()).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(words) for _ in range(120)] for _ in range(30)]
    texts = [None, "", " \n"]
    for base in bases:
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
    label = {i: i for i in got}
    changed = True
    while changed:
        changed = False
        for a in got:
            best = min(label[b] for b in got if (got[a][0] ^ got[b][0]).bit_count() <= 4)
            changed |= best != label[a]
            label[a] = best
    assert {i: c for i, (_, c) in got.items()} == label
    assert got[0] == got[1] == got[2] == (0, 0)
    assert len(set(label.values())) < len(texts) - 30


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_crowded_simhash_blocks_lose_no_link(spark, distance):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(60)]
    near = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for c in centres for _ in range(4)]
    prints = sorted({0, 2**64 - 1, *centres, *near})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")

    def groups(links):
        root = {p: p for p in prints}
        for a, b in links:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    wanted = groups((a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance)
    for crowded in (0, 3, 1000):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(table, distance, crowded).collect()]
        assert groups(links) == wanted


def test_fingerprint_bits_follow_sparks_hash(spark):
    text = "The quick brown fox jumps"
    shingles = ["the quick brown fox", "quick brown fox jumps"]
    hashes = [r.h & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
    assert simhash.fingerprint(text) & (2**64 - 1) == hashes[0] & hashes[1]


def test_one_document_stays_per_group(odd):
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == [0] + list(range(3, len(TEXTS)))
    keyless = odd.withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.one_per_group(keyless).count() == len(ids)
    assert simhash.one_per_group(odd.limit(0)).count() == 0


def test_texts_that_share_a_key_all_stay(spark):
    texts = ["one two three four five", "six seven eight nine ten", "six seven eight nine ten", "a b c d e f g"]
    df = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[1]), (3, texts[3])], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_per_group(df).collect())) == [(1, texts[0]), (1, texts[1]), (3, texts[3])]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c", None, "a", "a"])) for i in range(1500)]
    df = spark.createDataFrame([*rows, (1500, "x", "tiny"), (1501, None, "tiny")], "doc_id long, text string, source string")
    weights = mixing.cyclic_weights(df)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "tiny": 1, None: 2}
    out = mixing.mix_sizes(df, weights).join(df.select("doc_id", "source"), "doc_id").toPandas()
    by = out.groupby("source", dropna=False).agg(size=("size", "sum"), source=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["source"]).all() and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert by["target"].sum() == pytest.approx(out["size"].sum()) and by.loc["tiny", "target"] == 3
    assert (abs(by["taken"] - by["target"]) <= np.maximum(2, 0.01 * by["target"])).all()
    assert (out["taken"] <= 3 * out["size"]).all()
    assert mixing.mix_documents(df, weights).count() == out["repeats"].sum()


def test_mix_of_odd_rows(odd):
    mixed = mixing.mix_documents(odd, mixing.cyclic_weights(odd))
    assert mixed.columns == odd.columns and mixed.count() > 0
    empty = odd.limit(0)
    assert mixing.mix_sizes(empty, mixing.cyclic_weights(empty)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    out = languages.identify_corpus(spark, sf001).join(known, "doc_id").filter("held_out and lang is not null")
    right, rows = out.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right / rows > 0.95


def test_texts_without_letters_have_no_language(odd):
    kept = sorted(r.doc_id for r in languages.with_known_language(odd).select("doc_id").collect())
    assert kept == [3, 4, 4, 5, 6, 7, 8, 10]
    assert languages.with_known_language(odd).columns == odd.columns
    assert languages.with_known_language(odd).filter("lang is null").isEmpty()
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert languages.with_known_language(unlabelled).count() == len(kept)


def test_spot_signatures(odd):
    a, b = signatures("the quick brown fox and the lazy dog of a small farm"), signatures("The quick brown fox and the lazy cat sleeps")
    assert jaccard(a, b) == len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist())) > 0
    assert jaccard(a, a) == 1 and jaccard(signatures(""), signatures(" ")) == 1 and jaccard(a, signatures("")) == 0
    rows = odd.select(compared(F.col("text"), [F.col("text"), F.lit("zz yy")]).alias("c")).select("c.*").collect()
    assert all(r.fingerprint == r.others[0] and r.likeness == [1.0, 0.0] for r in rows)


@pytest.mark.parametrize("block", [3, 256])
def test_alike_documents_equal_brute_force(spark, odd, monkeypatch, block):
    monkeypatch.setattr(spot_signatures, "BLOCK", block)
    rng = random.Random(8)
    words = ["the", "of", "a", "und", *[f"w{n}" for n in range(300)]]
    texts = list(TEXTS)
    for _ in range(12):  # made-up texts with edited copies and a passage that all share
        base = "the shared words of every text " .split() + rng.choices(words, weights=[60] * 4 + [1] * 300, k=rng.randrange(20, 160))
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = [signatures(t or "") for t in texts]
    linked = {i: {j for j in range(len(texts)) if i != j and jaccard(sets[i], sets[j]) >= 0.8} for i in range(len(texts))}
    smallest = {i: i for i in linked}
    for _ in texts:
        smallest = {i: min([smallest[i], *[smallest[j] for j in linked[i]]]) for i in linked}
    got = alike_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.component_id) for r in got} == {i: (len(linked[i]), smallest[i]) for i in linked}
    assert len(got) == len(texts)
    if block > 3:
        assert alike_documents(odd).count() == odd.count()
        assert alike_documents(odd.limit(0)).count() == 0
