"""Periodic runs, spelling groups and class-model scores against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cardsweep.llm import class_model, periodic_runs, spelling

SCHEMA = "doc_id long, text string, runs string, score string, word string"


def all_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing the words at every lag."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            length = end + lag - start
            if length >= max(min_length, 2 * lag):
                found.setdefault((start, length), lag)
            start = max(end, start + 1)
    return sorted((start, length, lag) for (start, length), lag in found.items())


def repetitive_texts(n: int) -> list[list[int]]:
    """Few words, periodic stretches side by side, squares of periodic parts, Fibonacci and Thue-Morse words."""
    rng = random.Random(5)
    out = []
    for _ in range(n):
        unit = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(1, 60))]
        part = (unit * 40)[:rng.randrange(10, 200)]
        out.append(part * rng.randrange(1, 4) + [rng.randrange(2)] * rng.randrange(30) + part)
    short, fibonacci = [0], [0, 1]
    while len(fibonacci) < 600:
        short, fibonacci = fibonacci, fibonacci + short
    return [*out, fibonacci, [i.bit_count() & 1 for i in range(512)] * 2, [1] * 900, []]


def test_runs_equal_a_scan_of_every_lag():
    for words in repetitive_texts(150):
        rows = periodic_runs.runs_of_words(np.array(words, np.int64)).tolist()
        assert sorted((start, end - start, period) for start, end, period in rows) == all_runs(words)


def test_collapsed_texts(spark):
    texts = [" ".join(map(str, words)) for words in repetitive_texts(40)]
    texts += [None, "", "  \t", "one", "a\x85b c", "ab " * 30_000, texts[0]]
    rows = [(i, t, "x", "y", None) for i, t in enumerate(texts)]
    out = periodic_runs.collapse_runs(spark.createDataFrame([*rows, rows[1]], SCHEMA))
    assert out.columns == ["doc_id", "text", "score", "word", "runs", "collapsed"]
    got = out.collect()
    assert len(got) == len(rows) + 1
    for row in got:
        words = (row.text or "").encode().split()
        runs = all_runs(words) if len(words) < 2000 else [(0, len(words), 1)]
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_longest_run_is_described(spark):
    rows = [(1, "a " * 12 + "x " + "a b " * 6, None, None, None), (2, "a b c", None, None, None)]
    described = periodic_runs.describe_runs(periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA)))
    first, second = sorted(described.collect())
    assert first[:6] == (1, 2, 0, 12, 1, 12000)
    assert second[:6] == (2, 0, None, None, None, None)


def test_spelling_groups_equal_all_edits(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 7))): rng.choice([1, 2, 5, 11, 60, 300, 2000]) for _ in range(500)}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert len(got) == len(words)
    for word, n in words.items():
        near = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in ["", *"abé"] for k in (0, 1)} & words.keys() - {word}
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 5 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(near), form, words.get(form))
        assert got[word].root == (got[form].root if form else word)


def test_words_of_odd_texts(spark):
    texts = [None, "", "ÀBCdefg abcdef-ABCDEF", "x" * 50_000, "short", "abcdef"]
    documents = spark.createDataFrame([(i, t, "r", "s", "w") for i, t in enumerate(texts)], SCHEMA)
    counted = spelling.count_words(spelling.letter_runs(documents), min_count=1)
    assert {tuple(r) for r in counted.collect()} == {("Àbcdefg", 1), ("abcdef", 3), ("x" * 50_000, 1)}
    assert spelling.group_variants(counted.filter("false")).count() == 0


@pytest.mark.parametrize("held", [3, 200_000])
def test_scores_by_counts_are_exact(spark, monkeypatch, held):
    monkeypatch.setattr(class_model, "HELD_WORDS", held)
    training = ["The cat sat", "the dog\x85 sat sat", None, "", "the cat", "word " * 3000]
    texts = [*training, "a new CAT É é", "the", "the"]
    rows = [(i, t, "r", "s", "w") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = class_model.learn_classes(table.filter(f"doc_id < {len(training)}"), rounds=2)
    out = class_model.score_texts(table.union(table.filter("doc_id = 0")), model)
    assert out.columns[:3] == ["doc_id", "runs", "word"]
    got = out.collect()
    assert len(got) == len(rows) + 1
    counts = Counter(w for t in training for w in [*(t or "").encode().lower().split(), b""])
    total = sum(counts.values())
    for row in got:
        words = [*(texts[row.doc_id] or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.score < 0


def test_class_model_is_a_distribution_and_learns_word_order(spark):
    """Made-up sentences alternate between two word lists; the model must prefer the learned order."""
    rng = random.Random(2)
    lists = [[f"a{i}" for i in range(200)], [f"b{i}" for i in range(200)]]
    texts = [" ".join(rng.choice(lists[i % 2]) for i in range(20)) for _ in range(1500)]
    model = class_model.learn_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = [(" ".join(rng.choice(lists[i % 2]) for i in range(20)),) for _ in range(20)]
    for row in class_model.score_texts(spark.createDataFrame(rows, "text string"), model).collect():
        assert row.score > row.base_score + 2
    sizes = np.zeros(class_model.CLASSES)
    units = class_model._units(model.held, np.arange(len(model.held)))
    np.add.at(sizes, model.classes[units], model.held_counts + class_model.ADDED)
    chances = (10 ** model.steps) @ (sizes + class_model.ADDED)
    assert chances == pytest.approx(np.ones(class_model.CLASSES))


def test_scores_without_training_texts(spark):
    table = spark.createDataFrame([("a b",), (None,)], "text string")
    scored = class_model.score_texts(table, class_model.learn_classes(table.filter("false"))).collect()
    assert sorted(r.n_tokens for r in scored) == [1, 3] and all(r.n_known == 0 for r in scored)
    assert class_model.score_texts(table.filter("false"), class_model.learn_classes(table)).count() == 0
