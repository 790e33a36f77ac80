"""The whole corpus pipeline on small made-up documents, and the tables it leaves behind."""

from __future__ import annotations

import hashlib
import os
import random
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from cardsweep.llm import storage
from cardsweep.session import checkpoint_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _folders(spark) -> set[str]:
    """Tables in the shared folder; Spark removes its own checkpoints."""
    return {name for name in os.listdir(urlparse(checkpoint_root(spark)).path) if not name.startswith("rdd-")}


def test_pipeline_keeps_clean_documents_and_one_table(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0], None, "web", 1) for i in range(5)] + [(200, None, "en", "web", 1), (201, "12 34", None, None, 1), (202, "", "en", "web", 1)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    before = _folders(spark)
    out = corpus_pipeline.run(spark, str(tmp_path))
    kept = out.toPandas()
    assert len(_folders(spark) - before) == 1 and os.path.exists(f"{tmp_path}/documents.parquet/_SUCCESS")
    # One source takes its own size, so every document stays once.
    assert sorted(kept["doc_id"]) == list(range(40))
    digests = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
    assert dict(zip(kept["doc_id"], kept["decoded_sha256"])) == digests
    assert [len(ids) // 4 for ids in kept["ids"]] == kept["n_tokens"].tolist()


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_only_stored_tables_are_deleted(spark, tmp_path):
    """A table that was only read stays, even if it lies in the shared folder."""
    rows = spark.range(3)
    beside = f"{checkpoint_root(spark)}/given-{tmp_path.name}"
    rows.write.parquet(beside)
    storage.discard(spark.read.parquet(beside))
    assert spark.read.parquet(beside).count() == 3
    with storage.scratch_tables(spark):
        inner, result = storage.stored(rows, "inner"), storage.stored(rows, "result", keep=True)
        names = [os.path.dirname(urlparse(t.inputFiles()[0]).path) for t in (inner, result)]
    assert [os.path.exists(n) for n in names] == [False, True]
    assert result.agg(F.sum("id")).first()[0] == 3
    storage.discard(result)
    assert not os.path.exists(names[1])
