"""Toxicity scores on held-out labels, and on odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from streamlens.llm import toxicity


def test_scores_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, base)
    known = scored.join(spark.read.parquet(os.path.join(base, "labels.parquet")), "doc_id").where("held_out AND toxic IS NOT NULL")
    right = {r.toxic: r.share for r in known.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[0] >= 0.95 and right[1] >= 0.8


def test_insults_are_learned_from_some_of_them(spark):
    # Invented text; "grubble" and its forms stand for an insult. Labels are a fair sample of under half the rows.
    rng = np.random.default_rng(1)
    words = ["ka", "lorem", "mira", "tunes", "össe", "vald", "pekka", "rimo", "sutil", "nyx"]
    rows, labels = [], []
    for i in range(1200):
        text = [*rng.choice(words, 40)]
        if i % 6 == 0:
            text[i % 40] = ["grubble", "Grubbled,", "grubbles!"][i % 3]
        rows.append((i, " ".join(text), "own", 3))
        if i % 7 < 3:
            labels.append((i, int(i % 6 == 0), "x"))
    rows += [(2000, None, "own", 3), (2001, "", "own", 3), (2002, "word " * 200_000, "own", 3), (None, "a grubble", "own", 3), rows[6]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, cell long").repartition(3)
    known = spark.createDataFrame([*labels, labels[0], (5, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    got = toxicity.score_texts(docs, known, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.score >= 0.7) == (r.doc_id is None or r.doc_id < 2000 and r.doc_id % 6 == 0), r
    assert toxicity.score_texts(docs.limit(0), known, F.lit(True)).count() == 0
    assert {r.score for r in toxicity.score_texts(docs, known.limit(0), F.lit(True)).collect()} == {0.0}
