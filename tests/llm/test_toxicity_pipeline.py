"""Held-out accuracy of the toxicity scores, and the corpus pipeline end to end."""

import random

import corpus_pipeline
from dqaudit.llm import toxicity


def test_toxicity_scores_hold_on_unseen_rows(spark):
    rng = random.Random(2)
    # Made-up words stand for abuse.
    plain, abuse = [f"plain{i}" for i in range(300)], ["grumfik", "blortish", "snazzlewit"]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=60)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(abuse))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, docs.filter("doc_id % 3 <> 0").select("doc_id", "toxic")).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 3 == 0]
    assert sum(unseen) >= 0.95 * len(unseen)
    none = toxicity.score_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))
    assert {r.score for r in none.collect()} == {0.0}


def test_pipeline_keeps_columns_until_the_last_stage(spark, tiny_dir):
    docs = start = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == start.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]
