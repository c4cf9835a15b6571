"""Toxicity scores from boosted trees over a few dense features.

The features of a text are how dense the words of an abuse lexicon are in it, how many of
them stand near a second-person pronoun, and its rates of capitals, exclamation and
obfuscated spelling. The lexicon is learned from labelled texts: whole words and word
beginnings that are much more frequent in toxic ones, whatever the language. Trees are
boosted on one part of the labelled rows and isotonic regression turns their output into a
probability on another.

To keep the lexicon from looking better on the rows it was learned from than it is, the
rows are split in halves and each half is measured with the lexicon of the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.sources.storage import new_run_dir, store

#: Labelled rows that are learned from at most, and terms in the lexicon at most.
SAMPLE, LEXICON = 12_000, 2_000
_PREFIXES = range(3, 9)
_LEAST_SUPPORT, _LEAST_ODDS = 3, math.log(6)
_NEAR = 4
_REMEMBERED = 400_000

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu toi te ton ta tes vous votre vos ti tus usted ustedes".split())
FEATURES = ("hits", "density", "strength", "strongest", "near_you", "capitals", "exclamation", "obfuscated")

_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$*#!][^\W\d_]")
_CAPITALS = re.compile(r"[A-Z]+")


def _terms(word: str) -> list[str]:
    """A word and, marked by a star, its beginnings."""
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each term, by half and label."""
    counts: dict[tuple[int, int], Counter] = {}
    for batch in batches:
        for text, half, label in zip(*(batch.column(i).to_pylist() for i in range(3))):
            found = {t for word in set(_WORD.findall((text or "").lower())) for t in _terms(word)}
            counts.setdefault((half, label), Counter()).update(found)
    for (half, label), terms in counts.items():
        terms, n = list(terms), list(terms.values())
        yield pa.record_batch([pa.array(terms, pa.string()), pa.array([half] * len(n), pa.int32()), pa.array([label] * len(n), pa.int32()), pa.array(n, pa.int64())], names=["term", "half", "label", "n"])


def _lexicons(sample: DataFrame, folder: str) -> dict[int, dict[str, float]]:
    """The lexicon of each half (0 and 1) and of both (2): terms with their log odds."""
    sizes = {(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    counted = sample.select("text", "half", "label").mapInArrow(_count_terms, "term string, half int, label int, n long")
    counts = counted.groupBy("term").agg(*(F.coalesce(F.sum(F.when((F.col("half") == h) & (F.col("label") == x), F.col("n"))), F.lit(0)).alias(f"n{h}{x}") for h in (0, 1) for x in (0, 1)))
    counts = store(counts.filter(F.col("n01") + F.col("n11") >= _LEAST_SUPPORT), f"{folder}/terms")
    found = {}
    for part, halves in {0: (0,), 1: (1,), 2: (0, 1)}.items():
        toxic, clean = (sum((F.col(f"n{h}{x}") for h in halves), F.lit(0)) for x in (1, 0))
        of_toxic, of_clean = (max(1, sum(sizes.get((h, x), 0) for h in halves)) for x in (1, 0))
        odds = F.log((toxic + 0.5) / of_toxic) - F.log((clean + 0.5) / of_clean)
        terms = counts.select("term", odds.alias("odds"), toxic.alias("n")).filter((F.col("n") >= _LEAST_SUPPORT) & (F.col("odds") >= _LEAST_ODDS))
        best = terms.orderBy(F.desc(F.col("odds") * F.log1p("n")), "term").limit(LEXICON)
        found[part] = {r.term: r.odds * math.log1p(r.n) for r in best.collect()}
    return found


def _measure(lexicons: dict[int, dict[str, float]]):
    """The FEATURES of each text, by the lexicon named in the third column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, dict[str, float]] = {part: {} for part in lexicons}
        for batch in batches:
            rows = []
            for text, part in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, weights, lexicon = text or "", known[part], lexicons[part]
                words = _WORD.findall(text.lower())
                for word in set(words).difference(weights):
                    weights[word] = max((lexicon.get(t, 0.0) for t in _terms(word)), default=0.0)
                own = np.array([weights[w] for w in words])
                hits = np.flatnonzero(own)
                near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits.tolist())
                size, count = max(1, len(text)), max(1, len(words))
                capitals = sum(map(len, _CAPITALS.findall(text)))
                strength = float(own[hits].sum())
                rows.append([len(hits), len(hits) / count, strength / count, float(own[hits].max()) if len(hits) else 0.0, near / count, capitals / size, text.count("!") / size, len(_OBFUSCATED.findall(text)) / count])
                if len(weights) > _REMEMBERED:
                    weights.clear()
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])

    return run


def _features(docs: DataFrame, lexicons: dict[int, dict[str, float]]) -> DataFrame:
    measured = docs.select("doc_id", "text", "part").mapInArrow(_measure(lexicons), "doc_id long, features array<double>")
    return measured.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """A probability of being toxic for every text.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` has the ``doc_id`` and ``toxic`` (0 or
    1) of the rows to learn from, of which a hash sample of about SAMPLE rows is used. Rows
    of ``labelled`` without a label or document are left out. Returns ``doc_id`` and
    ``score``. NULL and empty texts are scored as texts without any feature. If only one
    class is labelled, or none, every score is the share of toxic labels (0 without any).
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labelled = labelled.filter("toxic IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    mixed = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labelled = labelled.filter(mixed < int(share * 1_000_000))
    # About SAMPLE rows at most, so they fit any task.
    sample = docs.join(F.broadcast(labelled), "doc_id").withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2)).cast("int"))
    sample = store(sample.withColumn("part", 1 - F.col("half")), f"{folder}/sample")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return docs.select("doc_id", F.lit(float(bool(sizes.get(1)))).alias("score"))
    lexicons = _lexicons(sample, folder)
    known = _features(sample, lexicons).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    known = store(known.withColumn("calibrates", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0).coalesce(4), f"{folder}/features")
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(known.filter("NOT calibrates"))
    margin = vector_to_array("probability")[1].alias("margin")
    held_back = trees.transform(known.filter("calibrates")).select(F.col("label").cast("double").alias("label"), margin)
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held_back)
    scored = trees.transform(_features(docs.withColumn("part", F.lit(2)), lexicons)).select("doc_id", margin)
    # Isotonic steps are flat; a little of the trees' own output keeps the order within a step.
    return isotonic.transform(scored).select("doc_id", (0.98 * F.col("score") + 0.02 * F.col("margin")).alias("score"))
