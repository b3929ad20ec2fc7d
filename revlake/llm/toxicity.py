"""Toxicity of whole texts: boosted trees over a few dense features, calibrated.

The features of a text are the density and number of words from a lexicon, how many of
those stand near a word for "you", and the rates of capitals, exclamation and question
marks, other punctuation and obfuscated words (letters with digits or signs inside).

The lexicon is learned: words that are many times commoner in toxic training texts than
in clean ones, in so many distinct texts that chance hardly explains it. That doesn't depend
on the share of a language in the corpus, so words of small languages enter it too.

Trees are fitted on one half of a bounded sample of labelled texts, and an isotonic curve on
the other half turns their output into a probability. The features of each half come from the
lexicon of the other, as a text's own words would look like better signs than those of new texts.

Null and empty texts have features of 0 and get a score like all others. If the labels
don't hold both kinds of text, every score is 0. Repeated rows are scored alike; an empty
table gives no rows; further columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import pretokens
from revlake.llm.language import in_training
from revlake.llm.shingles import shingle_sets
from revlake.llm.storage import stored
from revlake.llm.words import row_sums, word_column

#: Labelled texts that the model is fitted on, about.
TRAINING_ROWS = 20_000
#: Lexicon entries: so much commoner in toxic texts, in so many of them at least.
LIFT, LEAST_TEXTS = 6.0, 4
#: Least log-likelihood ratio of a lexicon entry; chance exceeds it once in 10,000 words.
SIGNIFICANT = 15.13
#: Words between a lexicon word and a word for "you" that count as near.
NEAR = 8
TOXIC_FROM = 0.7
#: Texts that are looked at together.
ROWS = 1000

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "ur", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi",
                 "te", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vosotros"]


def text_features(texts: pa.Array, lexicon: pa.Array) -> np.ndarray:
    """One row of features for each text."""
    words, counts = word_column(texts)
    at = words.indices.to_numpy()
    bad, you = (pc.is_in(words.dictionary, value_set=x).to_numpy(zero_copy_only=False)[at]
                for x in (lexicon, pa.array(SECOND_PERSON, pa.large_string())))
    row, you_at, bad_at = np.repeat(np.arange(len(texts)), counts), np.flatnonzero(you), np.flatnonzero(bad)
    aimed = np.zeros(len(at), bool)
    if len(you_at):
        for side in (0, -1):
            other = you_at[np.clip(np.searchsorted(you_at, bad_at) + side, 0, len(you_at) - 1)]
            aimed[bad_at] |= (np.abs(other - bad_at) <= NEAR) & (row[other] == row[bad_at])

    raw, bounds = pretokens.text_bytes(texts.fill_null(""))
    kind = pretokens.kinds(raw)
    letter = kind == pretokens.LETTER
    inside = np.zeros(len(raw), bool)
    if len(raw) > 2:
        sign = (kind == pretokens.NUMBER) | np.isin(raw, np.frombuffer(b"@$!*#%", np.uint8))
        inside[1:-1] = letter[:-2] & sign[1:-1] & letter[2:]
    mark = np.isin(raw, np.frombuffer(b"!?", np.uint8))
    capital = (raw >= 65) & (raw <= 90)
    per_text = lambda marked: np.diff(np.searchsorted(np.flatnonzero(marked), bounds))
    found, near = row_sums(np.stack([bad, aimed], axis=1).astype(np.float64), counts).T
    words_in, size = np.maximum(counts, 1), np.maximum(np.diff(bounds), 1)
    return np.stack([found / words_in, np.log1p(found), near / words_in, per_text(capital) / np.maximum(per_text(letter), 1),
                     per_text(mark) / size, per_text((kind == pretokens.OTHER) & ~mark) / size, per_text(inside) / words_in], axis=1)


def features_of(lexicon: list[str], text: Column) -> Column:
    """The features of a text as an array."""

    def compute(texts: pa.Array) -> pa.Array:
        known = pa.array(lexicon, pa.large_string())
        parts = [text_features(texts.slice(k, ROWS), known) for k in range(0, len(texts), ROWS)]
        rows = np.concatenate(parts) if parts else np.empty((0, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    return F.arrow_udf(compute, "array<double>")(text)


def smallest_shingle(text: Column) -> Column:
    """A number that most near copies of a text have in common."""
    smallest = lambda texts: pa.array([int(x.min() >> np.uint64(1)) if len(x) else 0 for x in shingle_sets(texts)], pa.int64())
    return F.arrow_udf(smallest, "long")(text)


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words that mark toxic texts among ``labelled`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, ROWS) for k in range(0, len(whole), ROWS)):
                words, counts = word_column(batch.column(0))
                row = np.repeat(np.arange(len(batch)), counts)
                once = np.unique(row * len(words.dictionary) + words.indices.to_numpy())
                text, word = np.divmod(once, max(1, len(words.dictionary)))
                toxic = batch.column(1).to_numpy()[text] == 1
                seen = [np.bincount(word[k], minlength=len(words.dictionary)) for k in (toxic, ~toxic)]
                yield pa.record_batch([words.dictionary.cast(pa.string()), *map(pa.array, seen)], names=["word", "toxic", "clean"])

    toxic, clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return []
    found = (labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    lift = F.col("toxic") / toxic / ((F.col("clean") + 1) / clean)
    both = F.col("toxic") + F.col("clean")
    part = lambda name, size: F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) * (toxic + clean) / (both * size))).otherwise(0.0)
    likelihood = 2 * (part("toxic", toxic) + part("clean", clean))
    chosen = (F.col("toxic") >= LEAST_TEXTS) & (lift >= LIFT) & (likelihood >= SIGNIFICANT)
    return [r.word for r in found.where(chosen).select("word").orderBy("word").collect()]


@dataclass
class ToxicityModel:
    """Fitted by ``fit_toxicity``; without trees, all texts score 0."""

    lexicon: list[str]
    trees: GBTClassificationModel | None = None
    bounds: list[float] | None = None
    levels: list[float] | None = None

    def score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """``documents`` with their toxicity, from 0 to 1, as column ``name``."""
        if self.trees is None:
            return documents.withColumn(name, F.lit(0.0))
        rows = documents.select(F.struct(*documents.columns).alias("row"),
                                array_to_vector(features_of(self.lexicon, F.col("text"))).alias("features"))
        raw = vector_to_array("probability")[1]
        return self.trees.transform(rows).select("row.*", self.calibrated(raw).alias(name))

    def calibrated(self, raw: Column) -> Column:
        """The isotonic curve at ``raw``, straight between its corners."""
        if not self.bounds:
            return raw
        corners = list(zip(self.bounds, self.levels))
        found = F.lit(corners[-1][1])
        for (x0, y0), (x1, y1) in reversed(list(zip(corners, corners[1:]))):
            found = F.when(raw < x1, y0 + (y1 - y0) * (F.greatest(raw, F.lit(x0)) - x0) / (x1 - x0 or 1)).otherwise(found)
        return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` of the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) covers."""
    labels = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = stored(labels.sample(min(1.0, rows / max(1, labels.count())), seed=5), "training-labels")
    # At most about ``rows`` labels are left, so they fit every task.
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", smallest_shingle(F.col("text")).alias("copy")), "training")
    # Copies of one text would make all its rare words look like signs of its label, so they count once and share a half.
    half = F.crc32(F.col("copy").cast("string").cast("binary")) % 2 == 0
    distinct = stored(labelled.dropDuplicates(["copy", "toxic"]), "training-texts")
    model = ToxicityModel(learn_lexicon(distinct))
    if labelled.where(half).select("toxic").distinct().count() < 2:
        return model
    features = [labelled.where(own).select(features_of(learn_lexicon(distinct.where(~own)), F.col("text")).alias("values"),
                                           F.col("toxic").cast("double").alias("label"), half.alias("fit")) for own in (half, ~half)]
    scaled = stored(features[0].union(features[1]), "training-features").withColumn("features", array_to_vector("values")).coalesce(4)
    model.trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=3).fit(scaled.where("fit"))
    rest = model.trees.transform(scaled.where("NOT fit")).select(vector_to_array("probability")[1].alias("features"), "label")
    if rest.select("label").distinct().count() == 2:
        curve = IsotonicRegression().fit(rest)
        model.bounds, model.levels = curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist()
    return model


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those that score ``TOXIC_FROM`` or more; all columns kept."""
    return model.score(documents, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(in_training(F.col("doc_id"))))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
