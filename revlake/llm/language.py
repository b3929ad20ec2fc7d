"""Language of whole texts, by word first and by character n-gram where a word is unknown.

A word that the training texts hold scores its log frequency in each language. An
unknown word falls back to its longest n-grams that are known in any language, from
``LONGEST`` characters down to one. A text gets the language with the highest sum; its
score is that language's share of the probability.

The model is fitted on a bounded sample of labelled texts and keeps all their words and
n-grams, as hashes. Texts are read whole, however long.

Texts that are null or hold no letter get ``und`` with score 0. So do all texts when no
training text has a language. Ties go to the language that comes first in the alphabet.
Repeated rows are scored alike; an empty table gives no rows; further columns are ignored
by ``detect_languages`` and kept by ``drop_unknown_languages``.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.workers import held
from revlake.llm.words import WordValues, row_sums, word_column

#: Labelled texts that the model is fitted on, about.
TRAINING_ROWS = 10_000
#: Longest n-gram.
LONGEST = 4
UNKNOWN = "und"
#: Texts that are looked at together.
ROWS = 1000


def in_training(doc_id: Column) -> Column:
    """Whether a document may be learned from; the others, a third, are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def ngrams(word: str, n: int) -> list[str]:
    word = f"^{word}$"
    return [word[k:k + n] for k in range(len(word) - n + 1)]


def term_key(size: int, term: str) -> int:
    """A hash that stands for a word (size 0) or an n-gram."""
    return xxhash.xxh64_intdigest(f"{size}{term}") - (1 << 63)


def fit_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Fit a model on about ``rows`` of the texts (text, lang), as bytes for ``detect_languages``."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    share = min(1.0, rows / max(1, labelled.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                words, _ = word_column(batch.filter(pc.equal(batch.column(0), lang)).column(1))
                seen = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                for word, n in zip(words.dictionary.to_pylist(), seen.tolist()):
                    counts[lang][0, word] += n
        for lang, own in counts.items():
            for (_, word), n in list(own.items()):
                for size in range(1, LONGEST + 1):
                    for gram in ngrams(word, size):
                        own[size, gram] += n
            yield pa.record_batch([pa.array([lang] * len(own)), pa.array([size for size, _ in own], pa.int64()),
                                   pa.array([term_key(*term) for term in own], pa.int64()), pa.array(own.values(), pa.int64())],
                                  names=["lang", "size", "term", "n"])

    # What the bounded sample holds fits the driver.
    terms = (labelled.sample(share, seed=11).mapInArrow(count, "lang string, size long, term long, n long")
             .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(terms["lang"].unique().to_pylist())
    lang = pc.index_in(terms["lang"], value_set=pa.array(langs, pa.string())).to_numpy()
    size, n = terms["size"].to_numpy(), terms["n"].to_numpy()
    keys, first, row = np.unique(terms["term"].to_numpy(), return_index=True, return_inverse=True)
    counts, totals = np.full((len(keys), len(langs)), 0.5), np.ones((LONGEST + 1, len(langs)))
    np.add.at(counts, (row, lang), n)
    np.add.at(totals, (size, lang), n)
    return pickle.dumps((langs, keys, np.log(counts / totals[size[first]]).astype(np.float32)))


def _model(model: bytes) -> tuple[list[str], WordValues]:
    langs, keys, logs = pickle.loads(model)

    def score(words: list[str]) -> np.ndarray:
        found, left = np.zeros((len(words), len(langs)), np.float32), np.arange(len(words))
        for size in (0, *range(LONGEST, 0, -1)):
            terms = [ngrams(words[k], size) if size else [words[k]] for k in left]
            row = np.repeat(np.arange(len(left)), [len(x) for x in terms])
            own = np.array([term_key(size, term) for x in terms for term in x], np.int64)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            row, at = row[keys[at] == own], at[keys[at] == own]
            n, sums = np.bincount(row, minlength=len(left)), np.zeros((len(left), len(langs)))
            np.add.at(sums, row, logs[at])
            found[left[n > 0]] = sums[n > 0] / n[n > 0, None]
            left = left[n == 0]
        return found

    return langs, WordValues(score, len(langs))


def language_of(model: bytes, text: Column) -> Column:
    """The language of a text as struct (lang_pred, score)."""

    def detect(texts: pa.Array) -> pa.Array:
        langs, values = held(_model, model)
        names, scores = [], []
        for part in (texts.slice(k, ROWS) for k in range(0, len(texts), ROWS)):
            words, counts = word_column(part)
            if not langs:
                counts[:] = 0
                best, score = counts, counts
            else:
                sums = row_sums(values.of(words.dictionary)[words.indices.to_numpy()], counts)
                best = sums.argmax(axis=1)
                score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names += [langs[k] if n else UNKNOWN for k, n in zip(best, counts)]
            scores += [float(x) if n else 0.0 for x, n in zip(score, counts)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(detect, "lang_pred string, score double")(text)


def detect_languages(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document (doc_id, text)."""
    return documents.select("doc_id", language_of(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def drop_unknown_languages(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` without those whose language can't be told; all columns kept."""
    return documents.where(language_of(model, F.col("text"))["lang_pred"] != UNKNOWN)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(documents.where(in_training(F.col("doc_id"))))
    return detect_languages(documents, model).select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
