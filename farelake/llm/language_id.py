"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector over hashed character 1- to 3-grams. Spherical k-means
fits a few centroids per language, so that different registers of one language are not averaged together. The
centroid with the highest cosine similarity determines the language, and the prediction is rejected if that
similarity is unusually low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from farelake.llm.ragged import (
    lengths_to_offsets,
    rebatch_by_text_bytes,
    run_offsets,
    split_text_ranges,
)
from farelake.llm.workspace import Workspace, text_or_empty

UNDETERMINED_LANGUAGE = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 1 << 19
# Caps the centroid matrix at 256 MB.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 8
# A text's size class is the log2 of its number of distinct n-grams.
_SIZE_CLASSES = np.arange(_FEATURE_BITS + 1)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with one centroid per column, plus each centroid's language and baseline cosine by size class."""

    languages: list[str]
    centroids: np.ndarray
    usual_cosines: np.ndarray
    idf: np.ndarray

    def identify(self, docs: DataFrame, min_cosine_ratio: float = 0.4) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

        Short texts score low against every centroid, so a text is rejected if its cosine is below ``min_cosine_ratio``
        times the baseline for its language and size. A rejected text is still labelled with the nearest language.
        Ties are broken by language name.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every text if the
        model is empty. Predictions depend only on the text, so null and duplicate ids pass through. No shuffle is
        required.
        """
        prediction = self._verdict(docs.sparkSession, min_cosine_ratio)
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def accepted(self, docs: DataFrame, min_cosine_ratio: float = 0.4) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`identify` does not reject."""
        return docs.where(
            ~self._verdict(docs.sparkSession, min_cosine_ratio)["rejected"]
        )

    def _verdict(self, spark: SparkSession, min_cosine_ratio: float) -> Column:
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        def classify(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_model.value)
            predictions = [
                model._nearest(counts, min_cosine_ratio)
                for start, end in split_text_ranges(texts, _BATCH_BYTES)
                for counts in _count_ngrams(texts[start:end])
            ]
            return pa.array(predictions, _PREDICTION_TYPE)

        classify_udf = arrow_udf(
            classify, "lang_pred string, score double, rejected boolean"
        )
        return classify_udf(make_valid_utf8(text_or_empty()))

    def _nearest(
        self, counts: SparseVector, min_cosine_ratio: float
    ) -> tuple[str, float, bool]:
        if not (len(counts[0]) and self.languages):
            return UNDETERMINED_LANGUAGE, 0.0, True
        features, weights = _to_normalized_tfidf(counts, self.idf)
        cosines = weights @ self.centroids.take(features, axis=0)
        best = cosines.argmax()
        baseline = np.interp(
            np.log2(len(features)), _SIZE_CLASSES, self.usual_cosines[best]
        )
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < min_cosine_ratio * baseline),
        )


def fit_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 1000, num_clusters: int = 4
) -> LanguageModel:
    """Fit ``num_clusters`` centroids per ``lang`` on at most ``texts_per_language`` distinct, untruncated texts.

    The texts with the lowest hashes are sampled, so the sample does not depend on row order, ids or duplicates. Rows
    with a null language or no letters are ignored.
    """
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "lang", make_valid_utf8("text").alias("text"), xxhash64("text").alias("lot")
    )
    with Workspace(labelled_docs.sparkSession) as workspace:
        lang_counts = workspace.table(
            valid_docs.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
        )
        if lang_counts.count() * num_clusters > _MAX_CENTROIDS:
            raise ValueError(
                f"A model holds at most {_MAX_CENTROIDS} centroids. Use fewer clusters or languages."
            )
        sample = _sample_by_lowest_hash(
            valid_docs.join(broadcast(lang_counts), "lang"), texts_per_language
        )
        vectors = workspace.table(
            sample.mapInArrow(
                _add_ngram_counts,
                "lang string, lot bigint, features array<int>, counts array<int>",
            )
        )
        feature_counts = (
            vectors.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_freq = np.zeros(_NUM_FEATURES)
        doc_freq[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + vectors.count()) / (1 + doc_freq))).astype(np.float32)

        centroid_rows = vectors.groupBy("lang").applyInArrow(
            lambda sample_table: _fit_language_centroids(
                sample_table, idf, num_clusters
            ),
            "lang string, cluster bigint, centroid binary, usual binary",
        )
        centroid_rows = sorted(centroid_rows.collect())
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    baselines = np.array([np.frombuffer(row.usual) for row in centroid_rows])
    return LanguageModel(
        [row.lang for row in centroid_rows],
        np.ascontiguousarray(centroids.T),
        baselines,
        idf,
    )


def _sample_by_lowest_hash(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the lowest hashes (``lot``) for each language.

    Rows are prefiltered by hash, so only slightly more texts than that are shuffled.
    """
    below_cutoff = (col("lot") / 2.0**64 + 0.5) * col("texts") <= 1.5 * sample_size + 50
    candidates = docs.where(below_cutoff).select("lang", "lot", "text").distinct()
    row_num = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        candidates.withColumn("place", row_num)
        .where(col("place") <= sample_size)
        .drop("place")
    )


def _count_ngrams(texts: pa.Array) -> list[SparseVector]:
    """Count each text's hashed n-grams. Letters are lower-cased, and any other character is a word boundary."""
    padded = [f" {text}  " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lowercase_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_map).tolist():
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_map.take(code_points)
    prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    char_prefixes = np.repeat(prefixes[:-1], [len(text) for text in padded])

    # Each letter emits its unigram, the bigram ending at it, and the trigram centred on it.
    is_letter = letters[1:-1] > 0
    char_prefixes, hashes, keys = char_prefixes[1:-1][is_letter], np.uint32(0), []
    for neighbours in (letters[1:-1], letters[:-2], letters[2:]):
        hashes = ((hashes ^ (hashes >> 15)) + neighbours[is_letter] + 1) * np.uint32(
            0x9E3779B1
        )
        keys.append(char_prefixes | (hashes >> (32 - _FEATURE_BITS)))
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys, counts = keys[runs[:-1]], np.diff(runs).astype(np.int32)
    features = (keys & (_NUM_FEATURES - 1)).astype(np.int32)
    return [
        (features[start:end], counts[start:end])
        for start, end in pairwise(np.searchsorted(keys, prefixes).tolist())
    ]


def _to_normalized_tfidf(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, term_freq = counts
    weights = (1 + np.log(term_freq, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _add_ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        features, counts = zip(*_count_ngrams(batch["text"]))
        sizes = np.array([len(text_features) for text_features in features])
        batch = batch.drop_columns("text")
        for name, values in (("features", features), ("counts", counts)):
            batch = batch.append_column(
                name,
                pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), np.concatenate(values)
                ),
            )
        yield batch.filter(sizes > 0)


def _fit_language_centroids(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample and compute its baseline (median) cosine by size class."""
    sample = sample.sort_by("lot")
    vectors = [
        _to_normalized_tfidf(
            (features.values.to_numpy(), counts.values.to_numpy()), idf
        )
        for features, counts in zip(sample["features"], sample["counts"])
    ]
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        centroids = np.zeros((num_clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            centroids[cluster, features] += weights
        centroids = centroids[np.unique(assignments)]
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)

    size_classes = np.rint(np.log2([len(features) for features, _ in vectors]))
    observed = np.unique(size_classes)
    medians = [
        np.median(cosines.max(axis=1)[size_classes == size_class])
        for size_class in observed
    ]
    # For texts shorter than any in the sample, the cosine scales with the square root of the n-gram count.
    baselines = np.interp(_SIZE_CLASSES, observed, medians) * np.sqrt(
        2.0 ** np.minimum(_SIZE_CLASSES - observed[0], 0)
    )
    return pa.Table.from_pylist(
        [
            {
                "lang": sample["lang"][0].as_py(),
                "cluster": i,
                "centroid": centroid.tobytes(),
                "usual": baselines.tobytes(),
            }
            for i, centroid in enumerate(centroids)
        ]
    )
