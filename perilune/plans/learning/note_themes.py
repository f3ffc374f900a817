"""Cluster analyst notes into themes that can be used to filter the event detail table."""

from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from perilune.operators.sizing import repartition_if_small
from perilune.plans.learning.clustering import fit_clusters
from perilune.reporting import report
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

MAX_THEMES = 16
# Clusters whose centers have at least this cosine similarity are merged into one theme.
THEME_MERGE_THRESHOLD = 0.35
# A word is a theme keyword if the theme accounts for more than this share of the word's total weight.
KEYWORD_SHARE_THRESHOLD = 0.6
# Feature hashing bounds the model size without truncating the vocabulary.
NUM_HASH_BUCKETS = 1 << 18
MIN_DOC_FREQUENCY = 2
NUM_LABEL_WORDS = 5

_TAGGED_EVENT_COLUMNS = (
    "mission_name",
    "event_type",
    "event_id",
    "event_time",
    "version_id",
    "source_ingestion_run_id",
)


class ThemeModel(NamedTuple):
    """A pipeline that predicts a cluster from `slots`, the cluster-to-theme mapping, and each theme's top keywords."""

    model: PipelineModel
    theme_of_cluster: list[int]
    labels: list[str]


def tokenize_note(note: Column | str) -> Column:
    """Return a note's sorted, distinct lowercase words of three or more letters, excluding stop words."""
    words = regexp_extract_all(lower(note), lit(r"\p{L}[\p{L}\p{M}]{2,}"), 0)
    # Pass the list as a single string to make one JVM call instead of one per word.
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return sort_array(array_except(words, stop_words))


def learn_themes(
    events: DataFrame, max_themes: int = MAX_THEMES, seed: int = 1
) -> ThemeModel | None:
    """Cluster notes by their IDF-weighted words. Return None if too few words recur.

    K-means runs with more clusters than the expected number of themes, then similar clusters are
    merged, so the data determines the theme count. Notes are deduplicated by word set so that
    boilerplate and copies do not form themes through frequency alone.
    """
    tokenized = repartition_if_small(events.filter("note <> ''")).select(
        tokenize_note("note").alias("words")
    )
    notes, note_count = materialise(tokenized.distinct(), "notes")
    doc_frequencies = (
        notes.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter(col("count") >= MIN_DOC_FREQUENCY)
        .groupBy(_hash_word(col("word")).alias("slot"))
        .agg(
            F.sum("count").alias("notes"), expr("max(struct(count, word)).word AS word")
        )
    )
    buckets = sorted(doc_frequencies.collect(), key=lambda row: (-row.notes, row.word))
    if not buckets:
        return None

    vocabulary = [row.slot for row in buckets]
    idf = np.log1p(note_count / np.array([row.notes for row in buckets]))
    features_df = (
        _build_weighting_pipeline(vocabulary, idf)
        .transform(_with_hashed_words(notes))
        .filter(_has_nonzero_features())
    )
    cluster_model = fit_clusters(
        KMeans(k=max_themes, seed=seed, tol=1e-2, maxIter=8), features_df
    )
    if cluster_model is None:
        return None

    cluster_to_theme, centers = _merge_similar_clusters(
        np.array(cluster_model.clusterCenters())
    )
    shares = centers / np.maximum(centers.sum(axis=0), np.finfo(float).tiny)
    keyword_scores = np.where(shares > KEYWORD_SHARE_THRESHOLD, centers * shares, 0)
    labels = [
        ", ".join(
            buckets[i].word for i in np.argsort(-row)[:NUM_LABEL_WORDS] if row[i] > 0
        )
        for row in keyword_scores
    ]
    report(
        "learn_themes",
        distinct_notes=note_count,
        word_slots=len(buckets),
        themes=labels,
    )
    model = PipelineModel(
        [
            _build_weighting_pipeline(vocabulary, idf * keyword_scores.any(axis=0)),
            cluster_model,
        ]
    )
    return ThemeModel(model, cluster_to_theme.tolist(), labels)


def tag_events(events: DataFrame, themes: ThemeModel | None) -> DataFrame:
    """Add `theme_id` and `theme_words`. Both are null if the event's note contains no theme keywords."""
    if themes is None:
        return events.selectExpr(
            "*", "int(NULL) AS theme_id", "string(NULL) AS theme_words"
        )
    tokenized = repartition_if_small(events).withColumn(
        "words", tokenize_note(coalesce("note", lit("")))
    )
    theme_id = when(
        _has_nonzero_features(), get(lit(themes.theme_of_cluster), "prediction")
    )
    return (
        themes.model.transform(_with_hashed_words(tokenized))
        .select(*events.columns, theme_id.alias("theme_id"))
        .withColumn("theme_words", get(lit(themes.labels), "theme_id"))
    )


def _hash_word(word: Column) -> Column:
    return pmod(xxhash64(word), lit(NUM_HASH_BUCKETS)).cast("string")


def _with_hashed_words(notes: DataFrame) -> DataFrame:
    return notes.withColumn("slots", transform("words", _hash_word))


def _build_weighting_pipeline(
    vocabulary: list[str], weights: np.ndarray
) -> PipelineModel:
    return PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="slots", outputCol="counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(weights),
                inputCol="counts",
                outputCol="weights",
            ),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )


def _has_nonzero_features() -> Column:
    return array_max(unwrap_udt("features")["values"]) > 0


def _merge_similar_clusters(centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the closest groups while they meet the similarity threshold; return group assignments and centers."""
    group_ids = np.arange(len(centers))
    while True:
        group_centers = np.array(
            [
                centers[group_ids == group_id].sum(axis=0)
                for group_id in range(group_ids.max() + 1)
            ]
        )
        group_centers /= np.linalg.norm(group_centers, axis=1, keepdims=True)
        similarity = np.triu(group_centers @ group_centers.T, 1)
        target_id, source_id = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[target_id, source_id] < THEME_MERGE_THRESHOLD:
            return group_ids, group_centers
        _, group_ids = np.unique(
            np.where(group_ids == source_id, target_id, group_ids), return_inverse=True
        )


def event_note_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event row with its note's theme and that theme's keywords."""
    events = read_table(spark, data_dir, EVENTS)
    return tag_events(events, learn_themes(events)).select(
        *_TAGGED_EVENT_COLUMNS, "theme_id", "theme_words"
    )
