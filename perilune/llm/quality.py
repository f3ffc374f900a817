"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A classifier on text statistics gives each document a likelihood ratio, which is combined with a prior:
the rate of good documents under the same host and path. A path's rate is shrunk towards its host's,
and a host's towards the corpus's, with shrinkage estimated from the variance between paths or hosts.
A borderline page therefore scores higher on a good site, while a very small site has little effect.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
    xxhash64,
)

from perilune.llm.documents import (
    DOC_KEY,
    document_key,
    join_document_results,
    select_keyed_texts,
)
from perilune.llm.kernels.text_statistics import TEXT_FEATURES, add_statistics
from perilune.llm.staging import settle
from perilune.llm.training import (
    MAX_TRAINING_ROWS,
    LinearModel,
    collect_examples,
    fit_logistic,
    sample_labelled_rows,
    logit,
    sigmoid,
)

QUALITY_THRESHOLD = 0.5
# Minimum and maximum weight of the parent level's rate, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e9)
# Bound the prior away from 0 and 1 so that a document's own text can always override it.
_MAX_PRIOR = 0.999


def url_levels(url: Column | str) -> list[Column]:
    """Derive `levels` from a URL: the host without a www. or m. prefix, and the first directory of the path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    return [host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str] = ("source", "lang"),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Add `text_score` (classifier only), `site_prior`, `score` (the two combined) and `keep`.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). `levels` defines the site hierarchy, such as host
    then path; the default of source then language suits corpora without URLs. The classifier is fitted on
    at most `max_training_rows` labelled documents, and site rates are computed over all documents.

    Null or blank text scores 0. A null host or path forms its own group. Null labels are ignored and
    conflicting ones averaged; unless both classes occur, every text with words is kept. Duplicate rows and
    null ids are all scored, and other columns pass through. Empty input returns an empty DataFrame.
    """
    scores, join_key = _compute_scores(docs, labels, levels, max_training_rows)
    result_cols = {name: col(name) for name in ("text_score", "site_prior", "score")}
    return join_document_results(
        docs,
        scores,
        "inner",
        result_cols | {"keep": col("score") >= QUALITY_THRESHOLD},
        join_key,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str] = ("source", "lang"),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that `score_quality` would flag as `keep`, without adding columns."""
    scores, join_key = _compute_scores(docs, labels, levels, max_training_rows)
    return join_document_results(
        docs, scores.filter(col("score") < QUALITY_THRESHOLD), "left_anti", key=join_key
    )


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    max_training_rows: int,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the scores, one row per key, and their join key: `DOC_KEY` plus a site hash for each level."""
    level_hashes = [
        xxhash64((col(level) if isinstance(level, str) else level).cast("string"))
        for level in levels
    ]
    site_keys = {
        f"site_{depth}": xxhash64(*level_hashes[: depth + 1])
        for depth in range(len(level_hashes))
    }
    key_cols = [*DOC_KEY, *site_keys]
    texts = select_keyed_texts(docs, **site_keys).select(
        *key_cols, col("text").cast("binary")
    )
    schema = (
        ", ".join(f"{name} bigint" for name in key_cols) + ", statistics array<float>"
    )
    text_stats = settle(
        texts.mapInArrow(add_statistics, schema).dropDuplicates(key_cols),
        "text-statistics",
    )

    model, base_rate = _fit_classifier(
        sample_labelled_rows(text_stats, labels, "quality", max_training_rows)
    )
    has_words = col("statistics")[TEXT_FEATURES.index("log_words")] > 0
    log_odds = when(has_words, model.log_odds(col("statistics"))).otherwise(-np.inf)
    text_scores = text_stats.select(*key_cols, log_odds.alias("log_odds")).withColumn(
        "text_score", sigmoid(col("log_odds"))
    )

    log_likelihood_ratio = col("log_odds") - logit(lit(base_rate))
    scores = _with_site_prior(text_scores, list(site_keys)).withColumn(
        "score", sigmoid(log_likelihood_ratio + logit(col("site_prior")))
    )
    return (
        settle(
            scores.select(*key_cols, "text_score", "site_prior", "score"), "quality"
        ),
        document_key() | site_keys,
    )


def _fit_classifier(sample: DataFrame) -> tuple[LinearModel, float]:
    """Fit the text classifier and return it with the base rate of good documents that its odds assume."""
    features, labels = collect_examples(sample, col("statistics"), len(TEXT_FEATURES))
    initial_model = LinearModel(0.0, np.zeros(len(TEXT_FEATURES)))
    if len(np.unique(labels)) < 2:
        return initial_model._replace(bias=np.inf), 0.5
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    bias, weights = fit_logistic(
        (features - mean) / std, labels, initial_model, prior_spread=1.0
    )
    return LinearModel(bias - np.sum(weights * mean / std), weights / std), float(
        labels.mean()
    )


def _with_site_prior(text_scores: DataFrame, site_cols: Sequence[str]) -> DataFrame:
    """Add `site_prior`: the leave-one-out posterior rate of good documents at the row's most specific site level."""
    (corpus_rate,) = text_scores.agg(avg("text_score")).first()
    df = text_scores.withColumn("site_prior", _clamp_prior(lit(corpus_rate or 0.0)))
    for site_col in site_cols:
        site_totals = df.groupBy(site_col).agg(
            count("*").alias("documents"),
            F.sum("text_score").alias("good"),
            avg("site_prior").alias("expected"),
        )
        site_totals = settle(site_totals, "site-totals")
        prior_strength = _estimate_prior_strength(site_totals)
        smoothed_positives = (
            col("good") - col("text_score") + prior_strength * col("site_prior")
        )
        posterior = _clamp_prior(
            smoothed_positives / (col("documents") - 1 + prior_strength)
        )
        df = (
            df.join(site_totals, site_col)
            .withColumn("site_prior", posterior)
            .select(*df.columns)
        )
    return df


def _estimate_prior_strength(site_totals: DataFrame) -> float:
    """Estimate beta-binomial prior strength by the method of moments. Less overdispersion gives a stronger prior."""
    variance = "expected * (1 - expected)"
    excess_variance = (
        f"sum(pow(good - documents * expected, 2) / documents - {variance})"
    )
    (correlation,) = site_totals.selectExpr(
        f"try_divide({excess_variance}, sum((documents - 1) * {variance}))"
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation and correlation > 0
        else max_strength
    )


def _clamp_prior(rate: Column) -> Column:
    return least(greatest(rate, lit(1 - _MAX_PRIOR)), lit(_MAX_PRIOR))
