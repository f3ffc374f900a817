"""Tests for the ML models: holdout performance, data leakage, and insufficient training data."""

import math
import itertools
import random
from datetime import date

import numpy as np
import pytest

from perilune.plans.learning.day_clusters import (
    COUNT_COLUMNS,
    activity_day_clusters,
    cluster_days,
)
from perilune.plans.learning.flare_forecast import REGION_KEY, forecast_flares
from perilune.plans.learning.note_themes import (
    event_note_themes,
    learn_themes,
    tag_events,
)
from perilune.plans.learning.shock_arrival import (
    forecast_arrivals,
    shock_arrival_forecast,
)
from perilune.schemas import EVENTS, RAW_EVENTS
from perilune.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    at,
    bronze_row,
    event_row,
    create_dataframe,
    values,
)


@pytest.fixture(scope="module")
def sample_events(spark, sample_dir):
    return read_table(spark, sample_dir, EVENTS)


@pytest.fixture(scope="module")
def flares(sample_events):
    return forecast_flares(sample_events)


def test_flare_forecast_holdout_auc_beats_random_baseline(flares):
    predictions = values(
        flares.scored.where("split_name = 'test'"), "major_next_day", "probability"
    )
    positives, negatives = [
        np.array([p for label, p in predictions if label == outcome])
        for outcome in (True, False)
    ]
    area_under_roc = (1 + np.sign(positives[:, None] - negatives).mean()) / 2

    assert area_under_roc >= 0.65
    assert flares.quality["test_area_under_roc"] == pytest.approx(
        area_under_roc, abs=0.01
    )


def test_future_events_do_not_leak_into_flare_forecast(sample_events, flares):
    without_future = forecast_flares(
        sample_events.where("event_time < '2025-07-01T00:00:00Z'")
    ).scored
    columns = (*REGION_KEY, "event_date", "probability")
    assert_same_rows(
        without_future.select(*columns),
        flares.scored.where("event_date < '2025-07-01'").select(*columns),
    )


def test_flare_probability_defaults_to_half_without_training_data(spark):
    samples = [
        (1, "C1.0", 7),
        (25, "M1.0", 7),
        (49, "m1.0", 7),
        (49, "X1.0", 8),
        (97, "X1.0", 7),
        (73, "X1.0", None),
    ]
    events = [
        event_row(at(hour), class_type=name, active_region_number=region)
        for hour, name, region in samples
    ]
    scored = forecast_flares(
        create_dataframe(spark, EVENTS, events), first_test_date=date(2020, 1, 1)
    ).scored

    rows = values(
        scored, "active_region_number", "event_date", "major_next_day", "probability"
    )
    assert [row[2:] for row in rows] == [(True, 0.5)] + [(False, 0.5)] * 4


def test_arrival_forecast_beats_median_baseline_on_holdout(spark, sample_dir):
    scored = shock_arrival_forecast(spark, sample_dir).toArrow().to_pandas()
    train, test = [
        scored[scored.split_name == name].dropna() for name in ("train", "test")
    ]
    median_abs_error = (test.predicted_hours - test.transit_hours).abs().median()

    assert (scored.predicted_hours > 0).all()
    assert (
        median_abs_error
        <= 0.5 * (train.transit_hours.median() - test.transit_hours).abs().median()
    )


def test_arrival_is_first_linked_shock_after_cme(spark):
    def make_cme(activity_id, speed):
        return {
            "activityID": activity_id,
            "startTime": "2024-03-09",
            "cmeAnalyses": [{"speed": speed}],
        }

    shocks = [
        {"eventTime": f"2024-03-{day}", "linkedEvents": [{"activityID": "seen"}]}
        for day in ("09", "11", "12")
    ]
    cmes = [make_cme("seen", 800), make_cme("unseen", 0), make_cme("no speed", "fast")]
    responses = create_dataframe(
        spark, RAW_EVENTS, [bronze_row(cmes, "CME"), bronze_row(shocks, "IPS")]
    )
    scored = forecast_arrivals(responses).scored

    assert dict(values(scored, "event_id", "transit_hours")) == {
        "seen": 48.0,
        "unseen": None,
    }
    assert all(0 < hours < math.inf for hours in values(scored, "predicted_hours"))


def test_day_clusters_meet_explained_variance_threshold(spark, sample_dir):
    days = activity_day_clusters(spark, sample_dir).toArrow().to_pandas()
    features = np.log1p(days[list(COUNT_COLUMNS)])
    within_cluster_sse = (
        ((features - features.groupby(days.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )

    assert (
        within_cluster_sse
        <= 0.55 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert days.groupby(list(COUNT_COLUMNS)).cluster_id.nunique().max() == 1
    assert list(
        features.sum(axis=1).groupby(days.cluster_id).mean().sort_values().index
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize("hours", [[], [1, 25]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, hours):
    events = create_dataframe(
        spark, EVENTS, [event_row(None), *[event_row(at(hour)) for hour in hours]]
    )
    assert values(cluster_days(events), "cluster_id") == [0] * len(hours)


def test_learned_themes_generalise_to_unseen_notes(spark):
    # Synthetic notes are drawn from three topic vocabularies, plus one word common to all notes.
    topics = {
        "eruption": "loop arcade filament dimming limb rises".split(),
        "outage": "downlink dropout frames missing handover station".split(),
        "wind": "sheath density stream crossing front überholt".split(),
    }
    rng = random.Random(3)

    def make_events(count):
        texts = [
            (name, " ".join(rng.sample(words, 4)))
            for name, words in topics.items()
            for _ in range(count)
        ]
        return [
            event_row(at(0), name, note=f"The {text.title()}. Checked.")
            for name, text in texts
        ]

    themes = learn_themes(create_dataframe(spark, EVENTS, make_events(12)))
    without_theme = [
        event_row(at(0), "none", note=note)
        for note in (None, "", "Checked.", "Unheard of")
    ]
    long_note = event_row(at(0), "wind", note="and so on " * 3_000 + "density front")
    tagged = tag_events(
        create_dataframe(spark, EVENTS, [*make_events(10), *without_theme, long_note]),
        themes,
    )

    labels = values(
        tagged.select("event_id", "theme_words").distinct(), "event_id", "theme_words"
    )
    assert [name for name, _ in labels] == ["eruption", "none", "outage", "wind"]
    assert all(
        set(words.split(", ")) <= set(topics[name]) if name in topics else not words
        for name, words in labels
    )


def test_tags_theme_of_rare_words_in_large_vocabulary(spark):
    # Synthetic vocabulary: 5,200 words that occur in 39 notes each, and 8 that occur in 35.
    words = ["".join(letters) for letters in itertools.product("bdfgklmnp", repeat=4)]
    common = [
        " ".join(word for i, word in enumerate(words[:5_200]) if i % 40 != note_id)
        for note_id in range(40)
    ]
    rare = [
        " ".join(combination) for combination in itertools.combinations(words[-8:], 4)
    ]
    events = create_dataframe(
        spark,
        EVENTS,
        [event_row(at(0), str(note in rare), note=note) for note in common + rare],
    )

    labels = values(
        tag_events(events.where("event_id = 'True'"), learn_themes(events)),
        "theme_words",
    )
    assert len(labels) == 70 and all(
        label and set(label.split(", ")) <= set(words[-8:]) for label in labels
    )


@pytest.mark.parametrize("notes", [["Alone", None], ["Checked once", "Checked twice"]])
def test_theme_is_null_without_discriminative_words(spark, notes):
    events = create_dataframe(
        spark, EVENTS, [event_row(at(0), note=note) for note in notes]
    )
    assert values(tag_events(events, learn_themes(events)), "theme_id") == [None, None]


def test_theme_tagging_preserves_row_count(spark, sample_dir, sample_events):
    theme_ids = values(event_note_themes(spark, sample_dir), "theme_id")
    assert len(theme_ids) == sample_events.count()
    assert len(set(theme_ids) - {None}) >= 3
