import numpy as np
import pytest
from pyspark.sql.functions import format_string

from perilune.llm.quality import drop_low_quality, score_quality, url_levels
from perilune.llm.training import LinearModel, fit_logistic
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def good(seed):
    return (
        ". ".join(
            generate_text(9, f"{seed} {sentence_index}").capitalize()
            for sentence_index in range(6)
        )
        + "."
    )


def junk(seed, share=1.0):
    """Generate low-quality text by corrupting the given fraction of its words."""
    tokens = good(seed).split()
    return " ".join(
        f"{word.upper()}$$$" if i < share * len(tokens) else word
        for i, word in enumerate(tokens)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_site_prior_shifts_borderline_scores_according_to_site_size(spark):
    page_counts = {
        "fine.org/news": (60, 0),
        "fine.org/ads": (0, 20),
        "spam.biz/a": (2, 60),
        "tiny.net/a": (0, 1),
    }
    page_specs = [
        (make_text, site)
        for site, (n_good, n_junk) in page_counts.items()
        for make_text in [good] * n_good + [junk] * n_junk
    ]
    rows = [
        (make_text(seed), site) for seed, (make_text, site) in enumerate(page_specs)
    ]
    labels_df = labels(
        spark,
        [
            (doc_id, int("$" not in text))
            for doc_id, (text, _) in enumerate(rows)
            if doc_id % 2
        ],
    )
    rows += [
        (junk("doubtful", 0.55), site)
        for site in (*page_counts, "fine.org/new", "new.org/a")
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    scored = score_quality(
        docs_df,
        labels_df,
        url_levels(format_string("https://www.%s/page?x=1", "source")),
    ).collect()

    borderline = {
        row.source: row for row in scored if row.text == junk("doubtful", 0.55)
    }
    sites_by_score = sorted(borderline, key=lambda site: borderline[site].score)
    assert sites_by_score == [
        "spam.biz/a",
        "fine.org/ads",
        "tiny.net/a",
        "new.org/a",
        "fine.org/new",
        "fine.org/news",
    ]
    assert borderline["fine.org/news"].keep and not borderline["spam.biz/a"].keep
    assert all(
        row.keep == ("$" not in row.text)
        for row in scored
        if row not in borderline.values()
    )


def test_scores_edge_case_rows(spark):
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else good)(doc_id)) for doc_id in range(40)
    ] + edge_case_rows()
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)]
        + [(1, 1), (2, None), (None, 0), (905, 1)],
    )
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)),
        labels_df,
        max_training_rows=30,
    )
    assert_input_columns_preserved(scored)
    scored = scored.collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.score == 0 and not row.keep
        for row in scored
        if not (row.text or "").strip()
    )
    assert all(
        row.keep == (row.doc_id % 4 > 0) for row in scored if row.doc_id in range(40)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_keeps_all_non_blank_texts_without_labels(spark, rows):
    filtered_df = drop_low_quality(documents(spark, rows), labels(spark, []))
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row[1] for row in rows if (row[1] or "").strip()
    )


def test_logistic_regression_recovers_weights_and_keeps_prior_for_unseen_features():
    features = np.column_stack(
        [np.random.default_rng(1).normal(size=5_000), np.zeros(5_000)]
    )
    model = fit_logistic(
        features,
        1 / (1 + np.exp(1 - 2 * features[:, 0])),
        LinearModel(0, [0, 7]),
        prior_spread=10,
    )
    assert [model.bias, *model.weights] == pytest.approx([-1, 2, 7], abs=0.01)
