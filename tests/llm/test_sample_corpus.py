"""Validate the built-in queries on the sample tables against reference SQL, held-out labels and seeded test cases."""

import re

import duckdb
import pytest

from perilune.crosscheck import load_sql
from perilune.llm import queries
from perilune.llm.quality import score_quality
from tests.support import assert_same_rows


@pytest.fixture
def sql(sample_dir):
    """Return a function that runs DuckDB SQL on the sample tables and any DataFrames passed by name."""

    def run_query(statement, **extra_tables):
        with duckdb.connect() as connection:
            for name in ("documents", "labels", "benchmark"):
                connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(
                    name
                )
            for name, df in extra_tables.items():
                connection.register(name, df.toArrow())
            return connection.sql(statement).to_arrow_table()

    return run_query


@pytest.mark.parametrize(
    "query", [queries.passage_dedup_digest, queries.near_duplicate_components]
)
def test_deduplication_matches_reference_sql(spark, sample_dir, sql, query):
    assert_same_rows(query(spark, sample_dir), sql(load_sql(query.__name__)))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir, sql):
    flagged_df = (
        queries.contamination_flags(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    expected = sql(
        "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    assert_same_rows(flagged_df, expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(
    spark, sample_dir, sql
):
    (rates,) = sql(
        """SELECT avg(predicted) FILTER (toxic = 1) AS found, avg(predicted) FILTER (toxic = 0) AS false_alarms
        FROM scores JOIN labels USING (doc_id) WHERE held_out""",
        scores=queries.toxicity_scores(spark, sample_dir),
    ).to_pylist()
    assert rates["found"] >= 0.8 and rates["false_alarms"] <= 0.02


def test_quality_accuracy_on_held_out_set(spark, sample_dir):
    docs_df, labels_df = [
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    ]
    held_out = queries.is_held_out()
    scored_df = score_quality(docs_df, labels_df.filter(~held_out)).join(
        labels_df.filter(held_out), "doc_id"
    )
    assert scored_df.selectExpr("avg(int(keep = (quality = 1)))").first()[0] >= 0.97


def test_pseudonymisation_replaces_pii_and_preserves_texts_without_digits(
    spark, sample_dir, sql
):
    pairs = sql(
        "SELECT d.text AS before, r.text AS after FROM documents d JOIN replaced r USING (doc_id)",
        replaced=queries.pseudonymised_texts(spark, sample_dir),
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|AKIA\w+|[0-9a-f]{18,}"
    )
    before, after = [
        set(pii_pattern.findall(" ".join(pairs[name].to_pylist())))
        for name in ("before", "after")
    ]
    assert before and not before & after
    assert all(
        row["before"] == row["after"]
        for row in pairs.to_pylist()
        if not re.search(r"\d|AKIA", row["before"])
    )
