import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from perilune.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    compute_mix_quotas,
    mix_sources,
)
from perilune.llm.ordering import add_exclusive_prefix_sums
from perilune.session import session_settings
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words,
)


def build_corpus():
    """Build ten-word documents totalling 100 words in source Z, 5,000 in a, 900 in é and 4,000 with a null source."""
    sources = ["Z"] * 10 + ["a"] * 500 + ["é"] * 90 + [None] * 400
    return [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(sources)]


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        weight_by_source.items(), "source string, weight double"
    )


def test_redistributes_quota_of_exhausted_source(spark):
    docs_df = documents(spark, build_corpus())
    rows = compute_mix_quotas(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))
    ).collect()
    # Z is capped at 300 words; the remaining 9,700 are split 2 : 1 : 5.
    targets = {"Z": 300, "a": 2425, "é": 1212.5, None: 6062.5}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert {row.source_size for row in source_rows} == {10 * len(source_rows)}
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )
    assert (
        sum(row.taken for row in rows) == 10_000
        and max(row.taken for row in rows) == 30
    )


def test_mix_is_deterministic_and_every_prefix_matches_weights(spark):
    weights_df = weights(spark, a=3.0, é=1.0, Z=0.0)
    config = MixtureConfig(budget_share=0.4)
    mixed_rows = (
        mix_sources(documents(spark, build_corpus()), weights_df, config)
        .orderBy("mix_position")
        .collect()
    )
    assert [row.mix_position for row in mixed_rows] == list(range(400))
    assert {row.source for row in mixed_rows} == {"a", "é"}
    cumulative_a_counts = itertools.accumulate(row.source == "a" for row in mixed_rows)
    assert all(
        abs(count - 0.75 * prefix_length) <= 1
        for prefix_length, count in enumerate(cumulative_a_counts, 1)
    )

    rerun_df = mix_sources(
        documents(spark, build_corpus()[::-1]).repartition(3), weights_df, config
    )
    assert rerun_df.orderBy("mix_position").collect() == mixed_rows


def test_excess_budget_repeats_non_blank_edge_case_rows_for_max_epochs(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    mixed_df = mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, (1,)),
        MixtureConfig(budget_share=9, max_epochs=2),
    )
    assert_input_columns_preserved(mixed_df)
    expected = [row[:2] for row in edge_case_rows() if words(row[1])] * 2
    assert Counter(map(tuple, mixed_df.select("doc_id", "text").collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, " ", None)]])
def test_empty_or_blank_corpus_has_zero_quotas(spark, rows):
    quotas_df = compute_mix_quotas(documents(spark, rows), weights(spark, web=1.0))
    assert quotas_df.select("size", "source_size", "target", "taken").collect() == [
        (0, 0, 0, 0)
    ] * len(rows)


def test_prefix_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaab"), position, rng.randrange(9))
        for position in rng.sample(range(300), 300)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        input_df = spark.createDataFrame(rows, "kind string, place int, amount int")
        result_rows = add_exclusive_prefix_sums(
            input_df, ["place"], ["kind"], before=col("amount")
        ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.before == sum(
            amount
            for kind, position, amount in rows
            if kind == row.kind and position < row.place
        )
