from collections import Counter

import pyarrow.parquet as pq

from perilune.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

ROW_COUNTS_BY_SOURCE = {"web": 700, "books": 211, "code": 83, None: 9}


def build_corpus():
    sources = [
        source for source, count in ROW_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    return [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)]


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_are_stratified_and_depend_on_seed_not_partitioning(spark):
    rows = assign_shards(documents(spark, build_corpus()), 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(shard_source_counts[shard, source] - count / 7) <= 2
        for shard in range(7)
        for source, count in ROW_COUNTS_BY_SOURCE.items()
    )

    assert set(
        assign_shards(
            documents(spark, build_corpus()[::-1]).repartition(3), 7
        ).collect()
    ) == set(rows)
    assert (
        len(
            set(assign_shards(documents(spark, build_corpus()), 7, seed=1).collect())
            & set(rows)
        )
        < 20
    )


def test_assigns_one_slot_per_edge_case_row(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows() + edge_case_rows()[:3] * 4)
    )
    sharded_df = assign_shards(docs_df, 40)
    assert_input_columns_preserved(sharded_df)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 40)
    row_counts = [
        Counter(df.select("doc_id", "text", "source").collect())
        for df in (docs_df, sharded_df)
    ]
    assert row_counts[0] == row_counts[1]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(300).selectExpr(
        "id AS doc_id", "int(id % 3) AS shard", "99 - id div 3 AS slot"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
