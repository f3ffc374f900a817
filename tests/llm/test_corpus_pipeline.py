from collections import Counter

import corpus_pipeline
from perilune.llm.staging import settle
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(20, "item")
    clean_rows = [
        (doc_id, generate_text(80, doc_id), "abc"[doc_id % 3]) for doc_id in range(30)
    ]
    # Deliberately corrupted to simulate low-quality documents.
    low_quality_rows = [
        (doc_id, generate_text(80, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(30, 40)
    ]
    duplicate_rows = [
        (40, clean_rows[0][1]),
        (41, replace_random_words(clean_rows[1][1], 1, "near")),
    ]
    contaminated_row = (42, f"{generate_text(60, 'leak')} {benchmark_text}")
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        *edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id < 30), 0) for doc_id in range(40)] + [
        (903, 1, 0),
        (904, 1, None),
        (907, 1, 0),
    ]
    folder = write_corpus(tmp_path, rows, labels, [(1, benchmark_text), (None, None)])

    docs_df = with_conflicting_columns(documents(spark, rows))
    input_columns = docs_df.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = settle(stage(spark, docs_df, folder), name)
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert raw - filtered == Counter([*range(30, 40), 900, 901, 902, None])
    assert filtered - deduplicated == Counter([40, 41, 904, 905, None, 2**62])
    assert deduplicated - decontaminated == Counter([42])
    assert (
        mixed.keys() <= decontaminated.keys()
        and max(mixed[doc_id] for doc_id in range(30)) == 3
    )
    assert (
        sharded == mixed
        and docs_df.select("shard", "slot").distinct().count() == mixed.total()
    )
    assert_input_columns_preserved(docs_df)


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        shards_df.columns == [*DOCUMENTS_SCHEMA.names, "shard", "slot"]
        and shards_df.isEmpty()
    )
