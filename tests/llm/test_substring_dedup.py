import random
from collections import Counter

import pytest

from perilune.llm.substring_dedup import deduplicate_passages
from tests.llm.support import (
    documents,
    id_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [(doc_id, words(text)) for doc_id, text, *_ in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(tokenized_docs, key=lambda pair: id_order(pair[0])):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(
                tuple(tokens[start : start + window]), id_order(doc_id)
            )
    for doc_id, tokens in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(tokens) - window + 1)
            if first_doc_by_ngram[tuple(tokens[i : i + window])] < id_order(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_indices), tuple(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )


def outcome(result_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
        for row in result_df.collect()
    )


def test_removes_window_length_duplicates_at_any_offset_but_keeps_shorter_ones(spark):
    rows = []
    for offset in range(8):
        long_passage = generate_text(13, f"long{offset}")
        short_passage = generate_text(12, f"short{offset}")
        rows.append(
            (
                offset,
                f"{generate_text(offset, offset)} {long_passage} and {short_passage}",
            )
        )
        rows.append((100 + offset, f"{short_passage} or {long_passage} end"))
    removed_counts = {
        row.doc_id: row.n_removed
        for row in deduplicate_passages(documents(spark, rows)).collect()
    }
    assert removed_counts == {doc_id: 13 * (doc_id >= 100) for doc_id, _ in rows}


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    passage = generate_text(60, "passage")
    docs_df = documents(
        spark,
        [(1, f"before {passage} after"), (2, f"Title\n\n{passage}\nLast  line\n")],
    )
    first, second = deduplicate_passages(docs_df).orderBy("doc_id").collect()
    assert (first.text, first.removed_spans) == (f"before {passage} after", [])
    assert (second.text, second.removed_spans) == ("Title\n\nLast  line\n", [(1, 61)])


@pytest.mark.parametrize("window", [1, 8, 13])
def test_frequent_anchors_with_many_contexts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(80), " ".join(rng.choices("ab", k=rng.randrange(50))))
        for _ in range(120)
    ]
    result_df = deduplicate_passages(documents(spark, rows), window, pack_bytes=700)
    assert outcome(result_df) == Counter(brute_force_substring_dedup(rows, window))


def test_edge_case_rows_match_brute_force(spark):
    result_df = deduplicate_passages(
        with_conflicting_columns(documents(spark, edge_case_rows())), pack_bytes=20_000
    )
    assert outcome(result_df) == Counter(
        brute_force_substring_dedup(edge_case_rows(), 13)
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []


def test_scans_documents_once(spark, sample_dir):
    result_df = deduplicate_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    assert (
        physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
