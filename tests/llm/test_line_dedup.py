import random
from unittest import mock

from perilune.llm import buckets, line_dedup
from perilune.llm.line_dedup import LineMatchConfig, deduplicate_lines
from perilune.session import session_settings
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    similarity_components,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, physical_plan


def shingles(line):
    return (
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        if line
        else set()
    )


def brute_force_line_dedup(rows):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    components = similarity_components(
        [shingles(line.strip()) for _, line in lines], 80
    )
    retained_lines = [
        pair for index, pair in enumerate(lines) if index == min(components[index])
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, line in retained_lines if line_doc_id == doc_id
        )
        for doc_id, _ in rows
    }


def test_keeps_first_occurrence_and_preserves_blank_lines(spark):
    notice = "This site uses cookies to give you the best possible experience while you browse it, since 2023."
    rows = [
        (2, f"Menu\r\n\n{notice.replace('2023', '2024')}\n\nSecond story"),
        (1, f"  Menu\nFirst story\n\n{notice}\nFirst story"),
        (3, "Menu"),
    ]
    result_df = (
        deduplicate_lines(documents(spark, rows))
        .orderBy("doc_id")
        .select("text", "n_lines", "n_removed")
    )
    assert result_df.collect() == [
        (f"  Menu\nFirst story\n\n{notice}", 5, 1),
        ("\n\nSecond story", 5, 2),
        ("", 1, 1),
    ]


def test_large_buckets_match_brute_force(spark):
    base_text = generate_text(40, "base")
    lines = [replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(90)]
    lines += [replace_random_words(line, 1, line) for line in lines[::3]]
    random.Random(1).shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::25])) for doc_id in range(25)]
    result_df = deduplicate_lines(
        documents(spark, rows), LineMatchConfig(bands=16, band_rows=2), block_lines=10
    )
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force_line_dedup(
        rows
    )


def test_default_banding_has_high_recall_near_threshold_and_no_false_positives(spark):
    lines = [generate_text(4 + seed % 120, seed) for seed in range(600)]
    lines += [f"{generate_text(3, seed)} " * 400 + "end" for seed in range(600, 620)]
    pairs = [
        (line, line[: round(len(line) * (0.78 + i % 10 / 100))].strip())
        for i, line in enumerate(lines)
    ]
    expected_ids = {
        i
        for i, (line, prefix) in enumerate(pairs)
        if 100 * len(shingles(prefix)) >= 80 * len(shingles(line))
    }
    result_df = deduplicate_lines(documents(spark, enumerate(map("\n".join, pairs))))
    actual_ids = {row.doc_id for row in result_df.filter("n_removed = 1").collect()}
    assert (
        actual_ids <= expected_ids and len(actual_ids) >= 0.98 * len(expected_ids) > 300
    )
    assert actual_ids >= set(range(600, 620))


def test_matches_on_shingle_sets_regardless_of_line_length(spark):
    repeated_phrase = generate_text(5, "refrain")
    base_text = generate_text(40, "verse")
    # In the second pair, the line with more bytes has fewer characters.
    pairs = [
        (f"{repeated_phrase} " * 2 + "end", f"{repeated_phrase} " * 50 + "end"),
        (f"{base_text} and more", f"{base_text} 終わり"),
        (
            generate_text(30, "start"),
            f"{generate_text(30, 'start')} {generate_text(12, 'rest')}",
        ),
    ]
    rows = list(enumerate(map("\n".join, pairs)))
    result_rows = deduplicate_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in result_rows] == [1, 1, 0]
    assert {row.doc_id: row.text for row in result_rows} == brute_force_line_dedup(rows)


def test_bands_are_shuffled_only_once_without_skew(spark, monkeypatch):
    settle_spy = mock.Mock(wraps=line_dedup.settle)
    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    rows = [
        (1, generate_text(40, "verse")),
        (2, f"{generate_text(40, 'verse')} and more\n{generate_text(40, 'other')}"),
    ]
    result_df = deduplicate_lines(documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force_line_dedup(
        rows
    )
    (members_df,) = [
        call.args[0]
        for call in settle_spy.call_args_list
        if call.args[1] == "line-buckets"
    ]
    assert physical_plan(members_df).count("hashpartitioning(bucket") == 1


def test_salting_does_not_change_bucket_membership(spark):
    signatures_df = spark.range(3_000).selectExpr(
        "id AS node", "if(id % 2 = 1, 1, id) AS band_0", "-1 - id div 3 band_1"
    )
    expected = [(node, 1, 1_500, 1) for node in range(1, 3_000, 2)]
    expected += [(node, -1 - node // 3, 3, node - node % 3) for node in range(3_000)]
    for skew_threshold, is_salted in ((300, True), (300_000, False)):
        members_df = buckets.find_band_collisions(signatures_df, skew_threshold).select(
            "node", "bucket", "size", "pivot"
        )
        assert ("salt" in physical_plan(members_df)) == is_salted
        assert sorted(members_df.collect()) == sorted(expected)


def test_prunes_most_low_similarity_pairs_before_verification(spark, monkeypatch):
    verification_spy = mock.Mock(wraps=line_dedup._verified)
    monkeypatch.setattr(line_dedup, "_verified", verification_spy)
    base_text = generate_text(40, "base")
    rows = list(
        enumerate(
            [
                base_text,
                f"{base_text} end",
                *(replace_random_words(base_text, 6, seed) for seed in range(150)),
            ]
        )
    )
    result_df = deduplicate_lines(documents(spark, rows))
    assert (
        dict(result_df.select("doc_id", "text").collect())
        == brute_force_line_dedup(rows)
        != dict(rows)
    )
    assert (
        sum(call.args[0].distinct().count() for call in verification_spy.call_args_list)
        < len(rows) / 2
    )


def test_applies_bloom_filter_before_shuffling_lines_to_buckets(spark, monkeypatch):
    plans, original_settle = {}, line_dedup.settle

    def capture_plan(df, label):
        plans[label] = physical_plan(df)
        return original_settle(df, label)

    monkeypatch.setattr(line_dedup, "settle", capture_plan)
    rows = [
        (1, generate_text(40, "verse")),
        (2, f"{generate_text(40, 'verse')} and more\n{generate_text(40, 'other')}"),
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        result_df = deduplicate_lines(documents(spark, rows))
    assert dict(result_df.select("doc_id", "text").collect()) == brute_force_line_dedup(
        rows
    )
    assert "might_contain" in plans["candidate-lines"]


def test_preserves_line_order_in_long_document(spark):
    duplicate_indices = {1, 62, 64, 127, 128, *range(192, 256)}
    blank_indices = {65, 190}
    lines = [
        (
            ""
            if i in blank_indices
            else "Menu" if i in duplicate_indices else generate_text(6, i)
        )
        for i in range(300)
    ]
    result_df = deduplicate_lines(
        documents(spark, [(1, "Menu"), (2, "\n".join(lines))])
    ).orderBy("doc_id")
    expected_text = "\n".join(
        line for i, line in enumerate(lines) if i not in duplicate_indices
    )
    assert result_df.select("text", "n_lines", "n_removed").collect() == [
        ("Menu", 1, 0),
        (expected_text, 300, len(duplicate_indices)),
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    result_df = deduplicate_lines(with_conflicting_columns(documents(spark, rows)))
    assert_input_columns_preserved(result_df)
    emptied_rows = {(None, generate_text(30, "shared")), rows[13]}
    expected = [(row[0], "" if row in emptied_rows else row[1]) for row in rows]
    assert sorted(
        map(tuple, result_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
