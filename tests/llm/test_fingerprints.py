import itertools
import math
import random
import statistics
from collections import Counter

from perilune.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY = generate_text(1_500, "vocabulary").split()


def text(seed, num_words=120):
    return "the " + " ".join(random.Random(seed).sample(VOCABULARY, num_words))


def compute_similarities(spark, pairs):
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]


def test_first_hash_matches_iff_terms_in_idf_range_match(spark):
    rng = random.Random(1)
    texts = [
        " ".join(["the", *rng.choices("abcdef", k=3), f"typo{i}"]) for i in range(60)
    ]
    docs_df = documents(spark, enumerate(texts))
    doc_frequency = Counter(
        term for doc_text in texts for term in set(doc_text.split())
    )
    lexicon = {
        term
        for term, count in doc_frequency.items()
        if 0.3 <= math.log(len(texts) / count) <= 3
    }
    assert lexicon == set("abcdef")
    rows = add_fingerprints(docs_df, build_lexicon(docs_df, (0.3, 3))).collect()
    for a, b in itertools.combinations(rows, 2):
        same_terms = set(a.text.split()) & lexicon == set(b.text.split()) & lexicon
        assert (
            same_terms
            == (a.fingerprint == b.fingerprint)
            == (a.fingerprint[:12] == b.fingerprint[:12])
        )


def test_similarity_decreases_with_edit_size(spark):
    def build_edited_text(seed, num_edits):
        return " ".join(
            text(seed).split()[num_edits:] + text(f"other {seed}").split()[:num_edits]
        )

    edit_counts = (0, 2, 12, 60, 121)
    rows = [
        (1000 * num_edits + seed, build_edited_text(seed, num_edits))
        for num_edits in edit_counts
        for seed in range(1, 41)
    ]
    fingerprints = dict(
        add_fingerprints(documents(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    scores = compute_similarities(
        spark,
        [(fingerprints[doc_id % 1000], fingerprints[doc_id]) for doc_id, _ in rows],
    )
    means = [
        statistics.mean(scores[start : start + 40]) for start in range(0, len(rows), 40)
    ]
    assert (
        means[0] == 1 and means[1] > 0.6 > means[2] > 0.2 > means[3] > 0.02 > means[4]
    )


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    assert compute_similarities(
        spark, [("A::B:", "A::C:D"), ("A", "A"), ("A", "B:C"), ("", "")]
    ) == [1 / 3, 1, 0, 0]


def test_handles_edge_case_rows(spark):
    result_df = add_fingerprints(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert_input_columns_preserved(result_df)
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows()) and all(row.fingerprint for row in rows)
    for a, b in itertools.combinations(rows, 2):
        assert (a.fingerprint == b.fingerprint) == (
            (a.text or "").lower() == (b.text or "").lower()
        )


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
