import pytest

from perilune.llm.kernels.grammar import ABUSE_PATTERNS, AbusePattern, ClauseMatcher
from perilune.llm.toxicity import ToxicityGrammar, score_toxicity, train_grammar
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# All abusive language in this file is synthetic test data.
CLAUSE_CASES = [
    ("You are a stupid, worthless idiot!", [AbusePattern("insult", aimed=True)], 1),
    ("What an idiot you are", [AbusePattern("insult", aimed=True)], 1),
    ("I will find and kill you.", [AbusePattern("threat", aimed=True)], 1),
    ("Fine. Kill yourself", [AbusePattern("threat", aimed=True)], 1),
    ("I did not ask, but you’re a moron.", [AbusePattern("insult", aimed=True)], 1),
    ("You are not an idiot.", [AbusePattern("insult", aimed=True, negated=True)], 0),
    ("I will never hurt you.", [AbusePattern("threat", aimed=True, negated=True)], 0),
    (
        "The coach called him a loser.",
        [AbusePattern("insult", aimed=True, reported=True)],
        0,
    ),
    (
        'The note read "Run. We will burn you".',
        [AbusePattern("threat", aimed=True, reported=True)],
        0,
    ),
    ("Please take out the trash. You know where.", [AbusePattern("insult")], 0),
    ("You should kill the process first.", [AbusePattern("threat")], 0),
    ("The sun can burn you.", [], 0),
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize("text, patterns, _", CLAUSE_CASES)
def test_clause_matcher_detects_patterns_and_flags(text, patterns, _):
    counts = ClauseMatcher(ToxicityGrammar().classes).count(text)
    assert [
        pattern for pattern, count in zip(ABUSE_PATTERNS, counts) for _ in range(count)
    ] == patterns


def test_untrained_weights_flag_only_direct_abuse(spark):
    scored_df = score_toxicity(
        documents(spark, [(0, text) for text, _, _ in CLAUSE_CASES])
    )
    assert dict(scored_df.select("text", "predicted").collect()) == {
        text: toxic for text, _, toxic in CLAUSE_CASES
    }


def test_learns_only_the_toxic_stem_and_generalizes_to_unseen_words(spark):
    toxic_texts = [
        f"{generate_text(20, seed)} zork{generate_text(1, seed)} {generate_text(5, 50 + seed)}"
        for seed in range(1, 13)
    ]
    toxic_texts += [
        replace_random_words(generate_text(30, "copied"), 1, seed) + " zorkish"
        for seed in range(8)
    ]
    texts = toxic_texts + [generate_text(30, seed) for seed in range(100, 220)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
        + [(1, 1), (30, None), (None, 1)],
    )
    grammar = train_grammar(documents(spark, enumerate(texts)), labels_df)
    assert grammar.classes.keys() - ToxicityGrammar().classes.keys() == {"zork*"}
    unseen_df = documents(
        spark, [(1, "such a Zorkling"), (2, generate_text(30, "copied"))]
    )
    assert dict(
        score_toxicity(unseen_df, grammar).select("doc_id", "predicted").collect()
    ) == {1: 1, 2: 0}


def test_scores_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*edge_case_rows(), (1, generate_text(30_000, "long") + ". You idiot")],
        )
    )
    scored_df = score_toxicity(
        docs_df,
        train_grammar(docs_df, labels(spark, [(1, 1), (900, 0), (905, 0), (906, 0)])),
    )
    assert_input_columns_preserved(scored_df)
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows()) + 1
    assert all(0 < row.score < 1 and row.predicted == (row.doc_id == 1) for row in rows)


def test_empty_tables(spark):
    assert (
        train_grammar(documents(spark, edge_case_rows()), labels(spark, []))
        == ToxicityGrammar()
    )
    assert score_toxicity(documents(spark, [])).collect() == []
