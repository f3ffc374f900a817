import pytest

from perilune.llm import decontamination
from perilune.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} rides {2} {4} to school and {1} rides {3} {4} to work. On the way home {5} takes a detour of {2} {4} "
    "more. How much farther than {6} does {7} ride in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Anna", 12, 7, "miles", "Tom", "Anna", "Tom"
)
SERIES_QUESTION = "continue the series " + " ".join(map(str, range(3, 60, 3)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Why do stars twinkle at night?"),
    (3, SERIES_QUESTION),
    (4, None),
    (None, "one"),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "lower case without punctuation": (
        ORIGINAL_QUESTION.lower().replace(".", "").replace(" ", "\n"),
        1,
        False,
    ),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "title case": (ORIGINAL_QUESTION.title(), 1, False),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[3:16]), 1, False),
    "new values": (
        QUESTION_TEMPLATE.format(
            "Priya", "Olaf", "3.5", "nine", "km", "Priya", "Olaf", "Priya"
        ),
        1,
        True,
    ),
    "short item": ("why do stars twinkle at night", 2, False),
    "the same numbers": (SERIES_QUESTION, 3, False),
    "slots filled at random": (
        QUESTION_TEMPLATE.format("Priya", "Olaf", 4, 4, "km", "Ben", "Kim", "Olaf"),
        None,
        None,
    ),
    "a common phrase": (" ".join(ORIGINAL_QUESTION.split()[12:21]), None, None),
    "other numbers": (
        "continue the series " + " ".join(map(str, range(100, 140))),
        None,
        None,
    ),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_windows", [1_000, 0])
def test_flags_reformatted_and_consistently_reparameterised_items(
    spark, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    rows = [
        (
            doc_id,
            f"{generate_text(240, doc_id)} {case[0]} {generate_text(9, name)}",
            name,
        )
        for doc_id, (name, case) in enumerate(CASES.items())
    ]
    result_rows = flag_contamination(documents(spark, rows), benchmark(spark)).collect()
    assert {row.source: (row.item_id, row.reparameterised) for row in result_rows} == {
        name: case[1:] for name, case in CASES.items()
    }
    assert all(
        row.contaminated == (row.n_items == 1) == (row.item_id is not None)
        for row in result_rows
    )
    assert {
        row.coverage for row in result_rows if row.source in ("verbatim", "new values")
    } == {1.0}


def test_keeps_edge_case_rows_unless_contaminated(spark):
    contaminated_rows = [
        (906, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (7, f"{generate_text(3_060, 'long')} {ORIGINAL_QUESTION}"),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(
            documents(spark, edge_case_rows() + contaminated_rows)
        ),
        benchmark(spark),
    )
    assert_input_columns_preserved(clean_df)
    assert sorted(row.text or "" for row in clean_df.collect()) == sorted(
        row[1] or "" for row in edge_case_rows()
    )


def test_handles_empty_tables(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
