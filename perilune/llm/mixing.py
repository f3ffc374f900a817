"""Mixing sources to target weights by weighted fair queueing. Built-in functions only.

Each source is a queue of its shuffled documents, gone through up to `max_epochs` times. A document's
virtual finish time is the words of its queue up to and including it, divided by the source's weight.
Sorting all queues by that time gives a stream that has the target mixture in every prefix, and the mix
is the prefix that fills the budget. When a source runs out, the others go on sharing by weight.
Only keys and sizes are sorted, in ranges that split even the largest source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    xxhash64,
)

from perilune.llm.documents import (
    DOC_KEY,
    document_key,
    null_safe_key,
    join_document_results,
    text_or_empty,
)
from perilune.llm.expressions import alias_columns
from perilune.llm.ordering import add_exclusive_prefix_sums
from perilune.llm.staging import settle

_ENTRY_KEY_COLUMNS = ["queue", *DOC_KEY]


@dataclass(frozen=True)
class MixtureConfig:
    """The mix holds `budget_share` times the words of the corpus, and a document at most `max_epochs` times."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and there is at least one epoch"
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """`source` and `weight`: the sources in code point order, null last, take the weights of `cycle` in turn."""
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    ranked = add_exclusive_prefix_sums(sources, ["is_null", "source"], rank=lit(1))
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    position: str | None = "mix_position",
) -> DataFrame:
    """The rows that the mix takes, once for each time, with their place in the stream as `position` if it is named.

    `weights` has `source` and `weight`. Sizes are words between ASCII white space. Documents are taken
    whole, so a source misses its target by about a document.

    Null is a source like any other. Nothing is taken from a source without a positive weight, nor from
    null or blank texts. Rows that agree in source, id and text are taken together and share a position.
    Other columns pass through. The result depends only on the rows and the seed. No rows give no rows.
    """
    sizes = _compute_document_sizes(docs)
    stream = _schedule_entries(
        sizes, *_build_source_queues(sizes, weights, mixture), mixture
    )
    return join_document_results(
        docs,
        stream,
        "inner",
        {position: col("position")} if position else {},
        _entry_key(),
    )


def compute_mix_quotas(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """What `mix_sources` does with each input row.

    Returns `doc_id`, `size`, `source_size`, `target` (its source's due in words), `taken` (its words in
    the mix), `repeats` and `source`.
    """
    sizes = _compute_document_sizes(docs)
    queues, budget = _build_source_queues(sizes, weights, mixture)
    repeats = (
        _schedule_entries(sizes, queues, budget, mixture)
        .groupBy(*_ENTRY_KEY_COLUMNS)
        .agg(count("*").alias("repeats"))
    )
    targets = queues.withColumn(
        "target",
        least("capacity", col("weight") * _solve_words_per_weight(queues, budget)),
    )
    return (
        sizes.join(repeats, _ENTRY_KEY_COLUMNS, "left")
        .fillna({"repeats": 0})
        .join(targets, "queue")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "source",
        )
    )


def _entry_key() -> dict[str, Column]:
    return {"queue": null_safe_key("source"), **document_key()}


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(r"\S+")).cast("bigint")
    own = {
        "doc_id": col("doc_id").cast("bigint"),
        "source": col("source").cast("string"),
        "size": size,
    }
    return settle(docs.select(*alias_columns(_entry_key() | own)), "sizes")


def _build_source_queues(
    sizes: DataFrame, weights: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, float]:
    """Each `queue` with its `source_size`, `weight` and `capacity`; and the budget in words."""
    weighed = weights.groupBy(null_safe_key("source").alias("queue")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    queues = (
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(weighed, "queue", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("capacity", col("source_size") * mixture.max_epochs)
    )
    queues = settle(queues, "queues")
    return queues, mixture.budget_share * (
        queues.agg(F.sum("source_size")).first()[0] or 0
    )


def _schedule_entries(
    sizes: DataFrame, queues: DataFrame, budget: float, mixture: MixtureConfig
) -> DataFrame:
    """The entries in order of finish time, as far as most of an entry fits the budget, with their `position`."""
    entries = (
        sizes.filter("size > 0")
        .groupBy(*_ENTRY_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"))
    )
    shuffled = entries.withColumn("draw", xxhash64(lit(mixture.seed), *DOC_KEY))
    timed = (
        add_exclusive_prefix_sums(
            shuffled, ["draw", *DOC_KEY], ["queue"], queued=col("size")
        )
        .join(queues.filter("weight > 0"), "queue")
        .withColumn("epoch", explode(lit(list(range(mixture.max_epochs)))))
        .selectExpr(
            *_ENTRY_KEY_COLUMNS,
            "size",
            "(epoch * source_size + queued + size) / weight AS finish"
        )
    )
    served = add_exclusive_prefix_sums(
        settle(timed, "finish-times"),
        ["finish", *_ENTRY_KEY_COLUMNS],
        served=col("size"),
        position=lit(1),
    )
    return settle(
        served.filter(col("served") + col("size") / 2 <= budget).select(
            *_ENTRY_KEY_COLUMNS, "position"
        ),
        "mix",
    )


def _solve_words_per_weight(queues: DataFrame, budget: float) -> float:
    """The virtual time at which the budget would be spent if documents could be split.

    Queues run out in order of capacity per weight. Supposing that just the first few have run out gives
    a time that is never too late, and the right supposition gives the true one.
    """
    active = queues.filter("weight > 0").withColumn(
        "runs_out", col("capacity") / col("weight")
    )
    spent = add_exclusive_prefix_sums(
        active, ["runs_out", "queue"], spent=col("capacity"), spent_weight=col("weight")
    )
    (total_weight,) = active.agg(F.sum("weight")).first()
    left_weight = greatest(lit(total_weight) - col("spent_weight"), "weight")
    return spent.agg(F.max((budget - col("spent")) / left_weight)).first()[0] or 0.0
