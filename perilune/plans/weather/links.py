"""Graph queries on analyst-assigned links between events. Event ids are scoped to a single mission."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
)

from perilune.functions.json_values import parse_json_document, distinct_member_strings
from perilune.functions.solar import has_flare_class
from perilune.functions.times import SECOND, whole_units_between
from perilune.operators.graphs import (
    MAX_EDGES_PER_TASK,
    connected_components,
    shortest_hops,
)
from perilune.operators.joins import lookup_join
from perilune.operators.sizing import repartition_if_small
from perilune.schemas import EVENTS
from perilune.sources.inputs import read_table
from perilune.sources.scratch import materialise

_LINK_KEY = ("mission_name", "event_id", "linked_id")


def parse_linked_ids() -> Column:
    """Return the distinct ids that an event links to, or null if its JSON list cannot be parsed."""
    return distinct_member_strings(
        parse_json_document("linked_events_json"), "activityID"
    )


def build_link_edges(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build each mission's edge list. Every stored event gets a self-loop that marks it as a graph member."""
    target_ids = array_append(coalesce(parse_linked_ids(), array()), col("event_id"))
    return (
        repartition_if_small(events.filter("event_id <> ''"))
        .select(
            expr("mission_name AS graph"),
            expr("event_id AS tail"),
            explode(target_ids).alias("head"),
            *extra_columns,
        )
        .distinct()
    )


def resolve_links(events: DataFrame) -> DataFrame:
    """Return each distinct link with its time lag, whether its target is stored, and whether it is mutual."""
    events_with_id = events.filter("event_id <> ''")
    # Group both directions of a link under one canonical pair key to avoid a self-join.
    pair_key = [
        least("event_id", "linked_id").alias("a"),
        greatest("event_id", "linked_id").alias("b"),
    ]
    directed_pairs = (
        repartition_if_small(events_with_id.filter("linked_events_json IS NOT NULL"))
        .select(
            "mission_name", "event_id", explode(parse_linked_ids()).alias("linked_id")
        )
        .filter("linked_id <> event_id")
        .groupBy("mission_name", *pair_key)
        .agg(
            expr("max(event_id < linked_id) AS forth"),
            expr("max(event_id > linked_id) AS back"),
        )
        .selectExpr(
            "*", "stack(2, a, b, forth, b, a, back) AS (event_id, linked_id, is_link)"
        )
        .filter("is_link")
    )
    links, _ = materialise(
        directed_pairs.selectExpr(*_LINK_KEY, "forth AND back AS is_mutual"), "links"
    )
    event_lookup = events_with_id.groupBy("mission_name", "event_id").agg(
        F.min("event_type").alias("event_type"), F.min("event_time").alias("event_time")
    )
    target_lookup = event_lookup.toDF(
        "mission_name", "linked_id", "linked_type", "linked_time"
    )
    links_with_time = lookup_join(
        links, event_lookup.drop("event_type"), ["mission_name", "event_id"]
    )
    return lookup_join(
        links_with_time,
        target_lookup,
        ["mission_name", "linked_id"],
        "left",
        keys_like=links,
    ).select(
        *_LINK_KEY,
        expr("linked_type IS NOT NULL AS is_stored"),
        "linked_type",
        "is_mutual",
        whole_units_between("event_time", "linked_time", SECOND).alias("lag_seconds"),
    )


def find_chains(
    events: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each event with the minimum id and size of its chain (weakly connected component)."""
    chains = connected_components(build_link_edges(events), max_edges_per_task)
    return chains.selectExpr(
        "graph AS mission_name",
        "node AS event_id",
        "component AS chain_id",
        "size AS chain_size",
    )


def find_reachable_from_flares(
    events: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find every id reachable from an X-class flare, with the nearest such flare and the hop count."""
    is_source = expr("event_type = 'FLR'") & has_flare_class("class_type", "X")
    return shortest_hops(
        build_link_edges(events, is_source.alias("is_start")), max_edges_per_task
    ).selectExpr(
        "graph AS mission_name",
        "node AS event_id",
        "hops",
        "start AS source_id",
        "is_member AS is_stored",
    )


def event_links_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event link against the stored events."""
    return resolve_links(read_table(spark, data_dir, EVENTS))


def event_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked flares, ejections, shocks and storms into activity chains."""
    return find_chains(read_table(spark, data_dir, EVENTS))


def flare_link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events reachable from an X-class flare, with their hop counts."""
    return find_reachable_from_flares(read_table(spark, data_dir, EVENTS))
