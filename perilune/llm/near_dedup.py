"""Near-duplicate document detection using a multi-index Hamming join over b-bit MinHash signatures.

1. Documents with identical shingle sets collapse into one node.
2. Each signature chunk is indexed once per combination of values allowed to differ. By the pigeonhole
   principle, two signatures within the distance threshold then share an index entry. The method
   is from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
3. Nodes that share an entry are compared by signature and connected into candidate clusters.
4. Within each cluster, pairs within the distance threshold are verified on their full shingle sets.

Steps 3 and 4 operate on tiles of bounded size and emit fewer edges than nodes, never all pairs.
"""

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    struct,
)

from perilune.llm.buckets import find_bucket_collisions
from perilune.llm.documents import (
    DOC_KEY,
    MAX_DOC_ORDER,
    join_document_results,
    select_keyed_texts,
)
from perilune.llm.kernels.minhash import (
    SignatureLayout,
    link_by_shingles,
    link_by_signature,
    add_signatures,
)
from perilune.llm.staging import settle, checkpoint_and_count
from perilune.llm.union_find import find_roots, with_root

SIMILARITY_PERCENT = 75
# Approximate block size in nodes or text bytes, whichever limit is reached first. A tile is one or two blocks.
BLOCK_NODES = 1_000
BLOCK_BYTES = 4 << 20

_SIGNATURE_SCHEMA = "doc_order bigint, text_hash bigint, text_bytes int, n_shingles bigint, digest binary, signature array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold_percent: int = SIMILARITY_PERCENT,
    layout: SignatureLayout = SignatureLayout(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `threshold_percent`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and
    `kept` (whether the two ids are equal). Other columns are dropped. Shingles are word n-grams, split on
    ASCII whitespace with A to Z lowercased; a text with too few words forms a single shingle.

    Null or blank texts have no shingles and match nothing. Duplicate input rows each get an output row.
    Null ids sort last, so `component_id` is null only if every id in the group is null. Empty input
    produces empty output.
    """
    return _assign_group_representatives(
        docs, threshold_percent, layout, block_nodes
    ).select(
        nullif("doc_order", lit(MAX_DOC_ORDER)).alias("doc_id"),
        "n_shingles",
        nullif("first.doc_order", lit(MAX_DOC_ORDER)).alias("component_id"),
        (col("doc_order") == col("first.doc_order")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = SIMILARITY_PERCENT,
    layout: SignatureLayout = SignatureLayout(),
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the minimum id, with all its columns."""
    assignments = _assign_group_representatives(
        docs, threshold_percent, layout, BLOCK_NODES
    )
    representatives = settle(assignments.select("first.*").distinct(), "kept-documents")
    return join_document_results(docs, representatives, "left_semi", once_per_key=True)


def build_index_entries(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return a (`node`, `entry`) row for each `signature` chunk and each combination of masked values."""
    masks = [
        ~sum(layout.value_mask << shift for shift in shifts)
        for shifts in itertools.combinations(layout.shifts, layout.chunk_errors)
    ]
    return (
        nodes.select("node", posexplode("signature").alias("place", "chunk"))
        .withColumn("blank", explode(lit(masks).cast("array<bigint>")))
        .selectExpr("node", "xxhash64(place, blank, chunk & blank) AS entry")
    )


def _assign_group_representatives(
    docs: DataFrame, threshold_percent: int, layout: SignatureLayout, block_nodes: int
) -> DataFrame:
    """Return `DOC_KEY`, `n_shingles` and `first` (the group's minimum `DOC_KEY`) for each input row."""
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    signatures = texts.withColumn("text_bytes", length("text")).mapInArrow(
        lambda batches: add_signatures(batches, layout), _SIGNATURE_SCHEMA
    )
    signatures = settle(signatures, "signatures")
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct(*DOC_KEY, "text_bytes", "signature")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "digest", "first.*")
    )
    nodes = settle(nodes, "nodes")

    min_load = lit(1 / block_nodes)
    clusters = _find_group_components(
        _build_candidate_groups(nodes, layout).withColumn("load", min_load),
        nodes.select("node", "signature"),
        lambda tile: link_by_signature(tile, layout),
    )
    candidates = (
        _roots_to_groups(clusters)
        .join(nodes, "node")
        .join(texts, DOC_KEY)
        .dropDuplicates(["node"])
    )
    candidates = settle(candidates, "candidates")
    roots = _find_group_components(
        candidates.select(
            "group",
            "node",
            greatest(min_load, col("text_bytes") / BLOCK_BYTES).alias("load"),
        ),
        candidates.select("node", "signature", "text"),
        lambda tile: link_by_shingles(tile, layout, threshold_percent),
    )

    nodes_with_roots = with_root(nodes, roots)
    representatives = settle(
        nodes_with_roots.groupBy("root").agg(F.min(struct(*DOC_KEY)).alias("first")),
        "firsts",
    )
    assignments = signatures.join(
        nodes_with_roots.join(representatives, "root").select("digest", "first"),
        "digest",
        "left",
    )
    return settle(
        assignments.select(
            *DOC_KEY, "n_shingles", coalesce("first", struct(*DOC_KEY)).alias("first")
        ),
        "groups",
    )


def _build_candidate_groups(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return (`group`, `node`) rows such that nodes sharing an index entry also share a group.

    Entries with the same minimum node are merged into one group. Near-duplicates share most of their
    entries, so each signature is shuffled to a few groups rather than to every entry.
    """
    collisions = find_bucket_collisions(
        build_index_entries(nodes, layout).withColumnRenamed("entry", "bucket")
    )
    return settle(
        collisions.selectExpr("pivot AS group", "node").distinct(), "neighbourhoods"
    )


def _roots_to_groups(roots: DataFrame) -> DataFrame:
    """Convert each `root` into a `group` containing the root and all nodes that point to it."""
    return roots.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()


def _find_group_components(
    members: DataFrame, payloads: DataFrame, link_tile: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return the component roots that an all-pairs comparison within each group would produce.

    `load` is the fraction of a block that a node occupies. Groups larger than one block are hash-partitioned
    into blocks twice with different salts, which connects most of a large near-duplicate cluster at linear
    cost. Only nodes left outside the group's largest component are then compared against every block.
    """

    def compute_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(payloads, "node").withColumn(
            "tile", explode("tiles")
        )
        tiles = tiles.select("group", "tile.*", "root", *payloads.columns)
        return tiles.groupBy("group", "row", "column").applyInArrow(
            link_tile, "node bigint, other bigint"
        )

    block_counts = members.groupBy("group").agg(
        _block_count(F.sum("load")).alias("blocks")
    )
    large_groups, large_group_count = checkpoint_and_count(
        block_counts.filter("blocks > 1"), "large-groups"
    )
    members = members.join(large_groups, "group", "left").fillna({"blocks": 1})
    tiles_sql = "transform(sequence(1, least(blocks, 2)), row -> struct(row, pmod(xxhash64(node, row), blocks) AS column))"
    roots = find_roots(
        compute_edges(
            members.selectExpr("group", "node", "node AS root", f"{tiles_sql} AS tiles")
        )
    )
    if not large_group_count:
        return roots
    cross_edges = compute_edges(
        _assign_cross_component_tiles(
            settle(with_root(members.filter("blocks > 1"), roots), "crowded-groups")
        )
    )
    return find_roots(cross_edges.union(roots.select("node", "root")))


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign nodes to `tiles` that cover every pair in a group except those within its largest component.

    Blocks outside the largest component are numbered first. Each tile pairs one of them (its row) with a
    block of equal or higher index (its column).
    """
    component_loads = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    groups = (
        component_loads.groupBy("group")
        .agg(
            F.max(struct("load", "root"))["root"].alias("core"),
            _block_count(F.max("load")).alias("core_blocks"),
            _block_count(F.sum("load") - F.max("load")).alias("outer_blocks"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    block_sql = "if(root = core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))"
    paired_blocks_sql = (
        "sequence(0, outer_blocks + if(root = core, 0, core_blocks) - 1)"
    )
    tiles_sql = f"transform({paired_blocks_sql}, other -> struct(least(block, other) AS row, greatest(block, other) AS column))"
    block_assignments = members.join(settle(groups, "tile-counts"), "group").withColumn(
        "block", expr(block_sql)
    )
    return block_assignments.selectExpr(
        "group", "node", "root", f"{tiles_sql} AS tiles"
    )


def _block_count(load: Column) -> Column:
    return greatest(ceil(load), lit(1))
