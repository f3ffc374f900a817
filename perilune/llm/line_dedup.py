"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Identical lines collapse into one node. Each node gets a MinHash signature of its character shingles, and
nodes that agree on a band share an LSH bucket. Every node is verified against the pivots of its buckets,
which connects large clusters of variants at linear cost. Only nodes left outside their bucket's largest
component are then compared with the rest of the bucket, so no match within a bucket is missed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from perilune.llm.buckets import find_band_collisions
from perilune.llm.documents import DOC_KEY, join_document_results, select_keyed_texts
from perilune.llm.expressions import alias_columns
from perilune.llm.staging import settle, checkpoint_and_count
from perilune.llm.union_find import find_roots, with_root
from perilune.session import session_settings

# Large buckets are split across tasks in blocks of roughly this many lines.
BLOCK_LINES = 1_000

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_ENCODING = "UTF-16LE"
_CHARACTER_BYTES = 2
_SHINGLES_PER_ROW = 16
_SKETCH_WORDS = 32
_BIT_FLIPS_PER_ROW = 8
_STAGING_TABLE_CONF = {
    # Hashes and distinct lines have high cardinality, so Parquet would build each column's dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    # Lines are read more often than written, and LZ4 is the fastest to decompress.
    "spark.sql.parquet.compression.codec": "lz4",
    # A batch of this many lines fits in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# As a single generated method, the sketch comparison could exceed the JVM's size limit for JIT compilation.
_SKETCH_COMPARISON_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_BLOOM_BITS_PER_NODE = 8
_MAX_BLOOM_BITS = 1 << 26


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and LSH parameters for line matching.

    Lines match when their sets of `shingle_chars`-character shingles have a Jaccard similarity of at
    least `percent`. With the default banding, a pair shares a bucket with probability 0.997 at a
    similarity of 0.8, and 0.99997 at 0.9. Increase `band_rows` and `bands` to reduce false positives in
    a larger corpus. Characters are UTF-16 code units, so an emoji counts as two.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 3


def deduplicate_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Keep the first line, by `doc_id` and line number, of each connected component of matching lines.

    Returns the input rows with `text` rewritten and `n_lines` and `n_removed` added. Text is split on
    line feeds, and lines are compared with surrounding whitespace trimmed. Lines shorter than a shingle
    only match exactly, and blank lines are always kept.

    Null text stays null and has zero lines. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by hash, and null ids sort last.
    Other columns pass through. Empty input produces empty output.
    """
    with session_settings(docs.sparkSession, _STAGING_TABLE_CONF):
        lines = _get_distinct_lines(docs)
        signatures = settle(
            _compute_band_signatures(lines, matching), "line-signatures"
        )
        members = settle(find_band_collisions(signatures, block_lines), "line-buckets")
        candidates = _get_candidate_lines(lines, members)
        roots = _find_matching_components(
            members, candidates.select("node", "line"), matching, block_lines
        )
        retained = _get_retained_line_numbers(
            lines, candidates.select("node", "first"), roots
        ).hint("shuffle_hash")

    doc_lines = col("own_lines")
    n_lines = array_size("own_lines")
    kept_indices = coalesce("kept_lines", array().cast("array<int>"))
    other_indices = array_except(sequence(lit(0), n_lines - 1), kept_indices)
    blank_indices = F.filter(other_indices, lambda i: _trim_line(doc_lines[i]) == "")
    output_indices = when(size(kept_indices) == n_lines, kept_indices).otherwise(
        sort_array(concat(kept_indices, blank_indices))
    )
    n_removed = coalesce(n_lines - array_size("staying"), lit(0))
    deduplicated_text = array_join(transform("staying", lambda i: doc_lines[i]), "\n")
    results = {
        "text": when(n_removed == 0, col("text")).otherwise(deduplicated_text),
        "n_lines": coalesce(n_lines, lit(0)),
        "n_removed": n_removed,
    }
    return join_document_results(
        docs,
        retained,
        "left",
        results,
        working={"own_lines": split("text", "\n"), "staying": output_indices},
    )


def _get_candidate_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return the lines that share a bucket. A size-capped Bloom filter drops most other lines before the join's shuffle."""
    nodes, node_count = checkpoint_and_count(
        members.groupBy("node").agg(F.max("size").alias("size")), "candidate-nodes"
    )
    node_count = max(node_count, 1)
    bloom_conf = {
        "enabled": "true",
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": "1t",
        "expectedNumItems": node_count,
        "maxNumItems": node_count,
        "numBits": min(_BLOOM_BITS_PER_NODE * node_count, _MAX_BLOOM_BITS),
    }
    settings = {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in bloom_conf.items()
    }
    # This predicate is always true, but Spark only builds a Bloom filter from a join side that has a predicate.
    nodes = nodes.filter("size > 1").select("node").hint("shuffle_hash")
    with session_settings(lines.sparkSession, settings):
        return settle(lines.join(nodes, "node"), "candidate-lines")


def _get_retained_line_numbers(
    lines: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return `kept_lines` per document: the line numbers of unmatched lines and of each component's first line.

    Uses an XOR bitmap. Each distinct line toggles its bit once, again if it belongs to a component, and a
    third time if it is that component's first line.
    """
    matched = roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
    matched = settle(candidates.join(matched, "node"), "matched-lines")
    representatives = settle(
        matched.groupBy("root").agg(F.min("first").alias("first")), "first-lines"
    )
    bit_flips = (
        lines.select("first.*")
        .union(matched.select("first.*"))
        .union(representatives.select("first.*"))
    )
    line_numbers_sql = "filter(sequence(start, start + length(bin(bits)) - 1), number -> bit_get(bits, number & 63) = 1)"
    return (
        bit_flips.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, expr("line_number & -64 AS start"))
        .agg(expr("bit_xor(1L << (line_number & 63)) AS bits"))
        .groupBy(*DOC_KEY)
        .agg(expr(f"flatten(collect_list({line_numbers_sql})) AS kept_lines"))
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. `btrim` with a character set scans the whole line, so skip it where possible."""
    line_bytes = line.cast("binary")
    is_trimmed = least(substring(line_bytes, 1, 1), substring(line_bytes, -1, 1)) > lit(
        b" "
    )
    return when(is_trimmed, line).otherwise(btrim(line, lit(_WHITESPACE_CHARS)))


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct `line` with its `first` occurrence and a `node` id that is lower for more frequent lines.

    A bucket's lowest node id is its pivot, and the most frequent variant is closest to the most other variants.
    The aggregation is sort-based; leading the grouping key with a hash avoids comparing lines with common prefixes.
    """
    lines = (
        select_keyed_texts(docs)
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("line_number", "line"))
        .withColumn("line", _trim_line(col("line")))
        .filter("line <> ''")
        .groupBy(xxhash64("line"), "line")
        .agg(
            F.min(struct(*DOC_KEY, "line_number")).alias("first"),
            count("*").alias("copies"),
        )
    )
    node_id_sql = "monotonically_increasing_id() - shiftleft(floor(log2(copies)), 57)"
    return settle(lines.selectExpr(f"{node_id_sql} AS node", "first", "line"), "lines")


def _find_matching_components(
    members: DataFrame, lines: DataFrame, matching: LineMatchConfig, block_lines: int
) -> DataFrame:
    # Lines in larger buckets are compared many times, so a precomputed sketch avoids most full comparisons.
    nodes_to_sketch = (
        members.filter("size > 2").select("node").distinct().hint("shuffle_hash")
    )
    sketches = settle(
        _compute_sketches(lines.join(nodes_to_sketch, "node"), matching),
        "line-sketches",
    )
    with session_settings(lines.sparkSession, _SKETCH_COMPARISON_CONF):
        pivot_pairs = settle(
            _get_pivot_pairs(members, sketches, matching), "pivot-pairs"
        )
    roots = find_roots(_verified(pivot_pairs, lines, matching))
    # The only pair in a two-node bucket includes the pivot, so it has already been checked.
    non_pivots = settle(
        with_root(members.filter("node <> pivot AND size > 2"), roots), "rooted-buckets"
    )
    with session_settings(lines.sparkSession, _SKETCH_COMPARISON_CONF):
        unconnected_pairs, pair_count = checkpoint_and_count(
            _get_unconnected_pairs(non_pivots, sketches, matching, block_lines),
            "open-pairs",
        )
    if not pair_count:
        return roots
    return find_roots(
        _verified(unconnected_pairs, lines, matching).union(
            roots.select("node", "root")
        )
    )


def _last_shingle_start(encoded: Column, matching: LineMatchConfig) -> Column:
    return greatest(
        length(encoded) - _CHARACTER_BYTES * matching.shingle_chars + 1, lit(1)
    )


def _shingle_count(encoded: Column, matching: LineMatchConfig) -> Column:
    return ceil(_last_shingle_start(encoded, matching) / _CHARACTER_BYTES)


def _shingle_at(encoded: Column, start: Column, matching: LineMatchConfig) -> Column:
    """Hash the shingle at byte position `start`. The fixed-width encoding avoids scanning the preceding characters."""
    return xxhash64(
        substring(encoded, start, _CHARACTER_BYTES * matching.shingle_chars)
    )


def _shingle_hashes(encoded: Column, matching: LineMatchConfig) -> Column:
    """Return the hashes of a line's shingles, in order."""

    def hash_shingles(line: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(line, matching), lit(_CHARACTER_BYTES)
        )
        return transform(starts, lambda start: _shingle_at(line, start, matching))

    # Referencing the column inside the loop would copy the line for every shingle. Aggregating over an empty
    # array binds it to a lambda variable instead and, unlike `transform`, does not copy the result.
    return aggregate(array(), encoded, lambda line, _: line, hash_shingles)


def _compute_band_signatures(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each `node` with one LSH bucket column per signature band.

    Each band row uses a different slice of the shingle hash, whose top bits assign the shingle to a band.
    A band takes its minimum hash, falling back to its nearest neighbour's if it is empty (densification).
    Array functions are interpreted, so the shingles are exploded and aggregated to benefit from codegen.
    """
    starts = [
        least(col("start") + _CHARACTER_BYTES * i, "last")
        for i in range(_SHINGLES_PER_ROW)
    ]
    hashes = {
        f"hash_{i}": _shingle_at(col("encoded"), start, matching)
        for i, start in enumerate(starts)
    }
    shingles = (
        lines.select("node", encode("line", _ENCODING).alias("encoded"))
        .withColumn("last", _last_shingle_start(col("encoded"), matching))
        .selectExpr(
            "*",
            f"explode_outer(sequence(1, last, {_CHARACTER_BYTES * _SHINGLES_PER_ROW})) AS start",
        )
        .select("node", *alias_columns(hashes))
    )

    band_bits = (matching.bands - 1).bit_length()
    rows = range(matching.band_rows)
    slots = [(band, row) for band in range(1 << band_bits) for row in rows]
    # `hash ^ band` is below this bound for a band's own shingles, so capping the minimum here ignores all others.
    upper_bound = f"{-(1 << 63) + (1 << (64 - band_bits)) - 1}L"

    def min_hash(band: int, row: int) -> Column:
        band_prefix = f"({band}L << {64 - band_bits})"
        values = ", ".join(
            f"({name} << {64 * row // matching.band_rows}) ^ {band_prefix}"
            for name in hashes
        )
        minimum = expr(f"min(least({upper_bound}, {values}))")
        return when(
            minimum < expr(upper_bound), minimum.bitwiseXOR(expr(band_prefix))
        ).alias(f"least_{band}_{row}")

    min_hashes = shingles.groupBy("node").agg(
        *[min_hash(band, row) for band, row in slots]
    )
    for step in (1 << bit for bit in range(band_bits)):
        densified = [
            f"coalesce(least_{band}_{row}, least_{band ^ step}_{row}) least_{band}_{row}"
            for band, row in slots
        ]
        min_hashes = min_hashes.selectExpr("node", *densified)
    buckets = [
        xxhash64(lit(band), *[f"least_{band}_{row}" for row in rows])
        for band in range(matching.bands)
    ]
    return min_hashes.select(
        "node",
        *alias_columns({f"band_{band}": bucket for band, bucket in enumerate(buckets)}),
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Filter distinct (`node`, `other`) pairs to those whose full shingle sets meet the Jaccard threshold.

    Building a set is the expensive step, and exact bounds on the union size decide most pairs with just one set.
    """
    is_longer = "octet_length(line) > octet_length(other_line)"
    encoded = {
        "longer": encode(expr(f"if({is_longer}, line, other_line)"), _ENCODING),
        "shorter": encode(expr(f"if({is_longer}, other_line, line)"), _ENCODING),
    }
    longer = col("longer")
    shorter = col("shorter")
    n_shared = col("shared")

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return 100 * numerator.cast("bigint") >= matching.percent * denominator.cast(
            "bigint"
        )

    # Length filter: a line with too few shingles cannot match the longer one, so skip building its set.
    max_shared = _shingle_count(shorter, matching)
    prefix = substring(longer, 1, length(shorter) + shiftright(length(shorter), 1))
    n_prefix_shingles = size(array_distinct(_shingle_hashes(prefix, matching)))
    overlaps = (
        pairs.join(lines, "node")
        .join(lines.selectExpr("node AS other", "line AS other_line"), "other")
        .select("node", "other", *alias_columns(encoded))
        .withColumn(
            "has_room",
            meets_threshold(max_shared, _shingle_count(longer, matching))
            | meets_threshold(max_shared, n_prefix_shingles),
        )
        .withColumn("a", when(col("has_room"), _shingle_hashes(longer, matching)))
        .withColumn("b", when(col("has_room"), _shingle_hashes(shorter, matching)))
        .withColumn("shared", array_size(array_intersect("a", "b")))
    )
    max_union_size = size("a") - n_shared + size("b")
    min_union_size = size(
        array_distinct(F.slice("a", 1, n_shared + shiftright(n_shared, 1) + 1))
    )
    union_size = size(array_union("a", "b"))
    is_match = meets_threshold(n_shared, max_union_size) | (
        meets_threshold(n_shared, min_union_size)
        & meets_threshold(n_shared, union_size)
    )
    evaluated_pairs = settle(
        overlaps.select("node", "other", is_match.alias("is_match")), "line-pairs"
    )
    return evaluated_pairs.filter("is_match").select("node", "other")


def _passes_sketch_filter(matching: LineMatchConfig) -> Column:
    """Return whether a sketch and its `other_` counterpart could match, or null if either is missing."""
    word_distances = [
        f"bit_count(word_{word} ^ other_word_{word})" for word in range(_SKETCH_WORDS)
    ]
    max_distance = f"(n_shingles + other_n_shingles) * {100 - matching.percent} div {100 + matching.percent}"
    # A quarter of the sketch is enough to reject unrelated lines early.
    lower_bounds = (
        "abs(n_shingles - other_n_shingles)",
        " + ".join(word_distances[::4]),
        " + ".join(word_distances),
    )
    return expr(" AND ".join(f"{bound} <= {max_distance}" for bound in lower_bounds))


def _alias_as_other(columns: list[str]) -> list[str]:
    return [f"{name} AS other_{name}" for name in columns]


def _get_pivot_pairs(
    members: DataFrame, sketches: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the distinct (node, pivot) pairs, excluding those whose sketches rule out a match."""
    return (
        members.filter("node <> pivot")
        .selectExpr("node", "pivot AS other_node")
        .repartition("node")
        .distinct()
        .join(sketches.hint("shuffle_hash"), "node", "left")
        .join(
            sketches.selectExpr(*_alias_as_other(sketches.columns)).hint(
                "shuffle_hash"
            ),
            "other_node",
            "left",
        )
        .filter(coalesce(_passes_sketch_filter(matching), lit(True)))
        .selectExpr("node", "other_node AS other")
    )


def _get_unconnected_pairs(
    members: DataFrame, sketches: DataFrame, matching: LineMatchConfig, block_lines: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket, are not yet connected and pass the sketch filter."""
    buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(max_by("root", "count").alias("core"), count("*").alias("components"))
        .filter("components > 1")
    )
    members = settle(members.join(settle(buckets, "cores"), "bucket"), "open-buckets")
    node_buckets = (
        members.groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
        .hint("shuffle_hash")
    )
    members = members.join(node_buckets, "node").join(
        sketches.hint("shuffle_hash"), "node"
    )
    members = members.withColumn("blocks", ceil(col("size") / block_lines))

    non_core_members = members.filter("root <> core").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    other_columns = _alias_as_other(["root", "buckets", *sketches.columns])
    salted_members = members.selectExpr(
        "bucket", "pmod(xxhash64(node), blocks) AS block", *other_columns
    )
    return (
        non_core_members.join(salted_members, ["bucket", "block"])
        .filter("other_root = core OR other_root < root")
        .filter(_passes_sketch_filter(matching))
        .filter("bucket <= array_min(array_intersect(buckets, other_buckets))")
        .selectExpr("node", "other_node AS other")
    )


def _compute_sketches(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return `node`, `n_shingles` and the 64-bit words of a parity sketch in which each distinct shingle flips one bit.

    The Hamming distance between two sketches never exceeds the size of their shingle sets' symmetric
    difference, so filtering on it produces no false negatives.
    """
    offsets = range(_BIT_FLIPS_PER_ROW)
    word_mask = _SKETCH_WORDS - 1
    bit_flips = (
        lines.select("node", encode("line", _ENCODING).alias("encoded"))
        .select(
            "node",
            array_distinct(_shingle_hashes(col("encoded"), matching)).alias("hashes"),
        )
        .selectExpr("*", "size(hashes) - 1 AS last")
        .selectExpr(
            "*", f"explode_outer(sequence(0, last, {_BIT_FLIPS_PER_ROW})) AS start"
        )
        .selectExpr(
            "*",
            *[f"coalesce(get(hashes, start + {i}), 0) AS hash_{i}" for i in offsets],
        )
        .selectExpr(
            "node",
            "last",
            *[f"int(hash_{i} & 63) AS bit_{i}" for i in offsets],
            # One-hot mask selecting the shingle's sketch word; zero past the last shingle.
            *[
                f"if(start + {i} > last, 0, 1L << int((hash_{i} >> 6) & {word_mask})) AS in_{i}"
                for i in offsets
            ],
        )
    )

    def aggregate_word(word_index: int) -> Column:
        bits = " ^ ".join(
            f"(((in_{i} >> {word_index}) & 1L) << bit_{i})" for i in offsets
        )
        return expr(f"bit_xor({bits}) AS word_{word_index}")

    return bit_flips.groupBy("node").agg(
        expr("max(last) + 1L AS n_shingles"), *map(aggregate_word, range(_SKETCH_WORDS))
    )
