"""Finding benchmark items in documents, also with other numbers, names or units. Built-in functions only.

Texts become templates: lower-case tokens without punctuation, in which numbers, names and units are
typed slots. Every window of a document's template is hash-joined with the benchmark's windows. The hits
at one offset then count as a match if they fill the slots consistently: where the item repeats a value,
the document repeats one too, and where the item's values differ, so do the document's.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from perilune.llm.documents import (
    DOC_KEY,
    join_document_results,
    select_keyed_texts,
    text_or_empty,
)
from perilune.llm.staging import settle, checkpoint_and_count

# Maximum number of benchmark windows to broadcast. Larger benchmarks use a shuffle join.
BROADCAST_WINDOWS = 500_000

# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency and proportion. Each also matches with a plural "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet
    ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint cup second sec
    minute min hour hr h day week month year mph kph knot $ € £ ¥ dollar euro cent yen rupee % percent ° degree
""".split()
# Common sentence-initial words that are not treated as names when capitalized.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can do does each every find for from he her his how i if
    in is it its of on she so that the their then there these they this to was we what when where which while who
    why with you
""".split()

_WINDOWS_PER_CHUNK = 256
# Kana and Han characters, which are tokenized individually.
_IDEOGRAPHS = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_IDEOGRAPHS}]]++|[0-9]++(?:[.,][0-9]++)*+|[{_IDEOGRAPHS}\p{{N}}$€£¥%°]"


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Match thresholds: consistent hits must cover `min_tokens` of an item's tokens, or the fraction `min_share`.

    Items shorter than `window` must match in full, and items shorter than `shortest_item` are ignored.
    Consistency is 1 when slot values map one-to-one, and decreases with each additional pairing.
    """

    window: int = 8
    shortest_item: int = 5
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.75


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the highest-coverage item's `item_id`, `coverage` and `reparameterised`.

    `benchmark` must have `item_id` and `text`. Matching ignores case, punctuation and whitespace. Coverage
    ties go to the lowest item ID. Null or empty text on either side never matches, so an empty benchmark
    flags nothing. Items with the same ID and text count once. Duplicate document rows each receive their
    result, including rows with null IDs. Other columns pass through. Empty input produces empty output.
    """
    result_columns = {
        "contaminated": isnotnull("n_items"),
        "n_items": coalesce("n_items", lit(0)),
        **{name: col(name) for name in ("item_id", "coverage", "reparameterised")},
    }
    return join_document_results(
        docs, _find_contaminated(docs, benchmark, config), "left", result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    return join_document_results(
        docs, _find_contaminated(docs, benchmark, config), "left_anti"
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    item_windows, window_count = checkpoint_and_count(
        _build_benchmark_windows(benchmark, config), "benchmark-windows"
    )
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [config.window]
    doc_windows = _build_token_windows(
        select_keyed_texts(docs), _tokenize(), lit(widths)
    ).select(*DOC_KEY, "start", "key", "values")
    hits = doc_windows.join(
        broadcast(item_windows) if window_count <= BROADCAST_WINDOWS else item_windows,
        "key",
    )

    slot_pairs = (
        "filter(arrays_zip(slot_values, values), slot -> slot.slot_values IS NOT NULL)"
    )
    consistency = "least(size(array_distinct(slots.slot_values)), size(array_distinct(slots.values))) / size(slots)"
    matches = (
        hits.groupBy(*DOC_KEY, "item", expr("start - item_start AS shift"))
        .agg(
            _array_union_agg("sequence(item_start, item_start + width - 1)").alias(
                "places"
            ),
            _array_union_agg(slot_pairs).alias("slots"),
        )
        .filter(
            when(size("slots") > 0, expr(consistency)).otherwise(1)
            >= config.min_consistency
        )
        .groupBy(*DOC_KEY, "item")
        .agg(
            size(_array_union_agg("places")).alias("matched"),
            expr(
                "bool_or(exists(slots, slot -> slot.slot_values <> slot.values)) AS reparameterised"
            ),
        )
        .withColumn("coverage", col("matched") / col("item.length"))
        .filter(
            (col("matched") >= config.min_tokens)
            | (col("coverage") >= config.min_share)
        )
    )
    best_match = expr(
        "min(struct(-coverage, item.id, coverage, reparameterised)) AS best"
    )
    contaminated_docs = matches.groupBy(*DOC_KEY).agg(
        count("*").alias("n_items"), best_match
    )
    columns = [
        *DOC_KEY,
        "n_items",
        "best.id AS item_id",
        "best.coverage",
        "best.reparameterised",
    ]
    return settle(contaminated_docs.selectExpr(*columns), "contaminated")


def _build_benchmark_windows(
    benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Build each item's token windows in original, lower and title case, since name detection depends on case."""
    tokens = col("tokens")
    case_variants = array(
        tokens,
        transform(tokens, lambda t: lower(t)),
        transform(tokens, lambda t: initcap(t)),
    )
    item = struct(
        col("item_id").alias("id"),
        xxhash64(tokens).alias("hash"),
        size(tokens).alias("length"),
    )
    items = (
        benchmark.select("item_id", _tokenize().alias("tokens"))
        .filter(size(tokens) >= max(config.shortest_item, 1))
        .select(item.alias("item"), explode(case_variants).alias("spelling"))
    )
    windows = _build_token_windows(
        items, col("spelling"), array(least("item.length", lit(config.window)))
    )
    slot_values = (
        "zip_with(values, forms, (value, form) -> if(value = form, NULL, value))"
    )
    return windows.selectExpr(
        "key", "item", "start AS item_start", "width", f"{slot_values} AS slot_values"
    ).distinct()


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)


def _normalize_token(token: Column, word: Column) -> Column:
    is_capitalized = (token != word) & token.rlike(r"^\p{Lu}\p{Ll}")
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
            "<number>",
        )
        .when(word.isin(*UNITS, *(f"{unit}s" for unit in UNITS)), "<unit>")
        .when(is_capitalized & ~word.isin(SENTENCE_STARTERS), "<name>")
        .otherwise(word)
    )


def _build_token_windows(rows: DataFrame, tokens: Column, widths: Column) -> DataFrame:
    """Return one row per window of each width: 1-based `start`, lowercase `values`, template `forms` and join `key`.

    A window that is mostly slots, as in a numeric table, is too generic, so its key hashes the values instead.
    Text is first split into overlapping chunks so that window rows do not each carry an entire long document.
    """
    chunk_size = f"{_WINDOWS_PER_CHUNK} + width - 1"
    chunk = f"struct(skip, slice(words, skip + 1, {chunk_size}) AS words, slice(template, skip + 1, {chunk_size}) AS template)"
    chunk_offsets = f"if(size(words) >= width, sequence(0, size(words) - width, {_WINDOWS_PER_CHUNK}), NULL)"
    slot_count = "width - length(replace(string(substring(marks, place, width)), 's'))"
    return (
        rows.withColumn("tokens", tokens)
        .withColumn("words", expr("transform(tokens, token -> lower(token))"))
        .withColumn("template", zip_with("tokens", "words", _normalize_token))
        .withColumn("width", explode(widths))
        .selectExpr(
            *rows.columns,
            "width",
            f"inline(transform({chunk_offsets}, skip -> {chunk}))",
        )
        .withColumn(
            "marks",
            expr(
                "binary(array_join(zip_with(words, template, (a, b) -> if(a = b, 'w', 's')), ''))"
            ),
        )
        .withColumn("place", expr("explode(sequence(1, size(words) - width + 1))"))
        .selectExpr(
            *rows.columns,
            "width",
            "skip + place AS start",
            "slice(words, place, width) AS values",
            "slice(template, place, width) AS forms",
            f"xxhash64(slice(if(2 * ({slot_count}) > width, words, template), place, width)) AS key",
        )
    )


def _array_union_agg(array_expr: str) -> Column:
    """Aggregate a group's arrays into their distinct elements. Here the result size is bounded by the item length."""
    return expr(f"array_distinct(flatten(collect_set({array_expr})))")
