"""I-Match fingerprints, which are invariant to edits outside a chosen lexicon. Uses only built-in functions.

The lexicon contains terms with mid-range inverse document frequency (IDF), which excludes both stop words
and typos. A text's distinct lexicon terms are sorted and hashed (Chowdhury et al., 2002). Changing a single
term changes that hash, so hashes are also computed for random subsets of the lexicon, some of which will
not contain the term (Kołcz et al., 2004). Smaller subsets tolerate larger edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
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
from perilune.llm.expressions import bind_once
from perilune.llm.staging import settle, checkpoint_and_count

# Natural-log IDF bounds: document frequencies from about 1 in 5 to about 1 in 8,000.
IDF_BAND = (1.6, 9.0)
# Fraction of the lexicon sampled for each hash: the full lexicon, then three subsets each at 1/2, 1/4, and so on.
SUBSET_FRACTIONS = (1.0, *(0.5**exponent for exponent in range(1, 8) for _ in range(3)))
# Broadcast lexicons up to this size. The upper IDF bound keeps the lexicon from growing with the corpus.
MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed `term`s whose IDF, computed over all rows, is within `idf_band`."""
    doc_frequencies = (
        docs.select(explode(_terms()).alias("term")).groupBy("term").count()
    )
    terms_in_band = doc_frequencies.filter(
        log(lit(docs.count()) / col("count")).between(*idf_band)
    )
    lexicon, term_count = checkpoint_and_count(terms_in_band.select("term"), "lexicon")
    return broadcast(lexicon) if term_count <= MAX_BROADCAST_TERMS else lexicon


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame | None = None,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Add `fingerprint`: colon-separated hex hashes, one per subset, empty where the text has no term in the subset.

    Terms are lowercased runs of letters and digits. Fingerprints are comparable only if they use the same
    lexicon, which is built from `docs` by default. A text with no lexicon terms, such as a null or empty
    one, falls back to a full-text hash and matches only exact duplicates. Duplicate rows and rows with null
    ids each get a fingerprint, and other columns pass through. Empty input produces empty output.
    """
    lexicon = build_lexicon(docs) if lexicon is None else lexicon
    fingerprints = compute_fingerprints_by_key(
        select_keyed_texts(docs), DOC_KEY, lexicon, fractions, seed
    )
    return join_document_results(
        docs, fingerprints, "inner", {"fingerprint": col("fingerprint")}
    )


def compute_fingerprints_by_key(
    texts: DataFrame,
    key: Sequence[str],
    lexicon: DataFrame,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `key` with the `fingerprint` of its `text`. Rows with the same key must have the same text."""
    matched_terms = (
        texts.select(
            *key, xxhash64(text_or_empty()).alias("_own_hash"), _terms().alias("_terms")
        )
        .select(*key, "_own_hash", posexplode_outer("_terms").alias("_place", "_term"))
        .join(lexicon.selectExpr("term AS _term", "term AS _known"), "_term", "left")
        .filter("_known IS NOT NULL OR coalesce(_place, 0) = 0")
        .groupBy("_own_hash", *key)
        .agg(sort_array(collect_set("_known")).alias("_terms"))
    )
    hashes = [
        _subset_hash(col("_terms"), fraction, [seed, index])
        for index, fraction in enumerate(fractions)
    ]
    fingerprint = when(size("_terms") > 0, concat_ws(":", *hashes)).otherwise(
        F.hex("_own_hash")
    )
    return settle(
        matched_terms.select(*key, fingerprint.alias("fingerprint")), "fingerprints"
    )


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching hashes (0 to 1) among the subsets in which either text has a term."""

    def hashes_match(a: Column, b: Column) -> Column:
        return when(concat_ws("", a, b) != "", a.eqNullSafe(b))

    matches = array_compact(
        zip_with(split(fingerprint, ":"), split(other, ":"), hashes_match)
    )
    return bind_once(
        matches,
        lambda flags: size(array_remove(flags, False)) / greatest(size(flags), lit(1)),
    )


def _terms() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _subset_hash(terms: Column, fraction: float, seed: list[int]) -> Column:
    def is_sampled(term: Column) -> Column:
        return shiftrightunsigned(xxhash64(xxhash64(lit(seed)), term), 32) < int(
            fraction * 2**32
        )

    def hash_terms(sampled_terms: Column) -> Column:
        return when(size(sampled_terms) > 0, F.hex(xxhash64(sampled_terms))).otherwise(
            ""
        )

    return bind_once(F.filter(terms, is_sampled), hash_terms)
