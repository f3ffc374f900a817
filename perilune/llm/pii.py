"""PII pseudonymization with realistic surrogates, using only built-in Spark functions.

Placeholders such as <EMAIL> teach a model to emit placeholders and make entities indistinguishable.
Instead, each entity maps to one surrogate of the same kind, script, gender and format across all documents.
Surrogates are derived from a secret key and regenerated until none collides with another or with a real entity.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    when,
    zip_with,
)

from perilune.llm.documents import DOC_KEY, join_document_results, select_keyed_texts
from perilune.llm.pii_entities import (
    GIVEN_NAMES,
    dispatch_by_kind,
    extract_family_names,
    classify_mention,
    mention_pattern,
)
from perilune.llm.staging import settle, checkpoint_and_count

_ENTITY_KEY = ["kind", "identity"]
_ATTEMPTS_PER_RETRY = 8
# If a format still has collisions after this many retries, each further retry appends one more digit.
_FORMAT_PRESERVING_RETRIES = 4


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in `text` with surrogates, and add `n_replaced` and the sorted `replaced_kinds`.

    `pii_entities.ENTITY_KINDS` lists the detected entity kinds. A family name is replaced throughout any
    document that introduces it with a title or a known given name. Given names are permuted within their
    script and gender. The result is deterministic for a given key and corpus. Intermediate tables in the
    checkpoint directory contain raw PII, and query plans expose a digest of the key: treat both as being
    as sensitive as the input.

    Texts without PII, including null and empty ones, are unchanged. Duplicate rows and rows with null ids
    each get a result, and other columns pass through without being scanned. Empty input produces empty output.
    """
    if not secret_key:
        raise ValueError("Surrogates need a secret key")
    key_digest = hashlib.sha256(secret_key.encode()).hexdigest()
    matches = (
        select_keyed_texts(docs)
        .withColumn("family_names", extract_family_names(col("text")))
        .withColumn(
            "found", regexp_extract_all("text", mention_pattern(col("family_names")), 0)
        )
    )
    matches = (
        settle(matches.drop("text"), "found")
        .filter("size(found) > 0")
        .dropDuplicates(DOC_KEY)
    )
    mentions = (
        matches.select(*DOC_KEY, posexplode("found").alias("place", "mention"))
        .withColumn("kind", classify_mention(col("mention")))
        .withColumn(
            "identity", dispatch_by_kind(lambda kind: kind.identity(col("mention")))
        )
        .withColumn(
            "kind",
            when(
                dispatch_by_kind(lambda kind: kind.valid(col("identity"))), col("kind")
            ),
        )
    )
    mentions = settle(mentions, "mentions")

    surrogates = _generate_surrogates(
        mentions.filter("kind <> 'given_name'").select(*_ENTITY_KEY).distinct(),
        key_digest,
    )
    rendered = dispatch_by_kind(
        lambda kind: kind.render(col("mention"), col("identity"), col("surrogate"))
    )
    replacement = struct(
        "place", "kind", coalesce(rendered, "mention").alias("surrogate")
    )
    replacements = (
        mentions.join(
            surrogates.unionByName(
                _build_given_name_mapping(docs.sparkSession, key_digest)
            ),
            _ENTITY_KEY,
            "left",
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(replacement)).alias("replacements"))
        .join(matches.drop("found"), DOC_KEY)
    )

    segments = split("text", mention_pattern(col("family_names")))
    rewritten = array_join(
        zip_with(segments, "replacements.surrogate", lambda a, b: concat_ws("", a, b)),
        "",
    )
    kinds = coalesce(array_compact("replacements.kind"), array().cast("array<string>"))
    results = {
        "text": when(isnotnull("replacements"), rewritten).otherwise(col("text")),
        "n_replaced": size(kinds),
        "replaced_kinds": sort_array(array_distinct(kinds)),
    }
    # The replacements table grows with the corpus, so force a sort-merge join even on samples small enough to broadcast.
    return join_document_results(
        docs, settle(replacements, "replacements").hint("merge"), "left", results
    )


def _generate_surrogates(entities: DataFrame, key_digest: str) -> DataFrame:
    """Assign a unique `surrogate` to each entity. On a collision, the lowest identity keeps it and the others retry."""
    entities = settle(entities, "entities")
    real_values = entities.selectExpr("kind", "identity AS surrogate")
    assigned = entities.withColumn("surrogate", col("identity")).limit(0)
    pending = entities
    retry = 0
    while True:
        candidates = (
            _generate_candidates(pending, key_digest, retry)
            .join(
                real_values.union(assigned.select("kind", "surrogate")),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy(*_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
        )
        accepted = settle(
            candidates.groupBy("kind", "surrogate").agg(
                F.min("identity").alias("identity")
            ),
            "surrogates",
        )
        assigned = assigned.unionByName(accepted)
        retry = retry + 1
        pending, pending_count = checkpoint_and_count(
            pending.join(accepted, _ENTITY_KEY, "left_anti"), "entities"
        )
        if not pending_count:
            return assigned


def _generate_candidates(entities: DataFrame, key_digest: str, retry: int) -> DataFrame:
    def random_int(index: Column, bound: Column) -> Column:
        bits = conv(substring(sha2(concat_ws(":", "seed", index), 256), 1, 15), 16, 10)
        return (bits.cast("bigint") % bound).cast("int")

    base_surrogate = dispatch_by_kind(
        lambda kind: (
            kind.invent(col("identity"), random_int) if kind.invent else lit(None)
        )
    )
    extra_digits = [
        random_int(lit(-1 - i), lit(10)).cast("string")
        for i in range(retry - _FORMAT_PRESERVING_RETRIES)
    ]
    candidates = (
        entities.withColumn(
            "attempt", explode(lit(list(range(_ATTEMPTS_PER_RETRY if retry else 1))))
        )
        .withColumn(
            "seed",
            sha2(
                concat_ws(":", lit(key_digest), lit(retry), "attempt", *_ENTITY_KEY),
                256,
            ),
        )
        .select(
            *_ENTITY_KEY,
            "attempt",
            concat(base_surrogate, *extra_digits).alias("surrogate"),
        )
    )
    return settle(candidates, "candidate-surrogates")


def _build_given_name_mapping(spark: SparkSession, key_digest: str) -> DataFrame:
    """Map each given name to the next of the same script and gender, in a cyclic order determined by a keyed hash."""
    mappings = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda name: hashlib.sha256(f"{key_digest}:{name}".encode()).digest(),
        )
        mappings += [
            f"{name}:{next_name}"
            for name, next_name in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    pairs = explode(str_to_map(lit(",".join(mappings)))).alias("identity", "surrogate")
    return spark.range(1, numPartitions=1).select(
        lit("given_name").alias("kind"), pairs
    )
