"""Toxicity scoring based on abusive clauses matched by a weighted finite-state grammar.

The grammar in `kernels.grammar` detects insults and threats, and flags each as targeted, negated
or reported speech. A pattern's initial weight is the product of its component weights, so "you are an
idiot" scores far higher than "you are no idiot" or "she called him an idiot". Training on labelled
documents adds slang from the corpus's languages to the lexicon and fits the weights, regularized towards
their initial values. It also learns how much to discount an isolated match in a long text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_overlap,
    arrow_udf,
    avg,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

from perilune.llm.documents import select_keyed_texts, text_or_empty
from perilune.llm.expressions import bind_once
from perilune.llm.kernels.grammar import ABUSE_PATTERNS, AbusePattern, ClauseMatcher
from perilune.llm.staging import settle
from perilune.llm.training import (
    MAX_TRAINING_ROWS,
    LinearModel,
    collect_examples,
    fit_logistic,
    sample_labelled_rows,
    sigmoid,
)
from perilune.operators.ranking import top_n_per_key

TOXICITY_THRESHOLD = 0.3

# Default lexicon by word class: English, plus the most common German, French and Spanish cues.
WORD_CLASSES = {
    "slur": """asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash worthless dummkopf trottel connard crétin idiota imbécil""",
    "violence": "beat burn destroy hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    "intent": "going gonna i'll we'll shall should will werde werden vais allons voy vamos",
    "target": """you you're your yours yourself he he's him she she's her they they're them
        du dich euch tu toi vous eres usted""",
    "negation": """no not never nobody neither nor ain't aren't don't isn't wasn't weren't won't wouldn't
        nicht kein keine niemals pas jamais nunca""",
    "saying": """called calls calling claimed quoted said says saying shouted told wrote yelled
        nannte sagte dit traité dijo llamó""",
    "stop": "but however aber mais pero",
}
KIND_WEIGHTS = {"insult": 2.0, "slang": 2.0, "threat": 2.1}
MODIFIER_FACTORS = {"aimed": 2.5, "negated": 0.1, "reported": 0.3}

_STEM_LENGTHS = (3, 4, 5, 6)
# Assumed probability that a document containing abusive slang is toxic. A word qualifies as slang if the
# log-likelihood ratio of this rate against the base rate is at least `_MIN_EVIDENCE`.
_MIN_SLANG_PRECISION = 0.9
_MIN_EVIDENCE = 8.0
_VOTES_PER_DOCUMENT = 3


def _initial_weight(pattern: AbusePattern) -> float:
    weight = KIND_WEIGHTS[pattern.kind]
    for modifier, factor in MODIFIER_FACTORS.items():
        weight *= factor if getattr(pattern, modifier) else 1
    return weight


@dataclass(frozen=True)
class ToxicityGrammar:
    """A lexicon and a linear model over pattern counts and log text length. The defaults work without training."""

    classes: Mapping[str, str] = field(
        default_factory=lambda: {
            word: word_class
            for word_class, words in WORD_CLASSES.items()
            for word in words.split()
        }
    )
    model: LinearModel = LinearModel(-3.0, (*map(_initial_weight, ABUSE_PATTERNS), 0.0))


def train_grammar(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityGrammar:
    """Learn slang and weights from the texts of at most `max_training_rows` documents.

    `labels` has `doc_id` and `toxic` (1 or 0). Null labels are ignored and conflicting ones averaged.
    Returns the default grammar unless both classes occur.
    """
    sample = sample_labelled_rows(
        select_keyed_texts(docs), labels, "toxic", max_training_rows
    )
    default_grammar = ToxicityGrammar()
    (toxic_rate,) = sample.agg(avg("label")).first()
    if toxic_rate in (None, 0, 1):
        return default_grammar
    word_classes = (
        dict.fromkeys(_learn_slang(sample, toxic_rate), "slang")
        | default_grammar.classes
    )
    features, targets = collect_examples(
        sample,
        _build_features(_clause_counts(word_classes)),
        len(default_grammar.model.weights),
    )
    return ToxicityGrammar(
        word_classes,
        fit_logistic(features, targets, default_grammar.model, prior_spread=2.0),
    )


def score_toxicity(
    docs: DataFrame, grammar: ToxicityGrammar = ToxicityGrammar()
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= `TOXICITY_THRESHOLD`) and `abusive_clauses`.

    Uses only the text and requires no shuffle. Null or empty text is scored as having no matched clauses. Duplicate
    rows and null ids are all scored, and other columns pass through. Empty input returns an empty DataFrame.
    """
    clause_counts = col("abusive_clauses")
    return (
        docs.withColumn("abusive_clauses", _clause_counts(grammar.classes))
        .withColumn(
            "score",
            sigmoid(bind_once(_build_features(clause_counts), grammar.model.log_odds)),
        )
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
        .withColumn(
            "abusive_clauses",
            aggregate(clause_counts, lit(0), lambda total, count: total + count),
        )
    )


def _build_features(clause_counts: Column) -> Column:
    return concat(clause_counts, array(log1p(octet_length(text_or_empty()) / 100)))


def _clause_counts(word_classes: Mapping[str, str]) -> Column:
    @arrow_udf("array<int>")
    def count_clauses(texts: pa.Array) -> pa.Array:
        matcher = ClauseMatcher(word_classes)
        return pa.array(
            [matcher.count(text.as_py().decode(errors="replace")) for text in texts],
            pa.list_(pa.int32()),
        )

    return count_clauses(text_or_empty().cast("binary"))


def _learn_slang(sample: DataFrame, toxic_rate: float) -> list[str]:
    """Return words and stems (ending in `*`) that occur in multiple toxic documents and rarely elsewhere.

    Each toxic document without a known slur votes for its highest-scoring term, and for a few more if they
    are stems of many distinct words. This bounds the lexicon size and excludes harmless words shared
    by near-duplicate documents.
    """
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    slurs = lit(WORD_CLASSES["slur"].split())
    stems_sql = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    occurrences = (
        sample.select("doc_order", "label", words.alias("words"))
        .withColumn("explained", arrays_overlap("words", slurs))
        .select(
            "doc_order",
            "label",
            "explained",
            explode(array_except("words", slurs)).alias("word"),
        )
        .selectExpr("*", f"explode(array(word, {stems_sql})) AS entry")
        .filter("entry IS NOT NULL")
    )
    toxic_log_ratio = math.log(_MIN_SLANG_PRECISION / toxic_rate)
    clean_log_ratio = math.log((1 - _MIN_SLANG_PRECISION) / (1 - toxic_rate))
    log_likelihood_ratio = (
        F.sum("label") * toxic_log_ratio
        + (F.count("*") - F.sum("label")) * clean_log_ratio
    )
    toxic_doc_order = when(col("label") >= 0.5, col("doc_order"))
    candidate_terms = (
        occurrences.groupBy("entry")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            (F.min(toxic_doc_order) < F.max(toxic_doc_order)).alias("in_several"),
        )
        .filter(col("in_several") & (col("evidence") >= _MIN_EVIDENCE))
    )
    best_per_word = (
        occurrences.filter("label >= 0.5 AND NOT explained")
        .join(settle(candidate_terms, "telling-words"), "entry")
        .groupBy("doc_order", "word")
        .agg(
            expr(
                "max(struct(evidence, NOT endswith(entry, '*'), length(entry), entry)) AS best"
            )
        )
    )
    candidates_per_doc = best_per_word.drop("word").distinct()
    selected_terms = (
        top_n_per_key(
            candidates_per_doc, ["doc_order"], [desc("best")], _VOTES_PER_DOCUMENT
        )
        .join(
            best_per_word.groupBy("best").agg(count_distinct("word").alias("words")),
            "best",
        )
        .filter((col("place") == 1) | (col("words") * toxic_log_ratio >= _MIN_EVIDENCE))
        .select("best.entry", "best.evidence")
        .distinct()
    )
    return _prune_redundant_stems(dict(selected_terms.collect()))


def _prune_redundant_stems(term_scores: Mapping[str, float]) -> list[str]:
    """Drop stems that score lower than a more specific term they match, since their score comes from that term."""
    term_stem_pairs = [
        (term, f"{term[:length]}*") for term in term_scores for length in _STEM_LENGTHS
    ]
    return sorted(
        term_scores.keys()
        - {
            stem
            for term, stem in term_stem_pairs
            if term_scores.get(stem, 0) < term_scores[term]
        }
    )
