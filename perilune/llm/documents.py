"""Document keys, and joins that attach per-document results to the input rows.

Operators work on a narrow table of keys and results. The joins here temporarily alias the caller's
columns by position to avoid name collisions with intermediate columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from perilune.llm.expressions import alias_columns, quoted_col

DOC_KEY = ["doc_order", "text_hash"]
# The `doc_order` assigned to rows with a null id.
MAX_DOC_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return the `DOC_KEY` expressions. They are never null and distinguish different texts that share an id."""
    return {
        "doc_order": coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ORDER)),
        "text_hash": xxhash64(text_or_empty()),
    }


def null_safe_key(name: str) -> Column:
    """Hash a column into a null-safe join key."""
    return xxhash64(quoted_col(name).cast("string"))


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `DOC_KEY`, a non-null `text` and any extra columns."""
    return docs.select(
        *alias_columns(document_key() | {"text": text_or_empty()} | extra_columns)
    )


def join_document_results(
    docs: DataFrame,
    doc_results: DataFrame,
    how: str,
    result_columns: Mapping[str, Column] | None = None,
    key: Mapping[str, Column] | None = None,
    once_per_key: bool = False,
    working: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join `docs` to `doc_results` on `key` (default `DOC_KEY`) and return the input columns plus `result_columns`.

    Result expressions can reference `doc_results`, `text` and the intermediate columns in `working`, which
    are computed once each, in order. With `once_per_key`, documents are deduplicated by key before the join.
    """
    key, result_columns = key or document_key(), dict(result_columns or {})
    input_columns = {
        f"_{index}": quoted_col(name) for index, name in enumerate(docs.columns)
    }
    text = (
        {"text": col("text").cast("string")}
        if "text" in map(str.lower, docs.columns)
        else {}
    )
    df = docs.select(*alias_columns({**input_columns, **text, **key}))
    if once_per_key:
        df = df.dropDuplicates(list(key))
    columns = {
        name: result_columns.pop(name.lower(), col(alias))
        for name, alias in zip(docs.columns, input_columns)
    }
    df = df.join(doc_results, list(key), how)
    for name, expression in (working or {}).items():
        df = df.withColumn(name, expression)
    return df.select(*alias_columns(columns | result_columns))
