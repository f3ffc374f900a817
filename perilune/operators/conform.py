"""Schema enforcement for DataFrames."""

from pyspark.sql import DataFrame

from perilune.schemas import TableSpec


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select, order and cast columns to match the table schema. A constraint violation fails the job."""
    missing_cols = sorted(set(spec.columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"Rows for {spec.name} lack the columns {missing_cols}")

    expressions = []
    for field in spec.schema:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if field.name in spec.allowed_values:
            allowed = spec.allowed_values[field.name]
            error_expr = f"raise_error('{spec.name}.{field.name} must be one of: {', '.join(allowed)}')"
            expr = (
                f"if({expr} IN ({', '.join(map(repr, allowed))}), {expr}, {error_expr})"
            )
        elif not field.nullable:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{field.name} must not be null'))"
        expressions.append(f"{expr} AS {field.name}")
    return df.selectExpr(*expressions)
