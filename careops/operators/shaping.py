"""Apply named Spark SQL expressions to a DataFrame.

Lists of plain column names are passed to these functions as a single whitespace-separated string.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.functions import clean, literal, title


def derive_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. Each expression is evaluated against the input columns, not their replacements."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def project(rows: DataFrame, columns: str = "", /, **exprs: str) -> DataFrame:
    """Select the listed columns, followed by one column per named expression."""
    return rows.selectExpr(
        *columns.split(), *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def summarize(rows: DataFrame, group_by: str = "", /, **agg_exprs: str) -> DataFrame:
    """Aggregate by the ``group_by`` columns, keeping null groups. With no grouping columns, return exactly one row."""
    return rows.groupBy(*group_by.split()).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning several feeds and aggregating once takes one shuffle, whereas joining their aggregates takes several.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker on executors."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def build_normalization_rules(
    *, codes: str = "", text: str = "", names: str = ""
) -> dict[str, str]:
    """Return SQL expressions that normalize IDs and codes, trim free text and title-case names."""
    return {
        **{column: clean(column) for column in codes.split()},
        **{column: f"trim({column})" for column in text.split()},
        **{column: title(column) for column in names.split()},
    }
