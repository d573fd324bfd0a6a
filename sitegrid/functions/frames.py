"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sitegrid.functions.text import quote_name


def set_columns(df: DataFrame, cols: dict[str, Column | str]) -> DataFrame:
    """Replace or append columns in one projection (existing names keep their place).

    Values are ``Column`` objects or SQL expression text; an all-text projection is sent
    to the planner as a single ``selectExpr``.
    """
    names = df.columns
    new = [n for n in cols if n not in names]
    if all(isinstance(v, str) for v in cols.values()):
        exprs = [f"{cols[n]} AS {quote_name(n)}" if n in cols else quote_name(n) for n in names]
        exprs += [f"{cols[n]} AS {quote_name(n)}" for n in new]
        return df.selectExpr(*exprs)
    from pyspark.sql import functions as F

    def as_col(v):
        return F.expr(v) if isinstance(v, str) else v

    out = [as_col(cols[n]).alias(n) if n in cols else quote_name(n) for n in names]
    out += [as_col(cols[n]).alias(n) for n in new]
    return df.select(*out)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    gone = set(names)
    return df.selectExpr(*[quote_name(n) for n in df.columns if n not in gone])
