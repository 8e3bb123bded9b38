"""Key columns of the loan book and helpers for quoting and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAN_KEY = ["deal_id", "branch_id"]
LOAN_DAY_KEY = [*LOAN_KEY, "as_of"]


def quoted(name: str) -> str:
    """Quote a column name with backticks so dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or Column with its keyword name."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return alias_columns(**{column: f"sum({column})" for column in columns})
