"""Column utilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, Spark inlines the expression into every downstream filter on the new
    column, so a string is parsed up to four times. A generator blocks that predicate pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))
