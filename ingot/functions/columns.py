"""Matching rows to the columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, target: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Select and cast ``df`` to a target table's columns, in the target's order.

    Columns the target has and ``df`` lacks take their default (NULL unless given), as an
    ``INSERT INTO t (columns) SELECT ...`` fills omitted columns.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
