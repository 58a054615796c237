"""Train/test split shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROWS_PER_TEST_ROW = 5


def assign_split(id_column: str, label: Column) -> Column:
    """Assign ``train`` or ``test`` deterministically by id, or ``unlabelled`` for null labels."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(F.col(id_column) % _ROWS_PER_TEST_ROW == 0, "test")
        .otherwise("train")
    )
