"""Embed small lookup tables in a query as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: dict | list, data_type: str) -> Column:
    """Convert a nested Python value to a ``data_type`` column that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
