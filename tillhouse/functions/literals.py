"""Array literals as column expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def struct_array(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Build a literal array of structs from rows of numbers, strings and booleans.

    The rows are sent to the JVM as one JSON string, since ``lit`` would make a call per value.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return from_json(lit(rows_json), ArrayType(struct_type))
