"""Broadcasting a join side only when its measured size allows it.

A dimension table such as the track catalogue is usually far smaller than the plays, and a
broadcast join then saves shuffling every play. But a catalogue can also be large, so the
broadcast is decided from a measurement, not assumed: one aggregate over the side adds up the
bytes of its values, and only a side within the limit is marked for broadcast. A larger side is
returned unmarked and joins by shuffle, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_LIMIT_CONF = "encore.broadcast.maxBytes"
# Bytes counted per row on top of its values, and per array element on top of its own bytes.
ROW_OVERHEAD = 16
ELEMENT_OVERHEAD = 8

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def byte_size(text: str) -> int:
    """Parse a Spark size setting such as ``10485760b``, ``64MB`` or ``-1``."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def _value_bytes(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        return F.coalesce(F.aggregate(
            c, F.lit(0).cast("bigint"),
            lambda acc, x: acc + _value_bytes(x, element) + F.lit(ELEMENT_OVERHEAD)), F.lit(0))
    if isinstance(dtype, T.StructType):
        return sum((_value_bytes(c[f.name], f.dataType) for f in dtype.fields), F.lit(0))
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Total bytes of the values of ``df``: text by its UTF-8 length, arrays element by element,
    8 per other value, plus a fixed overhead per row. Runs one aggregate and returns a number."""
    row = sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields),
              F.lit(ROW_OVERHEAD))
    total = df.agg(F.sum(row.cast("bigint"))).first()[0]
    return int(total or 0)


def broadcast_limit(df: DataFrame) -> int:
    """``encore.broadcast.maxBytes`` if set, else Spark's own ``autoBroadcastJoinThreshold``."""
    conf = df.sparkSession.conf
    setting = conf.get(BROADCAST_LIMIT_CONF, None) or conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")
    return byte_size(setting)


def fits_broadcast(side: DataFrame, limit: int | None = None) -> bool:
    """Whether ``side`` measures within ``limit`` bytes; a negative limit never fits."""
    limit = broadcast_limit(side) if limit is None else limit
    return limit >= 0 and measured_bytes(side) <= limit


def broadcast_if_small(side: DataFrame, limit: int | None = None) -> DataFrame:
    """``side`` marked for broadcast when its measured size is within ``limit`` bytes.

    Otherwise ``side`` is returned as it is and the join shuffles both inputs.
    """
    return F.broadcast(side) if fits_broadcast(side, limit) else side
