"""Column expressions for JSON- and CSV-safe numbers and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

DEFAULT_SEED = 42


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Apply ``finite_or_null`` to floating-point values, recursing into structs. Other types are unchanged."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    if isinstance(data_type, StructType):
        fields = [
            nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def seeded_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a hex digest that gives keys a pseudo-random order, stable across runs and partitionings."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def percent_draw(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a hash bucket from 0 to 99 that depends only on the key and the seed."""
    return (
        F.conv(F.substring(seeded_hash(key, seed), 1, 8), 16, 10).cast("long") % 100
    ).cast("int")
