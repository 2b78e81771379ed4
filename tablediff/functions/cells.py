"""Column expressions that define when two cells are equal and how a cell is written as text.

Every comparison in the library uses one notion of cell equality:

* NULL equals only NULL;
* NaN equals NaN, and -0.0 equals 0.0;
* text compares exactly (case, spaces and Unicode code points count);
* lists compare element by element in order, structs field by field;
* maps compare as their entries sorted by key;
* timestamps compare to the microsecond.

Spark's grouping and join keys and its ``<=>`` operator already follow these rules for
every type except maps and variants, so :func:`comparable` only rewrites those two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Timestamps inside lists, structs and maps keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def contains_float(dtype: T.DataType) -> bool:
    """True if the type is, or nests, a float or double."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return contains_float(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return contains_float(dtype.keyType) or contains_float(dtype.valueType)
    if isinstance(dtype, T.StructType):
        return any(contains_float(f.dataType) for f in dtype.fields)
    return False


def needs_rewrite(dtype: T.DataType) -> bool:
    """True if the type cannot be grouped or joined on as it is (maps, variants)."""
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.VariantType):
        return True
    if isinstance(dtype, T.ArrayType):
        return needs_rewrite(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(needs_rewrite(f.dataType) for f in dtype.fields)
    return False


def comparable(col: Column, dtype: T.DataType) -> Column:
    """An expression equal for equal cells that Spark can group, join and sort on."""
    if not needs_rewrite(dtype):
        return col
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    if isinstance(dtype, T.MapType):
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.struct(
                comparable(e["key"], dtype.keyType).alias("key"),
                comparable(e["value"], dtype.valueType).alias("value"),
            ),
        )
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: comparable(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.struct(*[comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        )
    return col


def _scalar_text(col: Column, dtype: T.DataType) -> Column:
    """Canonical text of a non-NULL scalar cell."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (
            F.when(F.isnan(col), F.lit("NaN"))
            .when(col == 0, F.lit("0.0"))
            .otherwise(col.cast("string"))
        )
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, T.TimestampType):
        # Microseconds since the epoch do not depend on the session time zone.
        return F.unix_micros(col).cast("string")
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return col.cast("string")


def cell_token(col: Column, dtype: T.DataType) -> Column:
    """Self-delimiting canonical text of a cell; never NULL.

    NULL becomes ``N``. A scalar becomes ``<length>:<text>``. A list becomes ``A<size>:``
    followed by its elements' tokens, a struct ``S`` followed by its fields' tokens and a
    map ``M<size>:`` followed by its key and value tokens in key order. Because each token
    says where it ends, joining tokens never makes two different rows look alike:
    ``(1, 23)`` and ``(12, 3)`` give ``1:12:23`` and ``2:121:3``.
    """
    if isinstance(dtype, T.ArrayType):
        inner = F.array_join(F.transform(col, lambda x: cell_token(x, dtype.elementType)), "")
        body = F.concat(F.lit("A"), F.size(col).cast("string"), F.lit(":"), inner)
    elif isinstance(dtype, T.StructType):
        parts = [cell_token(col[f.name], f.dataType) for f in dtype.fields]
        body = F.concat(F.lit("S"), *parts) if parts else F.lit("S")
    elif isinstance(dtype, T.MapType):
        entries = F.array_sort(
            F.transform(
                F.map_entries(col),
                lambda e: F.struct(
                    cell_token(e["key"], dtype.keyType).alias("k"),
                    cell_token(e["value"], dtype.valueType).alias("v"),
                ),
            )
        )
        inner = F.array_join(F.transform(entries, lambda e: F.concat(e["k"], e["v"])), "")
        body = F.concat(F.lit("M"), F.size(col).cast("string"), F.lit(":"), inner)
    else:
        text = _scalar_text(col, dtype)
        body = F.concat(F.length(text).cast("string"), F.lit(":"), text)
    return F.when(col.isNull(), F.lit("N")).otherwise(body)


def row_token(cols: list[tuple[Column, T.DataType]]) -> Column:
    """Canonical text of a whole row: its cells' tokens in column order."""
    if not cols:
        return F.lit("")
    return F.concat(*[cell_token(c, t) for c, t in cols])


def fingerprint(cols: list[tuple[Column, T.DataType]]) -> Column:
    """SHA-256 of the row's canonical text, as 64 hex digits."""
    return F.sha2(row_token(cols), 256)


def fingerprint64(cols: list[tuple[Column, T.DataType]]) -> Column:
    """A 64-bit fingerprint of the row, for approximate counts that move less data.

    Each cell's token is hashed in column order. Tokens are never NULL, so a NULL cell
    keeps its position, unlike hashing the raw cells.
    """
    if not cols:
        return F.lit(0).cast("long")
    return F.xxhash64(*[cell_token(c, t) for c, t in cols])


def display_text(col: Column, dtype: T.DataType) -> Column:
    """Human-readable text of a cell for change reports; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(col, JSON_OPTIONS)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return col.cast("string")
