"""Map helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_to_map(struct_col: str, struct_type: T.StructType) -> Column:
    """Turn a struct with one field per key into a map of its non-NULL fields.

    JSON schema inference turns a code-to-rate object into a struct with one
    field per code seen anywhere in the input; rows lacking a code get NULL in
    that field.  This rebuilds the original object: a field present in the
    row becomes an entry, a NULL field gives none, and a row with no present
    field gives an empty map (never NULL).
    """
    names = [f.name for f in struct_type.fields]
    if not names:
        return F.create_map().cast("map<string,double>")
    keys = F.array(*[F.lit(n) for n in names])
    values = F.array(*[F.col(struct_col).getField(n).cast("double") for n in names])
    return F.map_filter(F.map_from_arrays(keys, values), lambda k, v: v.isNotNull())
