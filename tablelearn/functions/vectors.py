"""Rules for turning dense or sparse value lists into fixed-length vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_bad_value(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull() | F.isnan(x))


def invalid_reason(size: int, dense="dense", idx="idx", vals="vals", dim="dim") -> Column:
    """First failing check of a vector row, or null when the row is usable.

    Order: no_form, dim, both_forms; then for dense rows length and bad_value,
    for sparse rows length, position and bad_value.
    """
    d, i, v, n = F.col(dense), F.col(idx), F.col(vals), F.col(dim)
    sparse_any = i.isNotNull() | v.isNotNull()
    in_range = F.coalesce(F.forall(i, lambda p: p.isNotNull() & (p >= 0) & (p < size)), F.lit(False))
    positions_ok = in_range & (F.size(F.array_distinct(i)) == F.size(i))
    return (
        F.when(d.isNull() & i.isNull() & v.isNull(), F.lit("no_form"))
        .when(n != size, F.lit("dim"))
        .when(d.isNotNull() & sparse_any, F.lit("both_forms"))
        .when(d.isNotNull() & (F.size(d) != size), F.lit("length"))
        .when(d.isNotNull() & _has_bad_value(d), F.lit("bad_value"))
        .when(d.isNotNull(), F.lit(None).cast("string"))
        .when(i.isNull() | v.isNull() | (F.size(i) != F.size(v)), F.lit("length"))
        .when(~positions_ok, F.lit("position"))
        .when(_has_bad_value(v), F.lit("bad_value"))
    )


def sparse_to_dense(size: int, idx="idx", vals="vals") -> Column:
    """Expand (positions, values) into a list of `size` doubles, 0.0 where absent."""
    entries = F.map_from_arrays(F.col(idx), F.col(vals).cast("array<double>"))
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda p: F.coalesce(F.try_element_at(entries, p), F.lit(0.0)),
    )


def uniform_vector(size: int, dense="dense", idx="idx", vals="vals") -> Column:
    """The dense list as it is, or the expanded sparse list."""
    return F.when(F.col(dense).isNotNull(), F.col(dense).cast("array<double>")).otherwise(
        sparse_to_dense(size, idx, vals)
    )
