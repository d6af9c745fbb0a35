"""Bounded, repeatable samples of rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 20


def bounded_sample(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their id; all rows if there are no more.

    The choice doesn't depend on the file layout. Hashes are spread evenly, so the number of rows
    stays near ``most`` at any table size unless ids repeat heavily.
    """
    count = rows.count()
    if count <= most:
        return rows
    limit = max(1, _PARTS * most // count)
    return rows.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(_PARTS)) < limit)
