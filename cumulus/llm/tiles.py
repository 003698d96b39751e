"""Bring every query together with every row of a table, in tiles of bounded size.

Both sides are dealt to tiles by a hash of their ids, and each pair of tiles
meets in one task.  So nothing passes through the driver, and no task holds
more than one tile of each side, however many queries and rows there are.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Small tables are still cut into so many tiles, to use many cores, but not below ``_LEAST`` rows each.
_CORES, _LEAST = 64, 1024


def _tiles(n: int, most: int) -> int:
    return max(1, -(-n // most), min(_CORES, n // _LEAST))


def meet(
    queries: DataFrame, rows: DataFrame, ids: tuple[str, str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
    most_queries: int = 65_536, most_rows: int = 65_536,
) -> DataFrame:
    """What ``search`` returns for each pair of a tile of queries and a tile of rows, either of which may be empty.

    ``ids`` names the column that tells the rows of each side apart.  Both
    tables are read twice, so they should be stored ones.
    """
    n, m = -(-queries.count() // most_queries), _tiles(rows.count(), most_rows)
    n = max(1, n)
    tile = lambda name, count: F.pmod(F.xxhash64(name), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumns({"_q": tile(ids[0], n), "_r": every(m)})
    right = rows.withColumns({"_r": tile(ids[1], m), "_q": every(n)})
    return left.groupBy("_q", "_r").cogroup(right.groupBy("_q", "_r")).applyInArrow(search, schema)
