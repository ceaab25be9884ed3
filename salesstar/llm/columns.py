"""Running batch functions over a text column while the other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(df: DataFrame, source: str, fields: str, make: Callable[[], Callable[[list], dict[str, pa.Array]]],
                keep_source: bool = True) -> DataFrame:
    """``df`` with the columns of ``fields`` (DDL) computed from column ``source``.

    ``make`` runs once per task and returns the function that turns a list of
    source values into one Arrow array per new column.  A column of ``df``
    with a new column's name is replaced; ``source`` is left out on request.
    """
    new = T.StructType.fromDDL(fields)
    clash = {name.lower() for name in new.names}
    carried = [c for c in df.columns if c.lower() not in clash and (keep_source or c != source)]
    schema = T.StructType([df.schema[c] for c in carried] + new.fields)
    sent = carried if source in carried else [*carried, source]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            made = compute(batch.column(sent.index(source)).to_pylist())
            yield pa.RecordBatch.from_arrays(batch.columns[:len(carried)] + [made[n] for n in new.names],
                                             carried + new.names)

    return df.select(*(f"`{c}`" for c in sent)).mapInArrow(run, schema)
