"""Row-wise Python steps that Spark distributes: new columns beside the rows they belong to."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: ASCII upper case to lower case, everything else unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER, and every ASCII character but letters and digits becomes a space, so that
#: ``text.translate(WORDS).split()`` gives the words of a text.
WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Given the values of each input column, text as UTF-8 bytes, the values of each new column.
Step = Callable[..., Sequence[Sequence]]


def append_columns(
    df: DataFrame,
    inputs: str | Sequence[str],
    fields: T.StructType,
    start: Callable[[], Step],
    keep: Sequence[str] | None = None,
    as_arrow: bool = False,
) -> DataFrame:
    """``df`` with the columns of ``fields``, computed from the columns ``inputs``.

    ``start`` runs once per task and returns the function that is applied to each batch. The
    rows stay where they are: nothing is shuffled. ``keep`` names the columns to pass on (all by
    default); a column named like a new one is replaced by it. With ``as_arrow`` the function gets
    the columns as they are, for work on all values at once.
    """
    inputs = [inputs] if isinstance(inputs, str) else list(inputs)
    new = {f.name.lower() for f in fields.fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    columns = [*kept, *(c for c in inputs if c not in kept)]
    source = df.select(*(df[c] for c in columns))
    schema = T.StructType([source.schema[c] for c in kept] + fields.fields)
    arrow = to_arrow_schema(fields)

    def values(column: pa.Array) -> list | pa.Array:
        if as_arrow:
            return column
        text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
        return (column.cast(pa.large_binary()) if text else column).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            made = step(*(values(batch.column(columns.index(c))) for c in inputs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))]
                + [pa.array(v, type=f.type) for v, f in zip(made, arrow, strict=True)],
                names=[*kept, *(f.name for f in arrow)],
            )

    return source.mapInArrow(run, schema)
