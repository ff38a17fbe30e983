"""Run a function over whole texts in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# Texts handed to the function at once; a longer text comes alone.
CHARS_AT_ONCE = 1 << 24


def map_texts(rows: DataFrame, text: str, function: Callable[[list[str | None]], dict[str, list]],
              fields: dict[str, pa.DataType]) -> DataFrame:
    """Replace the column `text` by the columns that `function` derives from it.

    `function` gets a list of texts and returns, for each name in `fields`, one value per text.
    The other columns pass through, so nothing needs to be joined back.
    """
    kept = [c for c in rows.columns if c != text]
    ordered = rows.select(*kept, text)
    schema = to_arrow_schema(ordered.select(*kept).schema)
    for name, kind in fields.items():
        schema = schema.append(pa.field(name, kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(start, stop - start)
                out = function(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(out[name], kind) for name, kind in fields.items())],
                    names=schema.names)

    return ordered.mapInArrow(run, from_arrow_schema(schema))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    import pyarrow.compute as pc

    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + (n or 0) > CHARS_AT_ONCE:
            yield start, i
            start, size = i, 0
        size += n or 0
    if start < len(texts):
        yield start, len(texts)
