"""Tables that a job writes and reads again, and columns that batches of Arrow rows gain."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickwork.session import workspace

#: Texts are taken in slices of about this many bytes, so that arrays made from them stay small.
SLICE_BYTES = 4_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """df as written to a new folder of the shared checkpoint folder. Later steps read the files, so a lost
    executor costs them no more than reading again."""
    path = f"{workspace(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs whose texts hold about limit bytes; a longer text is a run of its own."""
    sizes = batch.column(text).cast(pa.large_binary())
    first, held = 0, 0
    for row, value in enumerate(pa.compute.fill_null(pa.compute.binary_length(sizes), 0).to_pylist()):
        if row > first and held + value > limit:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += value
    if first < batch.num_rows:
        yield batch.slice(first)


def with_text_columns(docs: DataFrame, text: str, added: T.StructType,
                      compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """docs with the columns that compute makes from the texts of a slice of rows.

    keep names the columns of docs to return (all, if it is not given). A column of docs that has the name of
    an added one is replaced.
    """
    new = set(added.fieldNames())
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([*source.select(*kept).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(c) for c in kept] + compute(part.column(text))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.fieldNames()])

    return source.mapInArrow(run, schema)
