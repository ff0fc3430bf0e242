"""Row-by-row text operators as one pass over the table, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.types import _parse_datatype_string as parse_type

from eventide.llm.words import slices


def scan_texts(
    docs: DataFrame,
    text: str,
    make: Callable[[], Callable[[pa.Array], dict[str, object]]],
    fields: str,
) -> DataFrame:
    """Apply a function to every text; returns the columns ``row`` and ``found``.

    ``row`` is the input row as it was, so no input column can clash with a
    result; ``found`` is a struct of ``fields`` (a DDL string). ``make`` runs once
    per task and returns the function, which gets an Arrow array of a few MB of
    whole texts and returns a column for each field.
    """
    found = parse_type(fields)
    schema = StructType([StructField("row", docs.schema), StructField("found", found)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(found)
        work = make()
        for batch in batches:
            for part, texts in slices(batch, batch.column(0).field(text)):
                columns = work(texts)
                made = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in kinds]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.StructArray.from_arrays(made, fields=list(kinds))], ["row", "found"]
                )

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(run, schema)


def sum_tables(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Add up named arrays that each task counts over all its rows.

    Each task sends one array for each name; they are added on the executors, and only the sums, whose
    size does not depend on the number of rows, come back. Arrays of one name have one length.
    """
    schema = pa.schema([("name", pa.string()), ("table", pa.binary())])

    def rows_of(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, table in tables.items():
            yield pa.RecordBatch.from_pylist([{"name": name, "table": table.astype(np.float64).tobytes()}], schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows_of(count(batches))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                table = np.frombuffer(data.as_py(), np.float64)
                sums[name] = sums[name] + table if name in sums else table
        yield from rows_of(sums)

    added = rows.mapInArrow(send, "name string, table binary").repartition("name").mapInArrow(add, "name string, table binary")
    return {row["name"]: np.frombuffer(row["table"], np.float64) for row in added.collect()}
