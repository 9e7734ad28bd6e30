"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = re.compile(f"[^{SPACE}]+")

#: Rows handled at a time in a task, so that one batch of long texts stays small in memory.
SLICE_ROWS = 256


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids and texts of ``docs`` alone, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def word_array(text: Column) -> Column:
    """All words of a text, in order."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
               schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a function of Arrow batches to all rows, a bounded slice at a time.

    ``make`` runs once per task and returns the function, so that tables and
    caches are built once per task.  The function returns a dict of columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = apply(batch.slice(at, rows))
                yield pa.RecordBatch.from_arrays(
                    [x.cast(f.type) if isinstance(x := columns[f.name], pa.Array)
                     else pa.array(x, type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
