"""Adding a column computed from whole texts, and the shape of found spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 500
SPANS = "array<struct<kind:string,start:int,end:int>>"


_kept: dict[str, Callable[[str | None], object]] = {}


def _prepared(prepare: Callable[[], Callable[[str | None], object]], keep: str | None) -> Callable[[str | None], object]:
    """The function for this task: the one kept under ``keep``, or a new one in place of whatever the worker kept."""
    if keep in _kept:
        return _kept[keep]
    _kept.clear()
    apply = prepare()
    if keep:
        _kept[keep] = apply
    return apply


def with_text_column(
    docs: DataFrame,
    name: str,
    ddl: str,
    prepare: Callable[[], Callable[[str | None], object]],
    text: str = "text",
    keep: str | None = None,
) -> DataFrame:
    """All columns of ``docs`` and column ``name``, computed from the whole text of each row.

    ``prepare`` runs in the worker once a task and returns the function applied to
    every text, NULL included. An existing column ``name`` is replaced. A function that
    learns from the texts it meets can be kept for the worker's next tasks under the
    name ``keep``; a task of any other kind lets go of it before it begins.
    """
    kind = StructType.fromDDL(f"value {ddl}")["value"].dataType
    docs = docs.drop(name)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply, arrow_type = _prepared(prepare, keep), to_arrow_type(kind)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = pa.array([apply(x.as_py()) for x in part.column(text)], arrow_type)
                yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, name])

    return docs.mapInArrow(added, StructType([*docs.schema.fields]).add(name, kind))


def ordered(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[dict]:
    """Spans by start, then by the place of their kind in ``kinds``."""
    return [
        {"kind": kind, "start": start, "end": end}
        for kind, start, end in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    ]


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
