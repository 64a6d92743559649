"""Adding columns that are computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A column name no table has: the text travels under it beside the kept columns.
_TEXT = "__text__"
# What a worker process keeps between the tasks of one module's operators, by module and key.
_held: dict[tuple[str, int], object] = {}


def held(module: str, key: int, make: Callable[[], object]) -> object:
    """The value that ``make`` returns, made once for a worker process and kept until another module's operator runs there."""
    if (module, key) not in _held:
        _held[module, key] = make()
    return _held[module, key]


def _let_go(module: str) -> None:
    """Frees what operators of other modules left in this worker process."""
    others = [k for k in _held if k[0] != module]
    for k in others:
        del _held[k]
    if others:
        gc.collect()
        pa.default_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence[list]],
    fields: Sequence[StructField],
    keep: Sequence[str] | None = None,
    using: Sequence[str] = (),
    group_bytes: int | None = None,
) -> DataFrame:
    """``docs`` with one more column for each of ``fields``.

    ``compute`` gets the UTF-8 texts of a batch (null as empty) and returns
    one list of values per field; the values of the columns ``using`` follow
    as further arguments. ``keep`` names the input columns to return (all by
    default); those with the name of a new field are replaced. The step is
    narrow: no shuffle, and memory is that of one batch, or of about
    ``group_bytes`` of text where new values take much more room than texts.
    """
    new = {f.name.lower() for f in fields}
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    # A text that is kept travels once.
    at = names.index("text") if "text" in names else len(names) + len(using)
    own = [] if "text" in names else [F.col("text").alias(_TEXT)]
    source = docs.select(*[F.col(f"`{c}`") for c in names], *[F.col(f"`{c}`").alias(f"{_TEXT}{c}") for c in using], *own)
    schema = StructType([*source.schema.fields[: len(names)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        _let_go(compute.__module__)
        out = to_arrow_schema(schema)
        for batch in (p for b in batches for p in (parts(b, at, group_bytes) if group_bytes else [b])):
            extra = [batch.column(len(names) + i).to_pylist() for i in range(len(using))]
            values = compute(texts(batch.column(at)), *extra)
            arrays = [pa.array(v, type=out.field(len(names) + i).type) for i, v in enumerate(values)]
            kept = [batch.column(i).cast(out.field(i).type) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*kept, *arrays], schema=pa.schema([pa.field(f.name, f.type) for f in out]))

    return source.mapInArrow(run, schema)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts(batch: pa.RecordBatch, column: int, size: int, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text and at most ``rows`` rows; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and (total + length > size or i - start == rows):
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += length
    yield batch.slice(start)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, nulls as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def groups(items: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items of about ``size`` bytes; a longer item stands alone."""
    start = total = 0
    for i, item in enumerate(items):
        if total and total + len(item) > size:
            yield start, i
            start, total = i, 0
        total += len(item)
    if start < len(items):
        yield start, len(items)
