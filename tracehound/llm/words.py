"""Word rules and the text scan shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PART_BYTES = 8 << 20

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


#: Bytes of UTF-8 text to lower-case words: digits, letters and all non-ASCII characters stay,
#: A-Z become a-z, everything else separates.
PLAIN_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
    for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The lower-case words of a text without its punctuation."""
    return text.translate(PLAIN_WORDS).split()


def text_parts(batches: Iterable[pa.RecordBatch], part_bytes: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows and their texts in UTF-8 (null: empty), in parts of about ``part_bytes`` or one longer text."""
    for batch in batches:
        column = batch.column("text").cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + part_bytes)))
            yield batch.slice(at, to - at), [t or b"" for t in column.slice(at, to - at).to_pylist()]
            at = to


def scan_texts(documents: DataFrame, scan: Callable[[list[bytes]], list], fields: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` and what ``scan`` makes of their texts.

    ``scan`` gets the UTF-8 texts of some rows (null: empty) and returns one sequence of
    values for each of ``fields``. Texts reach it in bounded parts, whatever the number of
    rows in an Arrow batch.
    """
    rows = documents.select(*keep, *([] if "text" in keep else ["text"]))
    added = StructType.fromDDL(fields)
    schema = StructType([rows.schema[c] for c in keep] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        for part, texts in text_parts(batches):
            made = scan(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in keep] + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                names=schema.names)

    return rows.mapInArrow(run, schema)


def hashed_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by the hash of ``column``; all of them if there are fewer."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
