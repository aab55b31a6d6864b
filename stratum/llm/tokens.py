"""Token ids of documents, and documents from token ids.

The ids are those of the SentencePiece library for the given model, with begin
and end ids. NULL and empty texts get just these two. Texts are encoded whole,
batch by batch, without a shuffle; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructType

from stratum.llm.pieces import PieceEncoder

# Rows returned at once, so that a worker never holds the results of a whole Arrow batch.
ROWS_RETURNED = 256


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, so that its table of chunks is kept between tasks."""
    return PieceEncoder(model)


def _added(df: DataFrame, name: str, kind: BinaryType | StringType, value: Callable[[list], pa.Array]) -> DataFrame:
    """``df`` with one more column (replaced if present) computed batch by batch."""
    df = df.drop(name)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, len(batch), ROWS_RETURNED):
                part = batch.slice(start, ROWS_RETURNED)
                yield pa.RecordBatch.from_arrays([*part.columns, value(part)], [*part.schema.names, name])

    return df.mapInArrow(batches, StructType([*df.schema.fields]).add(name, kind))


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the ids of each text as little-endian unsigned 32-bit integers.

    The model file is read here and sent to the workers, who need no access to it.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encoded(batch: pa.RecordBatch) -> pa.Array:
        encode = _encoder(model.value).encode
        return pa.array((encode(x.as_py() or "") for x in batch[text_col]), pa.binary())

    return _added(docs, ids_col, BinaryType(), encoded)


def decode_documents(docs: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "decoded_text") -> DataFrame:
    """Add ``text_col``: the text that the ids stand for; NULL ids give an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decoded(batch: pa.RecordBatch) -> pa.Array:
        decode = _encoder(model.value).decode
        return pa.array((decode(x.as_py() or b"") for x in batch[ids_col]), pa.string())

    return _added(docs, text_col, StringType(), decoded)
