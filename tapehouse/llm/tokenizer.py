"""Encode and decode a corpus with a SentencePiece model. All transformations are narrow, so there is no shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import MissingInput
from tapehouse.llm.batches import iter_text_slices
from tapehouse.llm.corpus import to_utf8_bytes
from tapehouse.llm.piece_model import PieceModel, parse_model

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20


class Tokenizer:
    """Tokenizer whose model is read on the driver and broadcast. Defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    Token ids match the SentencePiece library's, without BOS and EOS tokens. There is one exception: if the model does
    not normalize text, a literal "▁" is encoded as bytes rather than as a space, so that decoding is lossless.
    Ties between unigram model paths are broken in favor of the longer final piece.
    """

    def __init__(
        self, spark: SparkSession, model_file: str | Path | None = None
    ) -> None:
        if model_file is None and "TOKENIZER_DIR" not in os.environ:
            raise MissingInput("Name a SentencePiece model file, or set TOKENIZER_DIR.")
        path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to be a SentencePiece model.")
        serialized = path.read_bytes()
        parse_model(serialized)
        self._serialized = spark.sparkContext.broadcast(serialized)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _get_cached_model(self._serialized.value).encode(texts)

        return encode(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. A null array gives an empty string, and a null or invalid id gives the unknown token."""

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_cached_model(self._serialized.value).decode(id_lists)

        return decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row, returning `doc_id`, `n_tokens`, `token_ids`, `decoded` and a `lossless` flag.

        Null text is treated as empty, and long text is not truncated. Document ids may be null or duplicated, duplicate
        rows are preserved, other columns are ignored, and empty input gives empty output.
        """

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[text_slice]
                for batch in batches
                for text_slice in iter_text_slices(batch["text"])
            ):
                model = _get_cached_model(self._serialized.value)
                ids = model.encode(chunk["text"])
                decoded = model.decode(ids)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "token_ids": ids,
                        "decoded": decoded,
                        "lossless": pc.equal(
                            decoded.cast(chunk["text"].type), chunk["text"]
                        ),
                    }
                )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, n_tokens long, token_ids array<int>, decoded string, lossless boolean"
        return docs.select("doc_id", to_utf8_bytes().alias("text")).mapInArrow(
            encode_and_decode, schema
        )


@lru_cache(maxsize=1)
def _get_cached_model(serialized: bytes) -> PieceModel:
    """Cache one model per worker process, so that tasks reuse its automaton and word cache."""
    return PieceModel(serialized)
