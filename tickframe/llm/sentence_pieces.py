"""SentencePiece encoding and decoding. Large documents are encoded across many tasks using a max-plus scan.

1. Split each large document into chunks, ignoring word boundaries.
2. Compute each chunk's transfer matrix between the states at its two boundaries (see ``piece_lattice``).
3. Combine each document's small matrices associatively to resolve the state at every boundary.
4. Backtrace each chunk independently between its entry and exit states.

A single-chunk document has no internal boundaries, so it needs only the last step.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tickframe.frames import aggregate, derive
from tickframe.llm.batches import flatten_bytes, slice_batches
from tickframe.llm.columns import unpack_struct
from tickframe.llm.piece_lattice import (
    SPACE_MARK,
    Chunk,
    PieceLattice,
    find_best_path_states,
)
from tickframe.llm.word_cache import broadcast_tokenizer
from tickframe.session import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_KEYS = ["document", "chunk"]


def encode_pieces(
    documents: DataFrame, model_file: str = DEFAULT_MODEL, chunk_chars: int = 16_384
) -> DataFrame:
    """Encode ``text`` with a BPE or unigram model, replacing it with ``ids`` and ``n_chunks`` columns.

    The ids match SentencePiece's output for the full text regardless of ``chunk_chars``, with two exceptions: ties
    between unigram segmentations may be broken differently, and a model without byte fallback may emit several
    unknown ids for one run of unknown characters.

    All rows, including duplicates, and all other columns are kept; existing ``ids`` or ``n_chunks`` are overwritten.
    Null text yields null ids and empty text yields an empty array. Empty input returns an empty DataFrame.
    """
    model = broadcast_tokenizer(documents.sparkSession, model_file)
    passthrough = (
        struct("*")
        .withField("ids", lit(0))
        .withField("n_chunks", lit(1))
        .dropFields("text")
    )
    df = documents.select(passthrough.alias("carried"), "text")
    is_large = f"coalesce(length(text) > {chunk_chars}, false)"
    encoded_small = derive(
        _encode_whole_documents(df.where(f"NOT {is_large}"), model), n_chunks="1"
    )

    chunks = materialize(_split_into_chunks(df.where(is_large), model, chunk_chars))
    encoded_chunks = _backtrace_chunks(
        chunks.join(
            _resolve_boundary_states(_compute_transfer_matrices(chunks, model)),
            _CHUNK_KEYS,
        ),
        model,
    )
    encoded_large = aggregate(
        encoded_chunks,
        ["document"],
        carried="first(carried, true)",
        ids="flatten(sort_array(collect_list(struct(chunk, ids))).ids)",
        n_chunks="int(count(*))",
    )
    return unpack_struct(
        encoded_small.unionByName(encoded_large.drop("document")),
        "carried",
        ids="ids",
        n_chunks="n_chunks",
    )


def decode_pieces(
    encoded: DataFrame, model_file: str = DEFAULT_MODEL, column: str = "text"
) -> DataFrame:
    """Decode ``ids`` with SentencePiece into ``column``, overwriting it if it exists.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary id. With byte fallback and no
    character mapping, any text round-trips exactly, except that the whitespace marker U+2581 decodes to a space.
    """
    model = broadcast_tokenizer(encoded.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model.value)
        for id_lists in batches:
            yield pa.array(
                [decoder.text_of(ids.values) for ids in id_lists], pa.string()
            )

    return encoded.withColumn(column, arrow_udf(decode_batches, "string")("ids"))


def _encode_whole_documents(df: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lattice, batch in _iter_batches_with_lattice(batches, model):
            texts = [
                text and lattice.normalise(text) for text in batch["text"].to_pylist()
            ]
            yield batch.select(["carried"]).append_column(
                "ids", _encode_to_id_lists(lattice, texts)
            )

    return df.mapInArrow(encode_batches, _build_output_schema(df, "ids ARRAY<INT>"))


def _split_into_chunks(
    df: DataFrame, model: Broadcast[bytes], chunk_chars: int
) -> DataFrame:
    """Return one row per chunk. Only each document's first chunk keeps the passthrough columns."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lattice, batch in _iter_batches_with_lattice(batches, model):
            doc_chunks = (
                lattice.split(lattice.normalise(text), chunk_chars)
                for text in batch["text"].to_pylist()
            )
            chunk_lists = pa.array(
                [[chunk._asdict() for chunk in chunks] for chunks in doc_chunks],
                pa.list_(chunk_type),
            )
            yield batch.select(["carried"]).append_column("chunks", chunk_lists)

    chunk_type = pa.struct(
        {"text": pa.string(), "left": pa.int32(), "right": pa.int32()}
    )
    chunked = df.mapInArrow(
        split_documents,
        _build_output_schema(
            df, "chunks ARRAY<STRUCT<text STRING, left INT, right INT>>"
        ),
    )
    numbered = derive(chunked, document="monotonically_increasing_id()")
    chunks = numbered.selectExpr(
        "carried", "document", "posexplode(chunks) AS (chunk, cut)"
    )
    return chunks.selectExpr(
        "if(chunk = 0, carried, NULL) AS carried", *_CHUNK_KEYS, "cut.*"
    )


def _compute_transfer_matrices(chunks: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lattice, batch in _iter_batches_with_lattice(batches, model):
            matrices = [
                lattice.transfer_matrix(chunk).tolist()
                for chunk in _batch_to_chunks(batch)
            ]
            yield batch.select(_CHUNK_KEYS).append_column("matrix", pa.array(matrices))

    return chunks.drop("carried").mapInArrow(
        compute_matrices, "document BIGINT, chunk INT, matrix ARRAY<ARRAY<DOUBLE>>"
    )


def _resolve_boundary_states(matrices: DataFrame) -> DataFrame:
    """Return each chunk's ``entry`` and ``exit`` state. Only the matrices are grouped by document, not the text."""

    def resolve_states(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("chunk")
        states = find_best_path_states(
            [np.array(matrix) for matrix in ordered["matrix"].to_pylist()]
        )
        return (
            ordered.select(_CHUNK_KEYS)
            .append_column("entry", [states[:-1]])
            .append_column("exit", [states[1:]])
        )

    return matrices.groupBy("document").applyInArrow(
        resolve_states, "document BIGINT, chunk INT, entry BIGINT, exit BIGINT"
    )


def _backtrace_chunks(chunks: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lattice, batch in _iter_batches_with_lattice(batches, model):
            entries = batch["entry"].to_pylist()
            exits = batch["exit"].to_pylist()
            texts = list(map(lattice.own_text, _batch_to_chunks(batch), entries, exits))
            yield batch.select(["carried", *_CHUNK_KEYS]).append_column(
                "ids", _encode_to_id_lists(lattice, texts)
            )

    return chunks.mapInArrow(
        backtrace,
        _build_output_schema(chunks, "document BIGINT, chunk INT, ids ARRAY<INT>"),
    )


def _iter_batches_with_lattice(
    batches: Iterator[pa.RecordBatch], model: Broadcast[bytes]
) -> Iterator[tuple[PieceLattice, pa.RecordBatch]]:
    """Yield (lattice, batch slice) pairs. The lattice is built lazily, once per task, so empty partitions skip it."""
    lattice = None
    for batch in slice_batches(batches):
        lattice = lattice or PieceLattice(model.value)
        yield lattice, batch


def _build_output_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [df.schema["carried"], *StructType.fromDDL(extra_fields_ddl)]
    ).toNullable()


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return [Chunk(**row) for row in batch.select(Chunk._fields).to_pylist()]


def _encode_to_id_lists(
    lattice: PieceLattice, normalised_texts: list[str | None]
) -> pa.Array:
    texts = pa.array(normalised_texts, pa.large_string())
    ids, offsets = lattice.words.encode(texts)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), ids, mask=pc.is_null(texts)
    )


class _Decoder:
    """Decodes with an id-to-bytes lookup table, falling back to SentencePiece for the rare rows it cannot handle."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._surfaces = pa.array(
            map(self._surface, range(self._model.get_piece_size())), pa.large_binary()
        )

    def text_of(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        try:
            data, offsets = flatten_bytes(self._surfaces.take(ids))
        except pa.ArrowIndexError:
            return None
        # Decode the first piece separately to strip the leading space added during encoding.
        if prefix := self._model.decode(ids[:1].to_pylist()):
            with contextlib.suppress(UnicodeDecodeError):
                return prefix + data[offsets[1] :].tobytes().decode()
        return self._model.decode(ids.to_pylist()) if len(ids) else ""

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()
