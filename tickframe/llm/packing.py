"""Pack tokenised documents into training sequences while keeping splits and padding low.

Pieces of equal length are interchangeable, so only the length histogram (at most ``capacity`` entries) is
collected to the driver for planning (see ``packing_plan``). Spark then numbers the pieces of each length and
joins them to the planned placements for that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tickframe.frames import aggregate, derive, project
from tickframe.llm.batches import to_binary_array, slice_batches
from tickframe.llm.byte_bpe import get_cached_tokenizer
from tickframe.llm.columns import unpack_struct
from tickframe.llm.packing_plan import SequenceGroup, plan_sequences
from tickframe.llm.word_cache import broadcast_tokenizer
from tickframe.session import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum number of shards used to number the pieces of a single length.
_MAX_SHARDS = 1 << 16


def tokenise_into_pieces(
    documents: DataFrame,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. Null or empty text yields
    just the EOS token. Duplicate rows and rows with a null id are kept; other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_cached_tokenizer(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            row_indices = np.repeat(
                np.arange(len(doc_lengths)), -(-doc_lengths // capacity)
            )
            piece_indices = np.arange(len(row_indices)) - row_indices.searchsorted(
                row_indices
            )
            ends = (
                (doc_lengths[row_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids, 4 * np.concatenate([[0], lengths.cumsum()])
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select("doc_id", "text")
    piece_schema = StructType.fromDDL(
        "piece INT, start BIGINT, length BIGINT, ids BINARY"
    )
    return texts.mapInArrow(
        tokenise_batches, StructType([texts.schema["doc_id"], *piece_schema])
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    num_groups: int = 256,
    small_ratio: float = 0.25,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each piece (``doc_id``, ``piece``, ``length``).

    All rows and columns are kept; existing ``sequence_id`` and ``offset`` columns are overwritten. Lengths above
    ``small_ratio * capacity`` are rounded into ``num_groups`` sizes. Sequences have no gaps and hold at most
    ``capacity`` tokens. Placement is deterministic regardless of partitioning, and each duplicate row gets its own
    slot. Empty input returns an empty DataFrame.
    """
    rows = materialize(project(pieces, "length", row="struct(*)"))
    validated = derive(
        rows, length=f"if(length BETWEEN 1 AND {capacity}, length, NULL)"
    )
    histogram = dict(validated.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(
            plan_sequences(histogram, capacity, num_groups, small_ratio)
        )
    )
    numbered = _number_pieces_by_length(rows, histogram, capacity)
    matched = numbered.join(broadcast(placements), "length").where(
        "number >= first AND number < end"
    )
    return unpack_struct(
        matched,
        "row",
        sequence_id="first_sequence + (number - first) DIV times",
        offset="first_offset + (number - first) % times * length",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    return project(
        grouped,
        "sequence_id",
        ids="aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        lengths="parts.length",
    )


def _build_placement_table(plan: list[SequenceGroup]) -> pa.Table:
    """Build a lookup table mapping each length's piece numbers to sequences and offsets.

    Each row places the pieces numbered ``[first, end)``, with ``times`` pieces per sequence. The plan has only a few
    sequence groups per distinct length, so the table size is bounded by the capacity alone.
    """
    placements = []
    assigned_counts = {}
    first_sequence = 0
    for length_counts, num_sequences in plan:
        offset = 0
        for length, per_sequence in sorted(length_counts.items(), reverse=True):
            first = assigned_counts.get(length, 0)
            assigned_counts[length] = first + per_sequence * num_sequences
            placements.append(
                (
                    length,
                    first,
                    assigned_counts[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    columns = ["length", "first", "end", "times", "first_sequence", "first_offset"]
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(columns)).T), columns
    )


def _number_pieces_by_length(
    df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign zero-based row numbers per length, sharding frequent lengths to avoid skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = sum(histogram.values()) // min(8 * num_partitions, _MAX_SHARDS) + 1
    shard_counts = ", ".join(
        str(histogram.get(length, 0) // rows_per_shard + 1)
        for length in range(capacity + 1)
    )
    sharded = derive(
        df,
        shard=f"pmod(xxhash64(row.doc_id, row.piece), array({shard_counts})[int(length)])",
    )
    sizes = aggregate(sharded, ["length", "shard"], pieces="count(*)")
    offsets = derive(
        sizes, earlier="sum(pieces) OVER (PARTITION BY length ORDER BY shard) - pieces"
    ).drop("pieces")
    # The offsets are safe to broadcast: one row per distinct length, plus at most _MAX_SHARDS more.
    row_number = (
        "row_number() OVER (PARTITION BY length, shard ORDER BY row.doc_id, row.piece)"
    )
    return derive(
        sharded.join(broadcast(offsets), ["length", "shard"]),
        number=f"earlier + {row_number} - 1",
    )
