"""Split each batch into pieces at a row limit or a byte limit, whichever is reached first.

Each piece boundary depends on the previous one, so a naive implementation scans a whole batch in one task.
Instead, each batch is divided into chunks of consecutive rows. A piece has at most ``limits.rows`` rows, so
the first piece that starts in a chunk has only that many possible offsets. For each entry offset, every chunk
computes how many pieces start in it and the entry offset of the next chunk. A parallel prefix scan over these
transition tables gives each chunk's actual entry state, after which all chunks are split independently.

The state at a chunk boundary is encoded as one integer: ``pieces_started * limits.rows + offset``.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kinledger.functions.lsn import position_to_lsn
from kinledger.operators.changes.settings import BatchLimits
from kinledger.operators.frames import materialise_small_df, broadcast_if_small
from kinledger.operators.sequence import with_sequence_columns
from kinledger.sources.storage import materialize

FEWEST_CHUNK_ROWS = 2_048
MAX_STATES_PER_GROUP = 4_000_000
WIDEST_GROUP = 256

_CHUNK_KEY = ["batch_timestamp", "chunk"]
_EXITS_SCHEMA = "batch_timestamp timestamp_ntz, chunk bigint, exits array<bigint>"
_PIECES_SCHEMA = "batch_timestamp timestamp_ntz, piece_no bigint, row_count bigint, payload_bytes bigint, first bigint, last bigint"


def split_into_pieces(row_sizes: DataFrame, limits: BatchLimits) -> DataFrame:
    """Return one row per piece, given materialised rows of ``batch_timestamp``, ``position`` and ``payload_bytes``."""
    batches = materialise_small_df(
        row_sizes.groupBy("batch_timestamp").agg(
            lit(1).alias("piece_no"),
            count("*").alias("row_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    hits_row_limit = col("row_count") >= limits.rows
    hits_byte_limit = col("payload_bytes") >= limits.bytes
    pieces = batches.filter(~hits_row_limit & ~hits_byte_limit)
    large_batches = batches.filter(hits_row_limit | hits_byte_limit)
    if max_batch_rows := large_batches.agg(F.max("row_count")).first()[0]:
        rows = row_sizes.join(
            broadcast_if_small(large_batches.select("batch_timestamp")),
            "batch_timestamp",
        )
        pieces = pieces.unionByName(_split_batches(rows, limits, max_batch_rows))
    return pieces.select(
        "batch_timestamp",
        col("piece_no").cast("int"),
        "row_count",
        "payload_bytes",
        position_to_lsn(col("first")).alias("first_lsn"),
        position_to_lsn(col("last")).alias("end_lsn"),
        when(hits_row_limit, "rows")
        .when(hits_byte_limit, "bytes")
        .otherwise("time")
        .alias("closed_by"),
    )


def _split_batches(
    rows: DataFrame, limits: BatchLimits, max_batch_rows: int
) -> DataFrame:
    chunk_size = max(FEWEST_CHUNK_ROWS, 4 * limits.rows)
    numbered_rows = with_sequence_columns(
        rows, ["batch_timestamp"], ["position"], totals={"row_no": lit(1)}
    )
    chunk_index = expr(f"(row_no - 1) div {chunk_size}")
    # Chunks overlap because a chunk's last piece can extend into the first rows of the next chunk.
    in_overlap = (chunk_index > 0) & ((col("row_no") - 1) % chunk_size < limits.rows)
    chunk = explode(sequence(chunk_index - in_overlap.cast("int"), chunk_index)).alias(
        "chunk"
    )
    chunks = materialize(
        numbered_rows.select("batch_timestamp", chunk, "position", "payload_bytes")
    )

    exit_states = chunks.groupBy(_CHUNK_KEY).applyInArrow(
        lambda table: _compute_exit_states(table, limits, chunk_size), _EXITS_SCHEMA
    )
    chunks_with_state = chunks.join(
        _compute_entry_states(
            exit_states, limits.rows, ceil(max_batch_rows / chunk_size)
        ),
        _CHUNK_KEY,
    )
    return chunks_with_state.groupBy(_CHUNK_KEY).applyInArrow(
        lambda table: _split_chunk(table, limits, chunk_size), _PIECES_SCHEMA
    )


def _compute_entry_states(
    exit_states: DataFrame, offset_count: int, chunk_count: int
) -> DataFrame:
    """Compute each chunk's ``entry`` state recursively, treating a group of chunks as one chunk at the next level."""
    group_size = min(WIDEST_GROUP, max(2, MAX_STATES_PER_GROUP // offset_count))

    def apply_transition(state: Column, transitions: Column) -> Column:
        return (
            state
            - state % offset_count
            + get(transitions, (state % offset_count).cast("int"))
        )

    groups = (
        exit_states.groupBy(
            "batch_timestamp", expr(f"chunk div {group_size}").alias("group")
        )
        .agg(
            sort_array(collect_list(struct("chunk", "exits")))["exits"].alias("tables")
        )
        .withColumnRenamed("group", "chunk")
    )
    if chunk_count <= group_size:
        groups = groups.withColumn("entry", lit(0).cast("bigint"))
    else:
        groups = materialize(groups)
        group_exit_states = transform(
            get("tables", 0),
            lambda _, offset: aggregate(
                "tables", offset.cast("bigint"), apply_transition
            ),
        )
        parent_chunks = groups.select(*_CHUNK_KEY, group_exit_states.alias("exits"))
        groups = groups.join(
            _compute_entry_states(
                parent_chunks, offset_count, ceil(chunk_count / group_size)
            ),
            _CHUNK_KEY,
        )

    states = aggregate(
        "tables",
        array("entry"),
        lambda acc, transitions: array_append(
            acc, apply_transition(element_at(acc, -1), transitions)
        ),
    )
    entry_states = groups.select(
        *_CHUNK_KEY,
        posexplode(F.slice(states, 1, size("tables"))).alias("index", "entry"),
    )
    return entry_states.select(
        "batch_timestamp",
        (col("chunk") * group_size + col("index")).alias("chunk"),
        "entry",
    )


def _compute_exit_states(
    chunk: pa.Table, limits: BatchLimits, chunk_size: int
) -> pa.Table:
    """Compute a chunk's exit state for each possible entry offset, using pointer doubling."""
    _, _, piece_ends = _find_piece_ends(chunk, limits, chunk_size)
    row_count = len(piece_ends)
    offset_count = min(len(piece_ends), limits.rows)
    next_start = np.concatenate([piece_ends, np.arange(row_count, len(chunk) + 1)])
    piece_counts = (np.arange(len(next_start)) < row_count).astype(np.int64)
    while (next_start[:offset_count] < row_count).any():
        piece_counts = piece_counts + piece_counts[next_start]
        next_start = next_start[next_start]
    exit_states = (
        piece_counts[:offset_count] * limits.rows
        + next_start[:offset_count]
        - row_count
    )
    return (
        chunk.select(_CHUNK_KEY)
        .slice(0, 1)
        .append_column("exits", pa.array([exit_states]))
    )


def _split_chunk(chunk: pa.Table, limits: BatchLimits, chunk_size: int) -> pa.Table:
    """Return the pieces that start in a chunk."""
    positions, byte_offsets, piece_ends = _find_piece_ends(chunk, limits, chunk_size)
    prior_piece_count, entry_offset = divmod(chunk["entry"][0].as_py(), limits.rows)
    boundaries = [entry_offset]
    while boundaries[-1] < len(piece_ends):
        boundaries.append(piece_ends[boundaries[-1]])
    starts = np.array(boundaries[:-1], dtype=np.int64)
    stops = np.array(boundaries[1:], dtype=np.int64)
    return pa.table(
        {
            "batch_timestamp": pa.repeat(chunk["batch_timestamp"][0], len(starts)),
            "piece_no": prior_piece_count + 1 + np.arange(len(starts)),
            "row_count": stops - starts,
            "payload_bytes": byte_offsets[stops] - byte_offsets[starts],
            "first": positions[starts],
            "last": positions[stops - 1],
        }
    )


def _find_piece_ends(
    chunk: pa.Table, limits: BatchLimits, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted positions, their byte offsets, and the exclusive end of a piece starting at each non-overlap row."""
    chunk = chunk.sort_by("position")
    byte_offsets = np.concatenate([[0], np.cumsum(chunk["payload_bytes"].to_numpy())])
    starts = np.arange(min(len(chunk), chunk_size))
    byte_limit_ends = np.searchsorted(byte_offsets, byte_offsets[starts] + limits.bytes)
    piece_ends = np.minimum(
        np.minimum(byte_limit_ends, starts + limits.rows), len(chunk)
    )
    return chunk["position"].to_numpy(), byte_offsets, piece_ends
