"""Serialize blocks of rows into single binary values, so Spark can store and join them without per-row copies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def pack_batches(
    batches: Iterable[pa.RecordBatch],
    rows: int,
    prepare: Callable[[pa.Table], pa.Table] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition, in order, into one ``pack`` value per ``rows`` rows, plus one for any remainder."""
    buffered = []
    prepare = prepare or (lambda table: table)
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= rows:
            yield _serialize_rows(prepare(table[:rows]))
            table = table[rows:]
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield _serialize_rows(prepare(pa.Table.from_batches(buffered)))


def on_pack_pairs(
    batches: Iterable[pa.RecordBatch], kernel: Callable[[pa.Table, pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Deserialize the two packs in each row and apply ``kernel`` to them."""
    for batch in batches:
        for pair in zip(*batch.columns):
            yield from kernel(
                *(pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in pair)
            ).to_batches()


def _serialize_rows(rows: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows.combine_chunks())
    return pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})
