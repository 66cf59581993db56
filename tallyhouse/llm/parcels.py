"""Pack many small records with the same grouping key into one Spark row, called a message.

One row per token costs about 40 bytes of shuffle; a compressed columnar layout costs about 5 per
token. Spark groups messages by ``address`` like any other rows, and the ``kind`` column lets one
group receive several message types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_equal_runs

MESSAGE_SCHEMA = "address long, records long, columns array<binary>, totals array<double>, kind string"

# Column types. A WORD is a newline-terminated byte string that contains no other newline.
# INTEGERS is a fixed-length integer array, whereas LIST is a variable-length one.
WORD = "word"
INTEGER = "integer"
INTEGERS = "integers"
LIST = "list"
REAL = "real"

Values = np.ndarray | pa.Array
Records = Mapping[str, Values]
MessageHandler = Callable[[int, pa.Table], Iterable[pa.Table]]


@dataclass(frozen=True)
class MessageType:
    """The name and schema (column name to type) of a table that is serialized into messages."""

    name: str
    columns: Mapping[str, str]

    def pack(
        self,
        addresses: np.ndarray | int,
        records: Records,
        totals: Sequence[float] = (),
    ) -> pa.Table:
        """Serialize records into one message per address, preserving their order.

        ``totals`` is stored as a plain array column, so Spark can read it directly.
        """
        addresses = np.broadcast_to(addresses, len(next(iter(records.values()))))
        sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        runs = list(iter_equal_runs(addresses[order]))
        compressor = zstandard.ZstdCompressor()
        compressed_columns = [
            list(
                map(compressor.compress, _serialize_column(records[name], order, runs))
            )
            for name in self.columns
        ]
        return pa.table(
            {
                "address": pa.array(
                    [addresses[order[run.start]] for run in runs], pa.int64()
                ),
                "records": pa.array([run.stop - run.start for run in runs], pa.int64()),
                "columns": pa.array(zip(*compressed_columns), pa.list_(pa.binary())),
                "totals": pa.array(
                    [list(map(float, totals))] * len(runs), pa.list_(pa.float64())
                ),
                "kind": pa.array([self.name] * len(runs), pa.string()),
            }
        )

    def among(self, messages: pa.Table) -> pa.Table:
        """Return the messages of this type."""
        return messages.filter(pc.equal(messages["kind"], self.name))

    def unpack(self, messages: pa.Table, *column_names: str) -> dict[str, Values]:
        """Deserialize the messages of this type into columns, only ``column_names`` if given."""
        matching = self.among(messages)
        decompressor = zstandard.ZstdDecompressor()
        record_counts = matching["records"].to_pylist()
        payloads = matching["columns"].to_pylist()
        return {
            name: _deserialize_column(
                [decompressor.decompress(payload[i]) for payload in payloads],
                record_counts,
                column_type,
            )
            for i, (name, column_type) in enumerate(self.columns.items())
            if name in column_names or not column_names
        }


def filter_by_type(messages: DataFrame, *message_types: MessageType) -> DataFrame:
    """Return the messages of the given types."""
    return messages.filter(
        F.col("kind").isin(*(message_type.name for message_type in message_types))
    )


def dispatch_messages(messages: DataFrame, handler: MessageHandler) -> DataFrame:
    """Group messages by address, call ``handler`` on each group, and return what it emits."""

    def handle_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.concat_tables(list(handler(key[0].as_py(), group)))

    return messages.groupBy("address").applyInArrow(handle_group, MESSAGE_SCHEMA)


def dispatch_cogrouped(
    messages: DataFrame, other_messages: DataFrame, handler: MessageHandler
) -> DataFrame:
    """Like ``dispatch_messages`` on the union, without reshuffling input partitioned by address."""

    def handle_cogroup(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        group = pa.concat_tables(table for table in (left, right) if len(table))
        return pa.concat_tables(list(handler(key[0].as_py(), group)))

    cogrouped = messages.groupBy("address").cogroup(other_messages.groupBy("address"))
    return cogrouped.applyInArrow(handle_cogroup, MESSAGE_SCHEMA)


def words_from_buffer(buffer: bytes) -> pa.Array:
    """Return a zero-copy array of the words in a buffer, each with its trailing newline."""
    ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord("\n")) + 1
    arrow_buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(buffer)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), arrow_buffers)


def take(records: Records, indices: np.ndarray) -> dict[str, Values]:
    """Select the rows at ``indices`` from every column."""
    return {
        name: (
            values.take(indices, axis=0)
            if isinstance(values, np.ndarray)
            else values.take(indices)
        )
        for name, values in records.items()
    }


def _serialize_column(
    values: Values, order: np.ndarray, runs: Sequence[slice]
) -> Iterable[bytes]:
    if isinstance(values, np.ndarray):
        numbers = values.take(order, axis=0)
        return (_byte_shuffle(numbers[run]) for run in runs)
    if isinstance(values, pa.LargeListArray):
        lists = values.take(order)
        lengths = lists.value_lengths().to_numpy()
        return (
            _byte_shuffle(np.append(lengths[run], lists[run].flatten())) for run in runs
        )
    _, offset_buffer, data_buffer = values.take(order).cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)
    return (data_buffer[offsets[run.start] : offsets[run.stop]] for run in runs)


def _byte_shuffle(numbers: np.ndarray) -> bytes:
    """Group bytes by significance, so that the zero high bytes of small numbers compress well."""
    # Flatten first: calling tobytes directly on a strided view is several times slower.
    return numbers.reshape(len(numbers), -1).view(np.uint8).T.flatten().tobytes()


def _deserialize_column(
    chunks: Sequence[bytes], record_counts: Sequence[int], column_type: str
) -> Values:
    if column_type == WORD:
        return words_from_buffer(b"".join(chunks))
    if column_type == LIST:
        # Each chunk stores its list lengths, followed by the flattened elements.
        value_counts = [len(chunk) // 8 for chunk in chunks]
        numbers = _deserialize_column(chunks, value_counts, INTEGER)
        is_length = np.zeros(sum(value_counts), bool)
        for start, count in zip(accumulate(value_counts, initial=0), record_counts):
            is_length[start : start + count] = True
        offsets = np.append(0, numbers[is_length].cumsum())
        return pa.LargeListArray.from_arrays(offsets, numbers[~is_length])
    byte_planes = [
        np.frombuffer(chunk, np.uint8).reshape(-1, count)
        for chunk, count in zip(chunks, record_counts)
    ]
    concatenated = (
        np.concatenate(byte_planes, axis=1)
        if byte_planes
        else np.zeros((8, 0), np.uint8)
    )
    numbers = np.ascontiguousarray(concatenated.T).view(
        np.float64 if column_type == REAL else np.int64
    )
    return numbers if column_type == INTEGERS else numbers.ravel()
