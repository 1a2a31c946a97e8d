"""Batch many small records into a few rows to reduce shuffle overhead.

A fingerprint takes four or eight bytes, but its Spark row takes several times that. Each task
therefore batches all records for a destination address into one row, a *message*, with ``address``,
``sender`` and binary payload columns that each hold an array.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData

from roomclime.llm.arrays import as_binary, run_bounds
from roomclime.llm.number_codes import decode_numbers, encoded
from roomclime.llm.tasks import split_into_batches, release_memory
from roomclime.llm.texts import Texts
from roomclime.session import SHUFFLE_PARTITIONS

# Approximate cap on groups per task. Tasks are added beyond the shuffle partition count to meet it.
_GROUPS_PER_TASK = 32


def message_schema(*payload_cols: str) -> str:
    """Return the DDL schema for messages with the given payload columns."""
    return ", ".join(
        ["address int", "sender long", *(f"{name} binary" for name in payload_cols)]
    )


def pack(addresses: np.ndarray, sender: int, **payloads: np.ndarray) -> pa.Table:
    """Pack records into one message per address, preserving their order within each message."""
    return _pack_messages(addresses, sender, payloads, as_binary)


def pack_numbers(
    addresses: np.ndarray, sender: int, **payloads: np.ndarray
) -> pa.Table:
    """Like :func:`pack`, but more compact for integers that are small or ascending per message."""
    return _pack_messages(addresses, sender, payloads, encoded).combine_chunks()


def unpack(messages: pa.Table, payload_col: str, dtype: DTypeLike) -> np.ndarray:
    """Return the records in a payload column, concatenated in message order."""
    return Texts.of(messages[payload_col]).data.view(dtype)


def unpack_numbers(messages: pa.Table, payload_col: str) -> np.ndarray:
    """Decode a payload column from :func:`pack_numbers` as uint64 values, skipping nulls."""
    return decode_numbers(messages[payload_col].drop_null())[0]


def reply_with_numbers(
    messages: pa.Table,
    payload_col: str,
    sender: int,
    **handlers: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Apply ``handlers`` to the decoded integers and build a reply per sender, in request order."""
    requests, counts = decode_numbers(messages[payload_col])
    requesters = np.repeat(messages["sender"].to_numpy(), counts)
    return pack_numbers(
        requesters,
        sender,
        **{name: handler(requests) for name, handler in handlers.items()},
    )


def unpack_senders(
    messages: pa.Table, payload_col: str, dtype: DTypeLike
) -> np.ndarray:
    """Return the sender of each record, aligned with the output of :func:`unpack`."""
    counts = (
        pc.binary_length(messages[payload_col]).to_numpy() // np.dtype(dtype).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), counts)


def group_evenly(df: DataFrame, key_col: str, n_groups: int) -> GroupedData:
    """Group by an integer ``key_col`` below ``n_groups``, spreading groups evenly across tasks.

    The groups are large and equally sized. Hash partitioning would cause skew, giving some task
    five times its share.
    """
    shuffle_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_tasks = max(min(n_groups, shuffle_partitions), n_groups // _GROUPS_PER_TASK)
    return df.repartitionById(n_tasks, key_col).groupBy(key_col)


def deliver(
    messages: DataFrame,
    n_addresses: int,
    handler: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each address and its messages, sorted by sender."""

    def process_group(key, group_messages):
        release_memory()
        return split_into_batches(
            handler(key[0].as_py(), group_messages.sort_by("sender"))
        )

    return group_evenly(messages, "address", n_addresses).applyInArrow(
        process_group, schema
    )


def _pack_messages(
    addresses: np.ndarray,
    sender: int,
    payloads: dict[str, np.ndarray],
    to_binary: Callable,
) -> pa.Table:
    if np.any(addresses[1:] < addresses[:-1]):
        order = np.argsort(addresses, kind="stable")
        addresses, payloads = addresses[order], {
            k: v[order] for k, v in payloads.items()
        }
    bounds = run_bounds(addresses)
    headers = {
        "address": addresses[bounds[:-1]].astype(np.int32),
        "sender": np.full(len(bounds) - 1, sender, np.int64),
    }
    return pa.table(
        headers | {name: to_binary(values, bounds) for name, values in payloads.items()}
    )
