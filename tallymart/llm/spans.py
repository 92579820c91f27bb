"""Removal of byte spans from text columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallymart.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    merge_intervals,
)
from tallymart.llm.corpus import make_text_udf

SPAN_REMOVAL_TYPE = (
    "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
)


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Return a struct of the remaining bytes (``kept``) and the merged spans (``removed``).

    ``spans`` is null or an array of structs with ``start`` and exclusive ``end``, in any order.
    """
    return make_text_udf(_cut, SPAN_REMOVAL_TYPE)(text, spans)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Leave a one-byte gap between texts so that spans from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_intervals(
        *(
            spans.flatten().field(name).to_numpy() + padded_offsets[text_idx]
            for name in ("start", "end")
        )
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(span_offsets))

    boundaries = np.column_stack([starts - text_idx, ends - text_idx]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept = binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    removed = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_idx], ends - padded_offsets[text_idx]],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [kept, list_array(removed, span_offsets)], ["kept", "removed"]
    )
