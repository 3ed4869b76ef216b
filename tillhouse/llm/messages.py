"""Requests and responses between slabs and buckets, packed into shuffle rows as arrays of small records.

A slab sends one request to each bucket it has records for, and receives one response per record in the
same order. On a small corpus, messages are large and are compressed here. On a very large corpus they shrink
to single records, which are packed without per-record Python calls and rely on Spark's own compression.

A record present in every slab is a hot key: its bucket would receive it once per slab. Above a certain slab
count, groups of slabs therefore pre-aggregate their records at a relay, which queries the bucket for them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import pack_binary, run_start_mask, unpack_binary

MESSAGE_SCHEMA = "slab long, bucket long, message binary, is_compressed boolean"
_COMPRESSION_THRESHOLD_BYTES = 256


class RequestType(ABC):
    """Base class for requests whose duplicate records can be merged and processed once."""

    name: str
    record: np.dtype

    @abstractmethod
    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicates, returning the merged records and each input record's index into them."""

    @abstractmethod
    def answer(self, merged: np.ndarray) -> np.ndarray:
        """Compute the responses for all merged records in a bucket."""

    def share(
        self,
        responses: np.ndarray,
        records: np.ndarray,
        merged: np.ndarray,
        inverse: np.ndarray,
    ) -> np.ndarray:
        """Map the responses for the output of ``merge`` back to the original ``records``."""
        return responses[inverse]


def build_requests(slab: int, buckets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack a slab's records into one request per bucket. The records must be sorted by bucket."""
    starts = np.flatnonzero(run_start_mask(buckets))
    messages = _pack_messages(records, np.append(starts, len(records)))
    return pa.table(
        {"slab": np.full(len(starts), slab), "bucket": buckets[starts], **messages}
    )


def process_requests(
    messages: DataFrame, request_type: RequestType, num_relays: int
) -> DataFrame:
    """Return one response per request, keyed by the requesting slab."""

    def build_responses(
        requests: pa.Table, handler: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        requests = requests.sort_by("slab")
        data, offsets = _unpack_messages(requests)
        merged, inverse = request_type.merge(records := data.view(request_type.record))
        responses = request_type.share(
            handler(merged).reshape(len(merged), -1), records, merged, inverse
        )
        packed = _pack_messages(responses, offsets // records.itemsize)
        return pa.table(
            {"slab": requests["slab"], "bucket": requests["bucket"], **packed}
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged, _ = request_type.merge(
            _unpack_messages(requests.sort_by("slab"))[0].view(request_type.record)
        )
        return build_requests(
            requests["relay"][0].as_py(),
            np.full(len(merged), requests["bucket"][0].as_py()),
            merged,
        )

    def fan_out(requests: pa.Table, response: pa.Table) -> pa.Table:
        return build_responses(requests, lambda merged: _unpack_messages(response)[0])

    def process_buckets(df: DataFrame) -> DataFrame:
        return df.groupBy("bucket").applyInArrow(
            lambda group: build_responses(group, request_type.answer), MESSAGE_SCHEMA
        )

    def group_by_relay() -> GroupedData:
        return messages.withColumn("relay", F.col("slab") % num_relays).groupBy(
            "bucket", "relay"
        )

    if num_relays == 1:
        return process_buckets(messages).withColumn("topic", F.lit(request_type.name))
    replies = process_buckets(
        group_by_relay().applyInArrow(forward_requests, MESSAGE_SCHEMA)
    ).groupBy("bucket", "slab")
    return (
        group_by_relay()
        .cogroup(replies)
        .applyInArrow(fan_out, MESSAGE_SCHEMA)
        .withColumn("topic", F.lit(request_type.name))
    )


def unpack_responses(responses: pa.Table, request_type: RequestType) -> np.ndarray:
    """Return a slab's response bytes for one request type, in request order."""
    return _unpack_messages(
        responses.filter(pc.equal(responses["topic"], request_type.name)).sort_by(
            "bucket"
        )
    )[0]


def _pack_messages(records: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    offsets = offsets * records[:1].nbytes
    messages = pack_binary(np.frombuffer(records.tobytes(), np.uint8), offsets).cast(
        pa.binary()
    )
    should_compress = pa.array(np.diff(offsets) >= _COMPRESSION_THRESHOLD_BYTES)
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "message": _transform_masked(messages, should_compress, compress),
        "is_compressed": should_compress,
    }


def _unpack_messages(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    messages = table["message"].combine_chunks()
    is_compressed = table["is_compressed"].combine_chunks()
    return unpack_binary(
        _transform_masked(
            messages, is_compressed, zstandard.ZstdDecompressor().decompress
        )
    )


def _transform_masked(
    messages: pa.Array, mask: pa.Array, transform: Callable[[bytes], bytes]
) -> pa.Array:
    transformed = pa.array(
        map(transform, messages.filter(mask).to_pylist()), messages.type
    )
    return (
        pc.replace_with_mask(messages, mask, transformed)
        if len(transformed)
        else messages
    )
