"""Write a corpus as compressed token ids and read it back.

``<location>/blocks`` holds one file per shard, a range of document ids. Each row is one binary
``range_coder`` block with the ids and lengths of the complete documents it contains. The files are
uncompressed Parquet, so Spark commits them atomically and can split them for reading on any store.
``<location>/shards``, written last, records the global token offset of each shard.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthspark.llm.batches import Batches, slice_by_bytes
from healthspark.llm.expressions import text_or_empty
from healthspark.llm.range_coder import decode_block, encode_block
from healthspark.llm.tokenizing import TextEncoder

TEXT_BYTES_PER_BLOCK = 6 << 20

_BLOCKS_SCHEMA = "shard int, start_in_shard long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Blocks are large and already compressed. Small row groups bound reader memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_token_id: int,
    by_word: bool = False,
    text_bytes_per_block: int = TEXT_BYTES_PER_BLOCK,
) -> None:
    """Write each document's token ids and ``eos_token_id`` to a new directory, sorted by ``doc_id``.

    Null or empty text produces only the EOS token. Null ids sort last. Rows with duplicate ids are
    all written, ordered by text hash. A very long text produces a larger block and is never split.
    Other columns are ignored. ``tokenizer_path`` only needs to exist on the driver; see
    ``TextEncoder`` for ``by_word``. The write fails if the output already exists.
    An empty input produces an output with no blocks, which reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_partition(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["json"], by_word
            )
        start = 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], text_bytes_per_block):
                token_ids, end_offsets = tokenizer_bc.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start_in_shard": [start],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(end_offsets)], batch["doc_id"][row_slice]
                        ),
                        "lengths": [np.diff(end_offsets, prepend=0) + 1],
                        "block": [
                            encode_block(
                                np.insert(token_ids, end_offsets, eos_token_id)
                            )
                        ],
                    }
                )
                start += len(token_ids) + len(end_offsets)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"shard": F.spark_partition_id(), "text": F.make_valid_utf8("text")}
        )
        .mapInArrow(encode_partition, _BLOCKS_SCHEMA)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{location}/blocks")
    )
    block_token_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_sizes = (
        _blocks(spark, location)
        .groupBy("shard")
        .agg(F.sum(block_token_count).alias("n_tokens"))
    )
    # One row per write task, so this unpartitioned window and the broadcast on read stay small.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(
        f"{location}/shards"
    )


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) for each document.

    ``start`` is the document's global token offset. A corrupt block fails the read.
    """

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                offsets = np.cumsum(np.append(0, lengths.values))
                buffers = [
                    None,
                    *map(pa.py_buffer, (4 * offsets, decode_block(block.as_py()))),
                ]
                token_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": token_ids.cast(pa.binary()),
                    }
                )

    shards = F.broadcast(spark.read.parquet(f"{location}/shards"))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    blocks = _blocks(spark, location).join(shards, "shard")
    return blocks.select(start, "doc_ids", "lengths", "block").mapInArrow(
        decode_partition, _DOCUMENTS_SCHEMA
    )


def _blocks(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{location}/blocks")
