"""Store a corpus as entropy-coded token ids, and read it back in parallel.

A token directory holds two Parquet tables, so Spark handles file commits and any file system works.

* `blocks` has one row per block of whole documents: their `doc_ids` and `lengths`, the rANS
  `checkpoint` and `stream`, the `frequencies` table shared with adjacent blocks (Parquet stores
  a repeated table once), a `stored_crc32` of those bytes and an `ids_crc32` of the decoded ids.
  `shard` numbers the files in `doc_id` order, and `offset` is the block's token offset in its shard.
* `shards` has one row per shard with the total token count of all preceding shards.

Null is treated as empty text, which is stored as just the end token id. Rows are not deduplicated.
Null document ids sort first, and ties are ordered by text. Empty input produces empty tables.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from atalaya.llm import rans
from atalaya.llm.batches import (
    as_binary,
    as_lists,
    broadcast_with_code,
    list_lengths,
    lengths_to_offsets,
    spans,
    text_spans,
)
from atalaya.llm.columns import doc_id, doc_text
from atalaya.llm.word_tokenizer import WordTokenizer

BLOCK_IDS = 1 << 19
BLOCKS_PER_TABLE = 4

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "frequencies": pa.binary(),
        "checkpoint": pa.binary(),
        "stream": pa.binary(),
        "stored_crc32": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new directory in ascending `doc_id` order."""
    spark = docs.sparkSession
    tokenizer = broadcast_with_code(
        spark, WordTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = {"shard": TaskContext.get().partitionId(), "offset": 0}
        for segment in _batch_into_segments(
            _tokenize(batches, tokenizer.value, end_id), BLOCKS_PER_TABLE * block_ids
        ):
            for block in _encode_segment(segment, block_ids):
                yield pa.RecordBatch.from_pylist([position | block], _BLOCK_SCHEMA)
                position["offset"] += block["n_ids"]

    texts = docs.select(doc_id(), doc_text().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # Disable compression, since entropy-coded bytes do not compress any further.
    sorted_texts.mapInArrow(
        encode_shard, from_arrow_schema(_BLOCK_SCHEMA)
    ).write.parquet(f"{path}/blocks", compression="none")
    totals = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    totals.selectExpr(
        "shard", "sum(n_ids) OVER (ORDER BY shard) - n_ids AS earlier"
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each stored document.

    `ids` is an integer array, or little-endian 32-bit integers as binary if `packed` is true. A checksum
    mismatch in any block fails the job.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_table = lru_cache(1)(rans.FrequencyTable.from_bytes)
        for block in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            _verify_checksum(block, "stored_crc32", _stored_crc32(block))
            ids = rans.decode(
                block["checkpoint"],
                block["stream"],
                block["n_ids"],
                load_table(block["frequencies"]),
            )
            _verify_checksum(block, "ids_crc32", zlib.crc32(ids))
            offsets = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "shard": np.full(len(block["lengths"]), block["shard"], np.int32),
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "offset": block["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (as_binary if packed else as_lists)(ids, offsets),
                }
            )

    schema = f"shard int, doc_id bigint, offset bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    # Small enough to broadcast: one short row per file.
    shards = broadcast(
        spark.read.schema("shard int, earlier bigint").parquet(f"{path}/shards")
    )
    documents = (
        _read_blocks(spark, path)
        .mapInArrow(decode_blocks, schema)
        .join(shards, "shard")
    )
    return documents.selectExpr(
        "doc_id", "earlier + offset AS start", "n_tokens", "ids"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: WordTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[start:end]
        for batch in batches
        for start, end in text_spans(batch["text"])
    ):
        ids = tokenizer(docs["text"])
        lengths = list_lengths(ids)
        terminated_ids = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "ids": as_lists(terminated_ids, lengths_to_offsets(lengths + 1)),
            }
        )


def _batch_into_segments(
    batches: Iterable[pa.RecordBatch], min_ids: int
) -> Iterator[pa.RecordBatch]:
    """Group tokenized documents into segments, each encoded with a single frequency table."""
    buffer = []
    for docs in batches:
        buffer.append(docs)
        if sum(len(batch["ids"].values) for batch in buffer) >= min_ids:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_segment(docs: pa.RecordBatch, block_ids: int) -> Iterator[dict]:
    table = rans.FrequencyTable.of(docs["ids"].flatten().to_numpy())
    lengths = list_lengths(docs["ids"])
    for start, end in spans(lengths, block_ids):
        ids = docs["ids"][start:end].flatten().to_numpy()
        checkpoint, stream = rans.encode(ids, table)
        block = {
            "n_ids": len(ids),
            "doc_ids": docs["doc_id"][start:end].to_pylist(),
            "lengths": lengths[start:end].tolist(),
            "frequencies": table.to_bytes(),
            "checkpoint": checkpoint,
            "stream": stream,
            "ids_crc32": zlib.crc32(ids.astype("<i4", copy=False)),
        }
        yield block | {"stored_crc32": _stored_crc32(block)}


def _stored_crc32(block: dict) -> int:
    metadata = np.array(
        [block["n_ids"], *block["lengths"], *(id_ or 0 for id_ in block["doc_ids"])],
        "<i8",
    )
    return zlib.crc32(
        b"".join([metadata, block["frequencies"], block["checkpoint"], block["stream"]])
    )


def _verify_checksum(block: dict, checksum_field: str, actual: int) -> None:
    if block[checksum_field] != actual:
        raise rans.CorruptBlockError(
            f"{checksum_field} differs in shard {block['shard']} at offset {block['offset']}"
        )
