"""Write packed sequences as binary shards in the order in which training reads them.

A keyed Feistel permutation gives every sequence a slot in ``0 .. N-1``: a
bijection that needs no sort and no table, and is the same in every run with the
same key.  Slots are divided into shards of equal size; a shard is one file of
records of fixed length, so record ``i`` starts at byte ``i * stride`` and a
reader can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.llm.packing import pack_documents


def feistel(values: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of ``0 .. size-1``, chosen by ``key``, applied to ``values``.

    The network permutes the next power of four; a result outside the range is
    fed in again until it falls inside (cycle-walking).
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = np.asarray(values, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for i in range(rounds):
            x = right + np.uint64((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % (1 << 64))
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(31))) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def fixed_sequences(pieces: DataFrame, capacity: int, pad_id: int, id_col: str) -> DataFrame:
    """``task, number, n_tokens, doc_ids, tokens``: one row for each packed sequence.

    ``tokens`` are unsigned 16-bit little-endian ids, filled up with ``pad_id``.
    The pieces of a sequence follow each other, so this needs no shuffle.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts = None, [], []
        done: list[tuple] = []

        def finish() -> None:
            if current is not None:
                tokens = np.frombuffer(b"".join(parts), "<u4")
                if tokens.max(initial=0) > 0xFFFF:
                    raise ValueError("token ids above 65535 do not fit 16 bits")
                record = np.full(capacity, pad_id, "<u2")
                record[: len(tokens)] = tokens
                done.append((current >> 32, current & 0xFFFFFFFF, len(tokens), ids, record.tobytes()))

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(id_kind), pa.binary()]
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["task", "number", "n_tokens", "doc_ids", "tokens"],
            )

        id_kind = pa.null()
        for batch in batches:
            id_kind = batch.column(1).type
            for sequence, key, piece in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True
            ):
                if sequence != current:
                    finish()
                    current, ids, parts = sequence, [], []
                ids.append(key)
                parts.append(piece.as_py())
            if done:
                yield rows()
                done.clear()
        finish()
        if done:
            yield rows()

    id_type = pieces.schema[id_col].dataType.simpleString()
    return pieces.select("sequence_id", id_col, "ids").mapInArrow(
        assemble, f"task long, number long, n_tokens long, doc_ids array<{id_type}>, tokens binary"
    )


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    key: int = 2024,
    capacity: int = 4096,
    pad_id: int = 0,
    shard_records: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise, pack, permute and write ``docs``; returns the index of what was written.

    ``folder`` must be new.  It gets ``sequences`` (the packed sequences before
    they are ordered) and ``shards/shard=K/``, each with one file whose records
    are ``capacity`` little-endian unsigned 16-bit ids and a line feed.

    The index has ``slot, shard, byte_offset, n_tokens, doc_ids``, a row for each
    sequence.  Null texts count as empty, repeated rows are written as often as
    they occur, null ids stay null in ``doc_ids``.  An empty table gives an
    empty index.  Only the two named columns are read.
    """
    spark = docs.sparkSession
    pieces = pack_documents(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col)
    stored = fixed_sequences(pieces, capacity, pad_id, id_col)
    stored.write.option("compression", "zstd").parquet(f"{folder}/sequences")
    sequences = spark.read.schema(stored.schema).parquet(f"{folder}/sequences")
    tasks = sequences.groupBy("task").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("task"))
    starts = tasks.select(F.col("task").alias("of"), (upto - F.col("n")).alias("start"))
    size = sequences.count()

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(feistel(number.to_numpy(), size, key))

    placed = (
        # One row of two numbers for each task that packed: a few MB for a million tasks.
        sequences.join(F.broadcast(starts), F.col("task") == F.col("of"))
        .withColumn("slot", slot_of(F.col("start") + F.col("number")))
        .withColumn("shard", F.floor(F.col("slot") / shard_records))
    )
    (
        placed.select("shard", "slot", F.col("tokens").cast("string").alias("record"))
        .repartitionByRange(max(1, -(-size // shard_records)), "shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
        .write.partitionBy("shard")
        .text(f"{folder}/shards")
    )
    stride = 2 * capacity + 1
    return placed.select(
        "slot", "shard", (F.col("slot") % shard_records * stride).alias("byte_offset"), "n_tokens", "doc_ids"
    )
