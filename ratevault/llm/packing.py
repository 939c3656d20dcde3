"""Split documents into chunks of token ids and pack them into fixed-capacity sequences.

Packing is global across the corpus. Spark counts chunks by length, a plan is built from that
histogram, and each chunk is assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

import codecs
import json
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ratevault.llm.arrays import group_offsets, positions_in_group, utf8_bytes
from ratevault.llm.columns import pack_other_columns
from ratevault.llm.packing_plan import Layout, plan_packing
from ratevault.llm.tasks import (
    MEGABYTE,
    ArrowTransform,
    in_slices,
    make_sliced_udf_with_setup,
)
from ratevault.llm.token_cache import SLICE_BYTES, CachingEncoder
from ratevault.operators.skew import get_shuffle_partitions
from ratevault.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0

_CHUNKS_SCHEMA = "array<struct<piece:int,start:long,length:long,ids:binary>>"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than the capacity.
    A null or empty text yields one chunk containing ``eos_token_id``. Duplicate rows and null ids are
    chunked like any other row. Special token strings are encoded as ordinary text. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def make_chunker() -> ArrowTransform:
        encode = _make_encoder(tokenizer_broadcast.value)
        return lambda texts: _pieces(encode(texts), capacity, eos_token_id)

    chunks_udf = make_sliced_udf_with_setup(
        spark, _CHUNKS_SCHEMA, make_chunker, SLICE_BYTES
    )
    return docs.select("doc_id", inline(chunks_udf("text")))


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Bin-pack chunks into sequences, adding each row's ``sequence_id`` and ``offset`` within the sequence.

    Sequences are numbered from 0 and have no gaps. Rows of equal ``length`` are assigned by content
    hash, and each duplicate row gets its own slot. Rows whose length is null, below 1 or above the
    capacity get nulls. Existing columns with the output names are overwritten and other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    spark = chunks.sparkSession
    rows = chunks.select(
        col("length").cast("long"),
        pack_other_columns(chunks, "sequence_id", "offset").alias("row"),
    )
    rows = materialize(rows).withColumn("lot", xxhash64("row"))
    # Full-length chunks can make up most rows, so shard the ranking of each length to avoid skew.
    rows = rows.withColumn("shard", pmod("lot", lit(get_shuffle_partitions(spark))))
    shard_counts = materialize(
        rows.filter(col("length").between(1, capacity))
        .groupBy("length", "shard")
        .count()
    )

    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in shard_counts.groupBy("length").agg(F.sum("count")).collect():
        length_counts[length] = count
    # The plan is small enough to broadcast: a few layouts per length, each with under sqrt(2 * capacity) runs.
    slots = broadcast(
        spark.createDataFrame(
            list(_iter_slots(plan_packing(length_counts))), _SLOT_SCHEMA
        )
    )

    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("lot")) - 1
    )
    ranked = rows.join(
        shard_counts.select("length", "shard", shard_offset.alias("earlier")),
        ["length", "shard"],
        "left",
    )
    ranked = ranked.select("row", (col("earlier") + rank_in_shard).alias("rank"))
    assignments = ranked.join(
        slots,
        expr("row.length = length AND rank >= first_rank AND rank < end_rank"),
        "left",
    )
    return assignments.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
        "ids"
    )
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids,
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows, each mapping a chunk length and rank range to a run within a layout."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for runs, num_sequences in layouts:
        offset = 0
        for length, num_chunks in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + num_chunks * num_sequences, num_chunks, first_sequence, offset
            next_rank[length] += num_chunks * num_sequences
            offset += num_chunks * length
        first_sequence += num_sequences


def _make_encoder(tokenizer_json: str) -> ArrowTransform:
    """Build an encoder from texts to token ids, caching per word if the tokenizer encodes words independently."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    ):
        return CachingEncoder(
            partial(in_slices, partial(_tokenize_words, tokenizer), size=MEGABYTE)
        )
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_tokenize_texts, tokenizer)


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    # The byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
    alphabet = set(ByteLevel.alphabet())
    replacement_chars = map(chr, range(256, 512))
    byte_to_char = "".join(
        char if char in alphabet else next(replacement_chars)
        for char in map(chr, range(256))
    )
    mapped_words = (
        codecs.charmap_decode(word, "strict", byte_to_char)[0]
        for word in utf8_bytes(words)
    )
    return pa.array(
        [
            [token.id for token in tokens]
            for tokens in map(tokenizer.model.tokenize, mapped_words)
        ],
        _TOKEN_IDS_TYPE,
    )


def _tokenize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        _TOKEN_IDS_TYPE,
    )


def _pieces(token_ids: pa.ListArray, capacity: int, eos_token_id: int) -> pa.ListArray:
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    ids_with_eos = np.insert(
        token_ids.flatten().to_numpy(), group_offsets(doc_lengths - 1)[1:], eos_token_id
    ).astype("<u4")
    chunk_counts = -(-doc_lengths // capacity)
    chunk_index = positions_in_group(chunk_counts)
    end = (
        np.repeat(doc_lengths - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_index * capacity
    )
    length = np.minimum(end, capacity)
    byte_offsets = (group_offsets(length) * ids_with_eos.itemsize).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
    )
    fields = {
        "piece": chunk_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": binary_ids,
    }
    return pa.ListArray.from_arrays(
        group_offsets(chunk_counts),
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )
