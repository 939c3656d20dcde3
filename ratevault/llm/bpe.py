"""Byte-level BPE in SQL: each Spark task runs a recursive query in an in-process DuckDB database.

A word starts as one row per byte. Each iteration joins adjacent token pairs with the merge table and
merges the word's leftmost lowest-rank pair, until no pair is in the vocabulary. Decoding joins token IDs
with the vocabulary and concatenates their bytes in order. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ratevault.llm.arrays import group_indices, positions_in_group, utf8_bytes
from ratevault.llm.columns import add_struct_fields
from ratevault.llm.tasks import (
    MEGABYTE,
    ColumnFunction,
    in_slices,
    make_sliced_udf_with_setup,
)
from ratevault.llm.token_cache import SLICE_BYTES, CachingEncoder

# The query scans all of a word's rows for every merge, so its cost is quadratic in the word length.
MAX_SQL_WORD_LENGTH = 256

# Each row holds a token spanning bytes start to stop of its word, the next token and the rank of that pair.
# A pair's rank, start and end are packed into one integer, so the minimum identifies the next pair to merge.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_stop, next_id, final, rank) AS (
    SELECT word, start, start + 1, id, start + 2, next_id, false, rank
    FROM word_bytes
    LEFT JOIN merges ON pair = id * 4294967296 + next_id
    UNION ALL
    (
        WITH least AS (
            SELECT word, min(rank * 4294967296 + start * 65536 + next_stop) AS packed
            FROM tokens
            WHERE rank IS NOT NULL
            GROUP BY word
        ),
        chosen(word, merged, low, high) AS (
            SELECT word, (packed >> 32)::INT, (packed >> 16 & 65535)::INT, (packed & 65535)::INT FROM least
        ),
        contracted(word, start, stop, id, next_stop, next_id, final) AS (
            SELECT word, if(stop = high, low, start), stop, if(stop = high, merged, id),
                   if(stop = low, high, next_stop), if(stop = low, merged, next_id), merged IS NULL
            FROM tokens
            LEFT JOIN chosen USING (word)
            WHERE NOT final AND start IS DISTINCT FROM low
        )
        SELECT contracted.*, rank FROM contracted LEFT JOIN merges ON pair = id * 4294967296 + next_id
    )
)
SELECT word, id FROM tokens WHERE final ORDER BY word, start
"""

DECODE_IDS_SQL = """
SELECT text, count(*) AS known_ids, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM text_ids
JOIN vocabulary USING (id)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank per line. The rank is also the token ID."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks some of the 256 bytes"
        )
    return ranks


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation or special tokens.

    Null and empty texts produce no tokens. Rank ties merge the leftmost pair first, and duplicate rows get
    identical IDs. An existing ``ids`` column is replaced; other columns are preserved. Empty input returns no rows.
    """
    return docs.withColumn(
        "ids",
        _make_codec_udf(docs.sparkSession, ranks, BpeCodec.encode, "array<int>")(
            "text"
        ),
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column: empty if there are no IDs, null if any is null or unknown."""
    return encoded_df.withColumn(
        "decoded",
        _make_codec_udf(encoded_df.sparkSession, ranks, BpeCodec.decode, "binary")(
            "ids"
        ),
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single Python UDF."""
    round_trip_udf = _make_codec_udf(
        docs.sparkSession,
        ranks,
        BpeCodec.round_trip,
        "struct<ids:array<int>,decoded:binary>",
    )
    return add_struct_fields(docs, round_trip_udf("text"))


class BpeCodec:
    """BPE encoder and decoder backed by DuckDB tables of the vocabulary and all valid token merges."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._encode_texts = CachingEncoder(
            partial(in_slices, self._encode_words, size=SLICE_BYTES)
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = {
            (ranks[token[:split]] << 32) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._store(
            "merges",
            pair=pa.array(merges, pa.int64()),
            rank=pa.array(merges.values(), pa.int32()),
        )
        self._store(
            "vocabulary",
            id=pa.array(ranks.values(), pa.int32()),
            hex=pa.array(map(bytes.hex, ranks)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_texts(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return in_slices(self._decode_slice, ids, MEGABYTE // 4)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _store(self, table_name: str, **columns: pa.Array) -> None:
        self._database.from_arrow(pa.table(columns)).create(table_name)

    def _query(
        self, statement: str, table_name: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        return (
            self._database.register(table_name, pa.table(columns))
            .sql(statement)
            .to_arrow_table()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > MAX_SQL_WORD_LENGTH
        short_ids = self._merge_in_database(utf8_bytes(words.filter(~is_long)))
        long_ids = pa.array(
            [
                _merge_long_word(word, self._ranks)
                for word in utf8_bytes(words.filter(is_long))
            ],
            short_ids.type,
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _merge_in_database(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64)
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(lengths) - 1] = -1
        tokens = self._query(
            MERGE_WORDS_SQL,
            "word_bytes",
            word=group_indices(lengths).astype(np.int32),
            start=positions_in_group(lengths).astype(np.int32),
            id=ids,
            next_id=next_ids,
        )
        offsets = np.searchsorted(tokens["word"].to_numpy(), np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, tokens["id"].combine_chunks())

    def _decode_slice(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        text_indices = group_indices(lengths).astype(np.int32)
        positions = positions_in_group(lengths).astype(np.int32)
        result = self._query(
            DECODE_IDS_SQL,
            "text_ids",
            text=text_indices,
            place=positions,
            id=ids.flatten(),
        )
        decoded = [None if length else b"" for length in lengths]
        for row_index, known_id_count, content in zip(*result.to_pydict().values()):
            if known_id_count == lengths[row_index]:
                decoded[row_index] = content
        return pa.array(decoded, pa.binary())


def _make_codec_udf(
    spark: SparkSession,
    ranks: Mapping[bytes, int],
    method: Callable[[BpeCodec, pa.Array], pa.Array],
    return_type: str,
) -> ColumnFunction:
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    return make_sliced_udf_with_setup(
        spark,
        return_type,
        lambda: partial(method, _get_worker_codec(broadcast_ranks)),
        SLICE_BYTES,
    )


@lru_cache(maxsize=1)
def _get_worker_codec(ranks: Broadcast) -> BpeCodec:
    """Return the cached codec. Spark reuses Python workers, so later tasks share its database and word cache."""
    return BpeCodec(ranks.value)


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word using a min-heap, applying the same merges in the same order as the SQL query."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(split: int) -> None:
        if (
            0 < split < len(word)
            and (rank := ranks.get(word[start_by_stop[split] : stop_by_start[split]]))
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_stop[split], split, stop_by_start[split])
            )

    for split in range(len(word)):
        push_candidate(split)
    while heap:
        _, start, split, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == split and stop_by_start[split] == stop:
            del stop_by_start[split], start_by_stop[split]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
