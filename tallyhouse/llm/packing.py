"""Bin-pack tokenised documents into bounded-length sequences, splitting only oversized documents."""

import math
import zlib
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.llm.batches import Rows, map_rows
from tallyhouse.llm.bin_completion import pack_bins
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.tokens import default_tokenizer_path, load_encoder
from tallyhouse.sources.scratch import stage

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    pool_pieces: int = 20_000,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all tokens of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. If it exceeds `capacity`, it is
    split into full-length pieces, with any remainder first. Returns one row per piece: doc_id, piece
    (zero-based), start (token offset in the document), length, ids_crc32, sequence_id, offset (in
    the sequence) and, if `with_ids`, the ids as little-endian 32-bit integers.

    Each full-length piece is its own sequence. The rest are hash-partitioned into pools of about
    `pool_pieces`, so every pool has the corpus's length distribution, and each pool is packed by
    bin completion. Every executor must be able to read `tokenizer_path`.

    A null or empty text is encoded as just `end_id`. Every input row is packed, even with a
    duplicate or null id, and other columns are ignored.
    """
    require_positive("capacity", capacity)
    require_positive("pool_pieces", pool_pieces)
    path = tokenizer_path or default_tokenizer_path()

    def encode_and_split(rows: Rows) -> Rows:
        encode = load_encoder(path)
        for doc_id, text in rows:
            ids = np.append(encode(text), end_id).astype("<u4")
            first_end = (len(ids) - 1) % capacity + 1
            for piece, end in enumerate(range(first_end, len(ids) + 1, capacity)):
                start = max(end - capacity, 0)
                id_bytes = ids[start:end].tobytes()
                output_ids = id_bytes if with_ids else None
                yield doc_id, piece, start, end - start, zlib.crc32(
                    id_bytes
                ), output_ids

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    numbered = map_rows(texts, encode_and_split, _PIECE_SCHEMA).withColumn(
        "piece_no", F.monotonically_increasing_id()
    )
    pieces = stage(numbered if with_ids else numbered.drop("ids"))
    partial_pieces = pieces.filter(F.col("length") < capacity)
    full_pieces = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("piece_no"), "offset": F.lit(0).cast("bigint")}
    )
    n_pools = max(1, math.ceil(partial_pieces.count() / pool_pieces))
    packed_pieces = partial_pieces.join(
        _places(partial_pieces, capacity, n_pools), "piece_no"
    )
    return packed_pieces.unionByName(full_pieces).drop("piece_no")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of sequence_id, ids, offsets and doc_ids."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _places(pieces: DataFrame, capacity: int, n_pools: int) -> DataFrame:
    """Return piece_no, sequence_id and offset. A sequence's id is its largest piece's piece_no."""

    def pack_pools(rows: Rows) -> Rows:
        for _, pool_rows in groupby(rows, itemgetter(0)):
            pieces_by_length = defaultdict(list)
            for _, length, piece_no in pool_rows:
                pieces_by_length[length].append(piece_no)
            lengths = [
                length
                for length, piece_nos in pieces_by_length.items()
                for _ in piece_nos
            ]
            for sequence in pack_bins(lengths, capacity):
                piece_nos, offset = [
                    pieces_by_length[length].pop() for length in sequence
                ], 0
                for piece_no, length in zip(piece_nos, sequence):
                    yield piece_no, piece_nos[0], offset
                    offset += length

    pool = F.pmod(F.xxhash64("piece_no"), F.lit(n_pools)).alias("pool")
    partitioned = pieces.select(pool, "length", "piece_no").repartition(n_pools, "pool")
    schema = "piece_no bigint, sequence_id bigint, offset bigint"
    return map_rows(
        partitioned.sortWithinPartitions("pool", "piece_no"), pack_pools, schema
    )
