"""Pack tokenised documents into training sequences of balanced cost.

The cost of a sequence is estimated as linear in its tokens plus quadratic in
each piece, since attention stays within a document.  Pieces are taken from
the longest down and go to the cheapest sequence that still has room.  Every
task packs the documents it reads, in windows of bounded size, so nothing is
shuffled.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.llm.tokens import TextEncoder, id_encoder, load_tokenizer, tokenizer_path
from fareway.workspace import read_table

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 2_000_000
QUADRATIC_COST = 1 / 1024

PACKED = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def sequence_sizes(tokens: int, full: int) -> list[int]:
    """Sizes that hold exactly ``tokens``: full ones, then falling powers of two."""
    sizes = [full] * (tokens // full)
    rest = tokens % full
    return sizes + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def assign(lengths: list[int], full: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of these lengths: (piece, start in it, length, sequence, offset) rows.

    Pieces longer than a sequence fill sequences of their own first.  A piece
    that fits nowhere whole is cut at the roomiest sequence's end.
    """
    sizes = np.array(sequence_sizes(sum(lengths), full), dtype=np.int64)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    placed = []

    def put(piece, start, length, sequence):
        placed.append((piece, start, length, sequence, int(sizes[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + quadratic * length * length

    rest, used = [], 0
    for piece, length in enumerate(lengths):
        whole = length // full
        for k in range(whole):
            put(piece, k * full, full, used + k)
        used += whole
        if length % full:
            rest.append((length % full, piece, whole * full))
    for length, piece, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = np.flatnonzero(room >= length)
            sequence = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            part = min(length, int(room[sequence]))
            put(piece, start, part, sequence)
            start, length = start + part, length - part
    return placed


def packer(definition: str, end_id: int, full: int, window: int, quadratic: float):
    """The function that packs the Arrow batches of one task."""

    def pack(batches):
        ids_of = id_encoder(load_tokenizer(definition))
        encode = TextEncoder(lambda text: struct.pack(f"<{len(ids := ids_of(text))}I", *ids), b"".join)
        end = np.array([end_id], dtype="<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        docs, held = [], 0

        def packed():
            nonlocal docs, held, first
            rows = [
                (docs[d][0], start, length, docs[d][1][4 * start : 4 * (start + length)],
                 len(docs[d][1]) // 4, first + sequence, offset)
                for d, start, length, sequence, offset in assign([len(ids) // 4 for _, ids in docs], full, quadratic)
            ]
            first += held // full + full.bit_length()
            docs, held = [], 0
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for k in range(0, len(rows), 2000):
                columns = zip(*rows[k : k + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                docs.append((doc_id, ids))
                held += len(ids) // 4
                if held >= window:
                    yield from packed()
        if docs:
            yield from packed()

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    quadratic: float = QUADRATIC_COST,
) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their token ids and places.

    Sequences hold ``sequence_tokens`` tokens; the last few of a task's
    window are falling powers of two, which need no padding either.  ``ids``
    are little-endian unsigned 32-bit ids, ``start`` counts the document's ids
    before the piece, and every document ends with ``end_id``.  A null or
    empty text is just that id; repeated rows are packed each time; other
    columns are ignored; an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pack = packer(definition, end_id, sequence_tokens, window_tokens, quadratic)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED)


def documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return packed_digest(read_table(spark, root, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of the ids."""
    packed = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


ship_by_value(__name__)
