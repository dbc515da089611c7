"""Token ids in compact files: canonical Huffman codes, read back in parallel.

Files
-----
``codes``: one row for each id in use, with the length of its code in bits.
Codes are canonical: ids sorted by (length, id) get consecutive codes, so the
lengths are all a reader needs.

``blocks``: rows in ascending document order. A row holds some documents'
ids: ``doc_ids``, ``lengths`` (ids in each), ``payload`` (the codes, highest
bit first, every document on a byte border) and ``checkpoints``, the bit at
which every run of ``RUN`` ids of a document begins. All runs of a block are
decoded side by side: one table lookup gives each run's next id and the bits
to skip. Blocks are independent of each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import documents
from bazaar.llm.text import byte_slices, held, lists, map_text
from bazaar.llm.tokens import read_tokenizer, text_encoder
from bazaar.operators.ordering import globally_ordered, running_sum
from bazaar.session import Staging, run_folder

LONGEST_CODE = 16  # bits; more only when there are more ids than such codes
RUN = 256  # ids between checkpoints
BLOCK_BYTES = 1 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for ids with these positive counts (package-merge)."""
    n = len(counts)
    longest = max(longest, int(np.ceil(np.log2(max(n, 2)))))
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.int64)
    packages = np.zeros(0, dtype=np.int64)
    levels = []
    for _ in range(longest):
        merged = np.concatenate([coins, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < n)
        merged = merged[place]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    lengths = np.zeros(n, dtype=np.int64)
    taken = 2 * n - 2
    for is_coin in reversed(levels):
        used = int(is_coin[:taken].sum())
        lengths[order[:used]] += 1
        taken = 2 * (taken - used)
    return lengths


class HuffmanCode:
    """Canonical codes from ids and their code lengths, for encoding and decoding flat arrays."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        shares = 1 << (self.longest - lengths)
        begins = np.cumsum(shares) - shares
        self.length = np.zeros(int(ids.max(initial=0)) + 1, dtype=np.uint8)
        self.code = np.zeros(len(self.length), dtype=np.uint32)
        self.length[ids] = lengths
        self.code[ids] = begins >> (self.longest - lengths)
        self.table_id = np.zeros(1 << self.longest, dtype=np.uint32)
        self.table_length = np.ones(1 << self.longest, dtype=np.uint8)
        used = int(shares.sum())
        self.table_id[:used] = np.repeat(ids, shares)
        self.table_length[:used] = np.repeat(lengths, shares)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(payload, byte offsets, bit of each id within its document) of documents that begin at ``first`` in ``ids``."""
        length = self.length[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(length)])
        sizes = (ends[first[1:]] - ends[first[:-1]] + 7) // 8
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        within = ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first))
        bit = within + np.repeat(offsets[:-1] * 8, np.diff(first))
        at = bit >> 3
        shifted = self.code[ids].astype(np.int64) << (32 - length - (bit & 7))
        payload = np.zeros(offsets[-1] + 4)
        for k in range(4):  # codes never overlap, so adding their bits joins them
            payload[k:] += np.bincount(at, weights=(shifted >> (24 - 8 * k)) & 255, minlength=offsets[-1] + 4)[: len(payload) - k]
        return payload[: offsets[-1]].astype(np.uint8), offsets, within

    def decode(self, payload: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all runs, one after another; run k has ``counts[k]`` ids from bit ``begins[k]``."""
        padded = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
        words = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        out = np.zeros(int(counts.sum()), dtype=np.uint32)
        order = np.argsort(-counts, kind="stable")
        bit, place = begins[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        left = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
        for step, active in enumerate(left.tolist()):
            now = bit[:active]
            window = (words[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[place[:active] + step] = self.table_id[window]
            now += self.table_length[window]
        return out


def _encode_texts(content: str):
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = text_encoder(content)(batch.column("text"))
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        narrow = flat.astype("<u2").tobytes() if flat.max(initial=0) < 1 << 16 else None
        if narrow is not None:
            ends = np.cumsum([len(i) // 2 for i in ids])
            ids = [narrow[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        width = 4 if narrow is None else 2
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([width] * len(ids), pa.int32())], ["doc_id", "ids", "width"])

    return encode


def _flat_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(ids, first) of all documents of a batch."""
    widths = batch.column("width").to_pylist()
    parts = [np.frombuffer(v.as_buffer(), dtype=f"<u{w}") for v, w in zip(batch.column("ids"), widths, strict=True)]
    return np.concatenate(parts).astype(np.int64), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for part in byte_slices(batch, "ids"):
            counts = np.bincount(_flat_ids(part)[0], minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _compress(codes):
    def compress(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, first = _flat_ids(batch)
        payload, offsets, within = _code(codes).encode(ids, first)
        data = payload.tobytes()
        points = [within[a:b:RUN] for a, b in zip(first[:-1], first[1:], strict=True)]
        bits = lists(np.concatenate(points), np.concatenate([[0], np.cumsum([len(p) for p in points])]))
        bodies = pa.array([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), bits, bodies], ["doc_id", "length", "bits", "body"])

    return compress


def _code(codes) -> HuffmanCode:
    """The code tables of a broadcast (ids, lengths)."""
    ids, lengths = codes.value
    return held(("huffman", zlib.crc32(ids.tobytes() + lengths.tobytes())), lambda: HuffmanCode(ids, lengths))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join consecutive documents into blocks."""
    for batch in batches:
        for part in byte_slices(batch, "body", BLOCK_BYTES):
            bodies = [v.as_py() for v in part.column("body")]
            base = 8 * (np.cumsum([len(b) for b in bodies]) - [len(b) for b in bodies])
            points = [p + b for p, b in zip((v.values.to_numpy() for v in part.column("bits")), base, strict=True)]
            columns = [[part.column("doc_id").to_pylist()], [part.column("length").to_pylist()], [np.concatenate(points)], [b"".join(bodies)]]
            kinds = [pa.list_(pa.int64())] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_ids", "lengths", "checkpoints", "payload"])


def write_ids(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write ``codes`` and ``blocks`` below ``path``, which must be new.

    Each document is its text's ids and a closing id; null counts as empty.
    ``tokenizer`` is the path of a byte-level vocabulary file.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "token-ids")
    content = read_tokenizer(spark, tokenizer)
    encoded = staging.save(map_text(docs.select("doc_id", "text"), _encode_texts(content), "doc_id long, ids binary, width int"))
    counts = encoded.select("ids", "width").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{path}/codes")
    codes = spark.sparkContext.broadcast((ids, lengths))
    compressed = staging.save(map_text(encoded, _compress(codes), "doc_id long, length long, bits array<long>, body binary", column="ids"))
    staging.remove(encoded)
    blocks = compressed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _blocks, "doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
    )
    blocks.write.parquet(f"{path}/blocks")
    staging.remove(compressed)


def read_ids(spark: SparkSession, path: str, function, schema: str) -> DataFrame:
    """Decode the files below ``path``; ``function`` turns (doc_ids, ids, first) of each block into a record batch."""
    rows = spark.read.parquet(f"{path}/codes").toPandas()
    codes = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), rows["length"].to_numpy(np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, begins = (batch.column(c)[row].values.to_numpy() for c in ("doc_ids", "lengths", "checkpoints"))
                runs = -(-lengths // RUN)
                counts = np.full(len(begins), RUN)
                last = np.cumsum(runs) - 1
                counts[last] = lengths - (runs - 1) * RUN
                payload = np.frombuffer(batch.column("payload")[row].as_buffer(), np.uint8)
                yield function(docs, _code(codes).decode(payload, begins, counts), np.concatenate([[0], np.cumsum(lengths)]))

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, schema)


def _ids_of(docs: np.ndarray, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), lists(ids.astype(np.int64), first)], ["doc_id", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of every document in the files below ``path``."""
    return read_ids(spark, path, _ids_of, "doc_id long, ids array<long>")


def _checksums(docs: np.ndarray, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    data = memoryview(ids.astype("<u4").tobytes())
    sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(np.diff(first)), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read from the files: where each document begins in the whole id stream."""
    rows = globally_ordered(read_ids(spark, path, _checksums, "doc_id long, n_tokens long, ids_crc32 long"), "doc_id")
    return running_sum(rows, "n_tokens", "end").select("doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def run_write_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids with the byte-level vocabulary and index the files."""
    path = run_folder(spark, "id-files")
    write_ids(documents(spark, folder), "byte_bpe_50k.json", path)
    return document_index(spark, path)
