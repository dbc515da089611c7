"""Probability of texts from online logistic context mixing.

Texts are coded bit by bit: every byte is a path of yes-no decisions in a tree
that depends on the byte before it and gives frequent successors short paths. For
each decision several predictors look up how it went in the training texts after
the same context: the text's last three, four or six bytes, and the letters so far
of the word. The predictions are mixed in the logistic domain by weights, with a
set of their own where the letters so far are clear about what follows. A text's
weights are refined by how each decision went and carried through to its end.

Contexts of a few bytes are hashed into tables of fixed size. What keeps growing
with the corpus is its vocabulary: how words with the same letters go on is counted
over all training texts, in partitions that are joined to the texts.

Texts are read as tokens: words in lower case (A-Z), each closed by a space,
and one end.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.id_files import code_lengths
from bazaar.llm.tables import documents, held_out
from bazaar.llm.text import LOWER, SPACED, byte_slices, find_words, hash_ranges, held, mix, powers, utf8
from bazaar.session import Staging

ORDERS = (3, 4, 6)  # lengths in bytes of the short contexts; the letters so far of a word are one more
CONTEXTS = len(ORDERS)  # short contexts, which have tables of fixed size
SLOT_BITS = 20  # each of them has 2 ** SLOT_BITS counters
PIECES = 64  # parts in which a table is summed up
END = 256  # symbol that closes a text
STEPS = ((0, 16), (1024, 64), (8192, 256))  # from this decision of a text on, weights are refined after so many more
RATE = 0.003
STARTING_WEIGHTS = ((0.2, 0.3, 0.3, 0.3), (0.0, 0.0, 0.0, 0.3))  # of each context, and what is added where a word's letters are clear
SLICE = 1 << 18  # bytes of text expanded into decisions at a time
GROUP = 1 << 19  # bytes of text read side by side
BLOCK = 1 << 15  # bytes whose decisions are looked up at a time
SEGMENT = 1 << 16  # bytes of one text in memory at a time
LEAD = 16  # bytes before a segment that contexts can reach
CHUNK = 8 << 20  # bytes of text whose counts are looked up together
BUCKET_BYTES = 8 << 20  # text for which one task sums up counts

TEXT = 1 << 40  # what numbers the first piece of a chunk's texts; lists have lower numbers
PIECE_BYTES = 1 << 18  # of packed texts in a row

LONGEST_PATH = 15


class Paths(NamedTuple):
    """The way from each byte to every next symbol: one after another the nodes passed and the turns taken."""

    depth: np.ndarray  # by previous symbol * SYMBOLS + symbol
    begins: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray


class Model(NamedTuple):
    """Log odds of every counter in steps of 1 / ODDS_STEPS, one row for each context, and the paths they belong to."""

    key: str
    odds: np.ndarray
    paths: Paths


SYMBOLS = END + 1
ODDS_STEPS = 16
ROW = 8  # bytes that hold a decision: log odds after each context and, last, how it went


def build_paths(follows: np.ndarray) -> Paths:
    """Trees from how often each symbol follows each other one (``SYMBOLS`` by ``SYMBOLS``)."""
    depth = np.zeros((SYMBOLS, SYMBOLS), dtype=np.int64)
    code = np.zeros_like(depth)  # canonical codes, filled up to the longest path
    for before in range(SYMBOLS):
        depth[before] = code_lengths(follows[before] * 16 + 1, LONGEST_PATH)
        order = np.argsort(depth[before], kind="stable")
        shares = 1 << (LONGEST_PATH - depth[before][order])
        code[before][order] = np.cumsum(shares) - shares
    depth, code = depth.ravel(), code.ravel()
    begins = np.cumsum(depth) - depth
    step = np.arange(depth.sum()) - np.repeat(begins, depth)
    code = np.repeat(code, depth)
    nodes = ((1 << step) | (code >> (LONGEST_PATH - step))).astype(np.uint32) * np.uint32(0x85EBCA6B)
    return Paths(depth.astype(np.uint8), begins.astype(np.int32), nodes, (code >> (LONGEST_PATH - 1 - step) & 1).astype(np.uint8))


_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)
_START, _END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


def _pack(data: bytes, level: int = 1) -> bytes:
    return zstandard.ZstdCompressor(level=level).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


class Tokens(NamedTuple):
    """The words and ends of a batch of texts: hashes, byte ranges (an end's is empty) and each text's first token.

    ``data`` has one more byte, so that what follows a range can always be read.
    """

    data: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def find_tokens(texts: pa.Array) -> Tokens:
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, SPACED)
    closes = first[1:]
    hashes = np.insert(hash_ranges(data, starts, ends), closes, _END)
    return Tokens(np.append(data, np.uint8(0)), np.insert(starts, closes, 0), np.insert(ends - starts, closes, 0), hashes, first + np.arange(len(first)))


def spell(tokens: Tokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, first) of some tokens: a word's bytes and a space, or END alone."""
    begin, size = tokens.begins[which], tokens.sizes[which] + 1
    stop = np.cumsum(size)
    source = np.arange(stop[-1] if len(stop) else 0) - np.repeat(stop - size - begin, size)
    out = tokens.data[source].astype(np.int64)
    out[stop - 1] = np.where(size == 1, END, 32)
    return out, np.concatenate([[0], stop])


def _spelled(tokens: Tokens, which: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``spell`` in parts of about ``SLICE`` bytes, with each part's place in ``which``."""
    total = np.cumsum(tokens.sizes[which] + 1)
    at = 0
    while at < len(which):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE, side="right")))
        yield slice(at, stop), *spell(tokens, which[at:stop])
        at = stop


def _before(symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The symbol before each one; a word begins as if after a space."""
    return np.where(place == 0, 32, np.concatenate([[32], symbol[:-1]])[: len(symbol)])


def _expand(begins: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begins`` on, ``depth`` of them."""
    stop = np.cumsum(depth)
    out = np.repeat(begins - stop + depth, depth)
    out += np.arange(len(out))
    return out


def _contexts(symbol: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(contexts, ways): hashes of what stands before each symbol, one row for each length, and which path leads to it.

    ``place`` is each symbol's distance from the start of its text; contexts
    do not reach beyond it.
    """
    contexts = np.empty((CONTEXTS, len(symbol)), dtype=np.uint32)
    for block in _blocks(len(symbol)):
        low = max(0, block.start - LEAD)
        value = (symbol[low : block.stop] + 1).astype(np.uint32) * np.uint32(0x9E3779B1)
        near = np.minimum(place[low : block.stop], LEAD).astype(np.uint8)
        context = np.zeros(len(value), dtype=np.uint32)
        for back in range(1, max(ORDERS) + 1):
            context[back:] ^= value[:-back] * (near[back:] >= back)
            context *= np.uint32(0xC2B2AE35)
            context += np.uint32(back)
            if back in ORDERS:
                contexts[ORDERS.index(back), block] = ((context ^ context >> np.uint32(15)) * np.uint32(0x9E3779B1))[block.start - low :]
    return contexts, _before(symbol, place) * SYMBOLS + symbol


class Decisions(NamedTuple):
    """The decisions that lead to some symbols: each one's symbol, and each symbol's first decision."""

    owner: np.ndarray
    first: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray

    def along(self, begins: np.ndarray) -> np.ndarray:
        """For every decision its place in a list where those of each symbol begin at ``begins``."""
        out = (begins - self.first)[self.owner]
        out += np.arange(len(out))
        return out


def _decisions(ways: np.ndarray, paths: Paths) -> Decisions:
    depth = paths.depth[ways].astype(np.int64)
    found = Decisions(np.repeat(np.arange(len(ways)), depth), np.cumsum(depth) - depth, paths.nodes, paths.turns)
    path = found.along(paths.begins[ways])
    return found._replace(nodes=paths.nodes[path], turns=paths.turns[path])


def _slots(context: np.ndarray, found: Decisions) -> np.ndarray:
    """Every decision's slot in the table of the context."""
    slots = context[found.owner]
    slots ^= found.nodes
    slots >>= np.uint32(32 - SLOT_BITS)
    return slots.astype(np.int64)


def _blocks(n: int) -> Iterator[slice]:
    """Runs of symbols whose decisions fit a processor's cache."""
    return (slice(a, min(a + BLOCK, n)) for a in range(0, n, BLOCK))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``np.unique`` with first places and inverse; only the distinct values are sorted."""
    found = pc.dictionary_encode(pa.array(values))
    which, distinct = found.indices.to_numpy(), found.dictionary.to_numpy()
    at = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
    order = np.argsort(distinct)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return distinct[order], at[order], rank[which]


def _places(first: np.ndarray) -> np.ndarray:
    return np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


def _whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(symbols, places) of all texts, a few at a time."""
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE):
            tokens = find_tokens(part.column("text"))
            symbol, first = spell(tokens, np.arange(len(tokens.hashes)))
            yield symbol, _places(first[tokens.first])


def _follows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each symbol follows each other one in the texts of a task's chunks."""
    totals = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
    for batch in batches:
        for follows in batch.column("follows"):
            totals += _unpack_numbers(follows.as_py(), "<u4")
    found = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["pair", "n"])


def _counts(paths):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How every counter's decisions went in a task's texts, in compressed pieces."""
        totals = np.zeros((CONTEXTS, 2 << SLOT_BITS), dtype=np.uint32)
        for symbol, place in _whole_texts(batches):
            contexts, ways = _contexts(symbol, place)
            for own in _blocks(len(symbol)):
                found = _decisions(ways[own], paths.value)
                for k in range(CONTEXTS):
                    np.add.at(totals[k], _slots(contexts[k, own], found) * 2 + found.turns, np.uint32(1))
        for k in range(CONTEXTS):
            pieces = [_pack(p.astype("<u4").tobytes()) for p in totals[k].reshape(PIECES, -1)]
            columns = [pa.array([k * PIECES + i for i in range(PIECES)], pa.int32()), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "counts"])

    return count


def _log_odds(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Log odds of counted decisions in steps of 1 / ODDS_STEPS, drawn to even odds."""
    return np.clip(np.round(np.log((yes + 0.4) / (no + 0.4)) * ODDS_STEPS), -127, 127).astype(np.int8)


def _odds(table: pa.Table) -> pa.Table:
    """Sum the tasks' counts of one piece and turn them into log odds."""
    total = np.zeros((2 << SLOT_BITS) // PIECES, dtype=np.int64)
    for counts in table.column("counts"):
        total += np.frombuffer(_unpack(counts.as_py()), "<u4")
    return pa.table({"piece": table.column("piece").slice(0, 1), "odds": pa.array([_log_odds(total[1::2], total[0::2]).tobytes()], pa.binary())})


def learn_contexts(texts: DataFrame, chunks: DataFrame) -> Model:
    """What all of ``texts`` (column ``text``), packed into ``chunks``, teach about short contexts; its size is fixed."""
    texts = texts.select("text")
    follows = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
    for row in chunks.where("follows IS NOT NULL").select("follows").mapInArrow(_follows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        follows[row["pair"]] = row["n"]
    paths = build_paths(follows.reshape(SYMBOLS, SYMBOLS))
    counts = texts.mapInArrow(_counts(texts.sparkSession.sparkContext.broadcast(paths)), "piece int, counts binary")
    table = np.zeros((CONTEXTS * PIECES, (1 << SLOT_BITS) // PIECES), dtype=np.int8)
    for row in counts.groupBy("piece").applyInArrow(_odds, "piece int, odds binary").collect():
        table[row["piece"]] = np.frombuffer(row["odds"], np.int8)
    return Model(uuid.uuid4().hex, table.reshape(CONTEXTS, -1), paths)


def symbol_logs(symbol: np.ndarray, first: np.ndarray, model: Model, spelling: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Log probability of every symbol of some texts, which are read side by side, each with its own weights.

    ``spelling`` is what words with the same letters so far say: log odds, and
    where those of each symbol's decisions begin. Without it they say nothing.
    """
    out = np.zeros(len(symbol))
    sizes = np.diff(first)
    weights = np.tile(np.array(STARTING_WEIGHTS, dtype=np.float32).T, (len(sizes), 1, 1))
    for begin in range(0, int(sizes.max(initial=0)), SEGMENT):
        active = np.flatnonzero(sizes > begin)
        low = first[active] + max(0, begin - LEAD)
        length = np.minimum(first[active] + begin + SEGMENT, first[active + 1]) - low
        at = _expand(low, length)
        place = at - np.repeat(first[active], length)
        contexts, ways = _contexts(symbol[at], place)
        if begin:  # what a segment begins with is only there as context
            own = place >= begin
            contexts, ways, at, length = contexts[:, own], ways[own], at[own], np.add.reduceat(own, np.cumsum(length) - length, dtype=np.int64)
        depth = model.paths.depth[ways].astype(np.int64)
        ends = np.cumsum(depth)
        inputs = np.zeros((ends[-1], ROW), dtype=np.int8)
        for block in _blocks(len(at)):
            found = _decisions(ways[block], model.paths)
            rows = inputs[ends[block.start] - depth[block.start] : ends[block.stop - 1]]
            for k in range(CONTEXTS):
                rows[:, k] = model.odds[k][_slots(contexts[k, block], found)]
            if spelling:
                odds, begins = spelling
                rows[:, CONTEXTS] = odds[found.along(begins[at[block]])]
            rows[:, -1] = found.turns
        logs = _mix(inputs, np.diff(ends[np.cumsum(length) - 1], prepend=0), weights, active)
        out[at] = np.add.reduceat(logs, ends - depth)
    return out


def _mix(inputs: np.ndarray, counts: np.ndarray, weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Log probability of every decision; ``weights`` of the ``active`` texts are refined on the way."""
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    counts = counts[order]
    fewer = -counts
    own = np.ascontiguousarray(weights[active[order]].transpose(2, 1, 0))  # texts stand side by side in the last dimension
    out = np.ones(len(inputs), dtype=np.float32)
    rows_of = inputs.view(np.uint64)[:, 0]  # one number a row is quicker to pick
    at = 0
    while len(counts) and at < counts[0]:
        size = next(size for begin, size in reversed(STEPS) if at >= begin)
        n = int(np.searchsorted(fewer, -at, side="left"))
        step, each = np.arange(size), slice(n)
        # The longer side comes last: numpy works along it.
        if n < size:
            each, text = (each, None), "a"
        else:
            step, text = step[:, None], "b"
        rows = starts[each] + (at + step)
        ended = counts[n - 1] < at + size  # some texts end within this step
        if ended:
            inside = step < counts[each] - at
            rows = np.minimum(rows, len(inputs) - 1)
        picked = rows_of[rows].view(np.int8).reshape(*rows.shape, ROW).transpose(2, 0, 1)
        x = picked[: CONTEXTS + 1].astype(np.float32, order="C")
        sign = picked[-1].astype(np.float32, order="C") * 2 - 1
        clear = np.abs(x[CONTEXTS]) > ODDS_STEPS  # the word's letters so far have a clear opinion
        base, extra = np.einsum(f"kab,jk{text}->jab", x, own[:, :, :n] * np.float32(1 / ODDS_STEPS))
        extra *= clear
        base += extra
        base *= sign
        odds = np.exp(-np.clip(base, -20, 20, out=base))
        inverse = 1 + odds
        if ended:
            out[rows[inside]] = inverse[inside]
            odds *= inside
        else:
            out[rows] = inverse
        error = np.empty((2, *rows.shape), dtype=np.float32)
        np.divide(odds, inverse, out=error[0])
        error[0] *= sign
        np.multiply(error[0], clear, out=error[1])
        own[:, :, :n] += np.float32(RATE / ODDS_STEPS) * np.einsum(f"kab,jab->jk{text}", x, error)
        at += size
    weights[active[order]] = own.transpose(2, 1, 0)
    return -np.log(out)


_LETTERS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))


def _spellings(tokens: Tokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, sizes): for every symbol of some tokens the token's letters before it, the last of them, and itself.

    The letters are hashed to the highest 40 bits, which is enough for counts that only predict.
    """
    keys = []
    for _, symbol, first in _spelled(tokens, which):
        sums = np.zeros(len(symbol) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[symbol] * powers(_SPREAD, len(symbol)), out=sums[1:])
        start = np.repeat(first[:-1], np.diff(first))
        letters = mix((sums[:-1] - sums[start]) * powers(_GATHER, len(symbol))[start])
        last = _before(symbol, _places(first))
        keys.append(letters >> np.uint64(24) << np.uint64(24) | (last << 16 | symbol).astype(np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *keys]), tokens.sizes[which] + 1


def _ways(keys: np.ndarray) -> np.ndarray:
    """Which path leads to each key's symbol."""
    return (keys >> np.uint64(16) & np.uint64(0xFF)).astype(np.int64) * SYMBOLS + (keys & np.uint64(0xFFFF)).astype(np.int64)


def spelling_odds(keys: np.ndarray, totals: np.ndarray, paths: Paths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(odds, begins, depth): log odds of the decisions that lead to each of the ascending ``keys``, seen ``totals`` times."""
    letters = keys >> np.uint64(16)
    opens = np.flatnonzero(np.concatenate([[True], letters[1:] != letters[:-1]])[: len(keys)])
    ways = _ways(keys)
    odds = []
    at = 0
    while at < len(keys):  # a few contexts at a time, each with all that follows it
        later = np.searchsorted(opens, at + BLOCK)
        stop = int(opens[later]) if later < len(opens) else len(keys)
        found = _decisions(ways[at:stop], paths)
        context = np.searchsorted(opens, np.arange(at, stop), side="right").astype(np.uint64)
        _, node = np.unique((context << np.uint64(32))[found.owner] | found.nodes, return_inverse=True)
        times = totals[at:stop][found.owner]
        yes = np.bincount(node, weights=times * found.turns)
        odds.append(_log_odds(yes, np.bincount(node, weights=times) - yes)[node])
        at = stop
    depth = paths.depth[ways].astype(np.int64)
    return np.concatenate([np.zeros(0, np.int8), *odds]), np.cumsum(depth) - depth, depth


def _pack_numbers(values: np.ndarray) -> bytes:
    """Numbers byte by byte in significance, so that ascending or small ones pack well."""
    return _pack(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack_numbers(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(_unpack(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys; their higher 40 bits as the distance from the key before."""
    return _pack_numbers(np.diff(keys >> np.uint64(24), prepend=np.uint64(0)) << np.uint64(24) | keys & np.uint64(0xFFFFFF))


def _unpack_keys(data: bytes) -> np.ndarray:
    keys = _unpack_numbers(data, "<u8")
    return np.cumsum(keys >> np.uint64(24), dtype=np.uint64) << np.uint64(24) | keys & np.uint64(0xFFFFFF)


CHUNK_ROWS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("body", pa.binary()), ("follows", pa.binary())])


def _chunks(buckets: int):
    """Pack texts into chunks; each lists its distinct tokens and spellings and how often its training texts have them.

    Lists are cut into ``buckets`` ranges of hashes; those of tokens have
    negative numbers. The texts follow in pieces, from the number ``TEXT`` on,
    so that no row is large.
    """
    edges = (np.arange(1, buckets, dtype=np.float64) * 2.0**64 / buckets).astype(np.uint64) >> np.uint64(24) << np.uint64(24)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in byte_slices(batch, "text", CHUNK):
                tokens = find_tokens(part.column("text"))
                learns = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(tokens.first))
                distinct, at, word = _distinct(tokens.hashes)
                counts = np.bincount(word, weights=learns, minlength=len(distinct))
                keys, sizes = _spellings(tokens, at)
                spellings, _, place = _distinct(keys)
                spelled = np.bincount(place, weights=np.repeat(counts, sizes), minlength=len(spellings))
                follows = np.bincount(_ways(spellings), weights=spelled, minlength=SYMBOLS * SYMBOLS).astype("<u4")
                rows = []
                for keys, times, offset in ((distinct, counts, -buckets), (spellings, spelled, 0)):
                    cuts = np.searchsorted(keys, edges)
                    for bucket, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)):
                        if a < b:
                            rows.append({"bucket": bucket + offset, "keys": _pack_keys(keys[a:b]), "counts": _pack_numbers(times[a:b].astype("<u4"))})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                body = _pack(sink.getvalue(), 3)
                rows += [{"bucket": TEXT + k, "body": body[k : k + PIECE_BYTES]} for k in range(0, len(body), PIECE_BYTES)]
                rows[-1]["follows"] = _pack_numbers(follows)
                yield pa.RecordBatch.from_pylist([{"chunk": number} | row for row in rows], CHUNK_ROWS)
                number += 1

    return chunks


def _sum_counts(paths):
    def sum_counts(table: pa.Table) -> pa.Table:
        """Corpus counts of a bucket's tokens, or log odds of its spellings, given back to every chunk in the order it listed them."""
        keys = [_unpack_keys(v.as_py()) for v in table.column("keys")]
        counts = np.concatenate([_unpack_numbers(v.as_py(), "<u4") for v in table.column("counts")])
        ends = np.cumsum([len(k) for k in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts).astype("<u8")
        places = [at[b - len(k) : b] for k, b in zip(keys, ends, strict=True)]
        sums = dict.fromkeys(("tokens", "known"), np.zeros(len(keys), dtype=np.int64))
        if table.column("bucket")[0].as_py() < 0:
            back = [_pack_numbers(totals[p]) for p in places]
            sums = {name: np.array([value] + [0] * (len(keys) - 1)) for name, value in (("tokens", int(totals.sum())), ("known", int((totals > 0).sum())))}
        else:
            odds, begins, depth = spelling_odds(distinct, totals, paths.value)
            back = [_pack(odds[_expand(begins[p], depth[p])].tobytes()) for p in places]
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "found": pa.array(back, pa.binary())} | sums)

    return sum_counts


def _text_logs(own: Tokens, word: np.ndarray, at: np.ndarray, odds: np.ndarray, model: Model) -> np.ndarray:
    """Log probability of every text; ``word`` numbers its tokens, whose first places are ``at``."""
    keys, sizes = _spellings(own, at)
    spellings, _, place = _distinct(keys)
    depth = model.paths.depth[_ways(spellings)].astype(np.int64)
    begins = (np.cumsum(depth) - depth)[place].astype(np.int32)
    letters = (keys & np.uint64(0xFFFF)).astype(np.int16)
    starts = np.cumsum(sizes) - sizes
    total = np.concatenate([[0], np.cumsum(sizes[word])])
    length = np.diff(total[own.first])
    # Texts of similar length are read side by side.
    order = np.argsort(length, kind="stable")
    groups = np.cumsum(length[order]) // GROUP
    out = np.empty(len(length))
    for texts in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
        tokens = word[_expand(own.first[texts], np.diff(own.first)[texts])]
        symbols = _expand(starts[tokens], sizes[tokens])
        first = np.concatenate([[0], np.cumsum(length[texts])])
        out[texts] = np.add.reduceat(symbol_logs(letters[symbols].astype(np.int64), first, model, (odds, begins[symbols])), first[:-1])
    return out


def _score(model, key: str, tokens: int, distinct: int):
    scale = math.log10(tokens + distinct + 1)

    def score(table: pa.Table) -> pa.Table:
        learned = held(("contexts", key), lambda: model.value)
        rows = sorted(table.to_pylist(), key=lambda r: r["bucket"])
        body = b"".join(r["found"] for r in rows if r["bucket"] >= TEXT)
        batch = pa.ipc.open_stream(_unpack(body)).read_all().combine_chunks().to_batches()[0]
        own = find_tokens(batch.column("text"))
        found = [r for r in rows if r["bucket"] < TEXT]
        _, at, word = _distinct(own.hashes)
        counts = np.concatenate([_unpack_numbers(r["found"], "<u8") for r in found if r["bucket"] < 0])[word].astype(np.float64)
        odds = np.concatenate([np.frombuffer(_unpack(r["found"]), np.int8) for r in found if r["bucket"] >= 0])

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, own.first[:-1])

        n = np.diff(own.first)
        model_score = _text_logs(own, word, at, odds, learned) / math.log(10)
        size = np.maximum(np.diff(utf8(batch.column("text"))[1]), 1)
        return pa.table(
            {
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": pa.array(n), "n_known": pa.array(by_text((counts > 0).astype(np.int64))),
                "train_tokens": pa.array(np.full(len(n), tokens)), "base_score": pa.array(by_text(np.log10(counts + 1)) - n * scale), "score": pa.array(model_score),
                "bits_per_byte": pa.array(-model_score * math.log2(10) / size),
            }
        )

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``held_out``) after learning from the rows not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (sum over tokens
    of log10((c + 1) / (N + V + 1)) for a token's training count c, all N
    training tokens and V distinct ones), ``score`` (the mixed model's log10
    probability) and ``bits_per_byte``. A null text counts as empty: one end.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(4, math.ceil(size / BUCKET_BYTES))
    staging = Staging(spark, "mixing")
    chunks = staging.save(docs.mapInArrow(_chunks(buckets), "chunk long, bucket long, keys binary, counts binary, body binary, follows binary"))
    learned = learn_contexts(docs.where(~F.col("held_out")), chunks)
    model = spark.sparkContext.broadcast(learned)
    found = staging.save(
        chunks.where(F.col("bucket") < TEXT)
        .select("chunk", "bucket", "keys", "counts")
        .groupBy("bucket")
        .applyInArrow(_sum_counts(spark.sparkContext.broadcast(learned.paths)), "chunk long, bucket long, found binary, tokens long, known long")
    )
    tokens, distinct = found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known"))).first()
    # A chunk's text travels once, beside what was found for its tokens and spellings.
    bodies = chunks.where(F.col("bucket") >= TEXT).select("chunk", "bucket", F.col("body").alias("found"))
    parts = found.select("chunk", "bucket", "found").unionByName(bodies)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return parts.groupBy("chunk").applyInArrow(_score(model, learned.key, tokens, distinct), schema)


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that a seventh of them is held out of."""
    return score_texts(documents(spark, folder).select("doc_id", "text", held_out(7).alias("held_out")))
