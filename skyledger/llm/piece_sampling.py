"""Sampled segmentations of text into SentencePiece pieces, and their decoding.

The pieces that match a word form a lattice.  Forward filtering sums, for every
place in the word, the weight of all ways to reach it; backward sampling then
draws pieces from the end of the word in proportion to those sums, which samples
whole segmentations exactly.  A piece's probability follows its rank in the
vocabulary (Zipf's law); ``sharpness`` raises it to a power, so large values
approach the most probable segmentation.  The draws come from a hash of the row's
key, the word's place and the step, so the same row always gets the same pieces.

Text is segmented word by word: a word is a space (written ``▁``) and what follows
up to the next one, however long it is; pieces with a space inside are not used.
Characters without a piece,
and a literal ``▁``, become byte pieces, so decoding restores every text exactly.
What a word may become depends on nothing but the word, so the same row gets the same
pieces in any task.

A null text counts as empty and has no pieces.  A null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.numbered import Numbered

#: Characters handled at once, which bounds a task's memory.
BLOCK_CHARS = 1_000_000
#: Matching pieces that a task remembers for the words it has met, before it starts afresh.
KNOWN_EDGES = 4_000_000
SPACE = "▁"
#: A surrogate cannot occur in a text: it stands for a literal SPACE.
LITERAL = "\ud800"
#: Odds are kept in steps of this size, which are exact beside the number of any node.
STEP = 2.0**-28


class PieceLattice:
    """The vocabulary as a trie in arrays, with sampling over many words at once."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        children: dict[tuple[int, int], int] = {}
        piece_at = {0: -1}
        for i in range(self.size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or SPACE in piece[1:]):
                state = 0
                for c in piece:
                    state = children.setdefault((state, ord(c)), len(children) + 1)
                piece_at[state] = i
        keys = np.array([s << 21 | c for s, c in children], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.next = np.append(np.array(list(children.values()))[order], 0)
        self.piece = np.array([piece_at.get(s, -1) for s in range(len(children) + 1)])
        rank = np.array([-sp.get_score(i) for i in range(self.size)])
        self.weight = np.append((2.0 + np.clip(rank, 0, self.size)) ** -sharpness, (2.0 + self.size) ** -sharpness)
        self.forget()
        self.start = np.zeros(1 << 16, np.int64)  # the root's children
        for (s, c), to in children.items():
            if s == 0 and c < 1 << 16:
                self.start[c] = to

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, length, id) of every piece that matches; ``ends`` has the end of each
        character's word.  A character without a piece has the id size + code point."""
        at = np.arange(len(codes))
        state = np.where(codes < 1 << 16, self.start[np.minimum(codes, (1 << 16) - 1)], 0)
        found = self.piece[state]
        begin, length, ids = [at], [np.ones(len(at), np.int64)], [np.where(found >= 0, found, self.size + codes)]
        size = 1
        while len(at := at[keep := (state > 0) & (at + size < ends[at])]):
            key = state[keep] << 21 | codes[at + size]
            slot = np.searchsorted(self.keys, key)
            state = np.where(self.keys[slot] == key, self.next[slot], 0)
            size += 1
            hit = self.piece[state] >= 0
            begin.append(at[hit]), ids.append(self.piece[state[hit]]), length.append(np.full(hit.sum(), size))
        return np.concatenate(begin), np.concatenate(length), np.concatenate(ids)

    def forget(self) -> None:
        """Drops all words met so far."""
        self.known = Numbered()
        self.last_node, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.reach, self.length, self.ids = np.zeros(0), np.zeros(0, np.int8), np.zeros(0, np.int32)

    def learn(self, words: list[str]) -> None:
        """Forward filtering over new words.  A word of n characters has n + 1 nodes; per
        edge, ordered by end node, ``reach`` has the end node plus the cumulative
        probability that a segmentation through the node comes by this edge or one before."""
        shown = [SPACE + w for w in words]
        codes = np.frombuffer("".join(shown).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, shown), np.int64, len(shown))
        stops = np.cumsum(sizes)
        word = np.repeat(np.arange(len(shown)), sizes)
        begin, length, ids = self._edges(codes, stops[word])
        source = begin + word[begin]  # earlier words have one node more than characters
        order = np.argsort(source + length, kind="stable")
        begin, length, ids, source = begin[order], length[order], ids[order], source[order]
        target = source + length
        weight = np.log(self.weight)[np.minimum(ids, self.size)]

        # Edges that end at the same depth of their words only need sums of lesser depths.
        # Sums are kept as logarithms: the weights of a long word are too small for a float.
        depth = begin + length - (stops - sizes)[word[begin]]
        by_depth = np.argsort(depth.astype(np.min_scalar_type(int(sizes.max()))), kind="stable")
        alpha = np.zeros(len(codes) + len(words))
        cuts = np.cumsum(np.bincount(depth))
        for a, b in zip(cuts, cuts[1:]):
            now = by_depth[a:b]
            ends, paths = target[now], alpha[source[now]] + weight[now]
            first = np.flatnonzero(np.diff(ends, prepend=-1))
            most = np.maximum.reduceat(paths, first)
            spread = np.exp(paths - np.repeat(most, np.diff(np.append(first, len(now)))))
            alpha[ends[first]] = most + np.log(np.add.reduceat(spread, first))
        total = np.exp(alpha[source] + weight - alpha[target])
        first = np.flatnonzero(np.diff(target, prepend=-1))
        size = np.diff(np.append(first, len(target)))
        for k in range(1, int(size.max())):  # cumulative odds of each node's edges by themselves
            later = first[size > k] + k
            total[later] += total[later - 1]
        reach = target + np.minimum(np.round(total / STEP) * STEP, 1.0)
        reach[first + size - 1] = target[first] + 1.0

        nodes = int(self.last_node[-1]) + 1 if len(self.last_node) else 0
        self.last_node = np.append(self.last_node, nodes + stops + np.arange(len(words)))
        self.sizes = np.append(self.sizes, sizes)
        self.reach, self.ids = np.append(self.reach, reach + nodes), np.append(self.ids, ids.astype(np.int32))
        self.length = np.append(self.length, length.astype(np.int8))

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """The sampled ids of each text."""
        if len(self.reach) > KNOWN_EDGES:
            self.forget()
        words, counts = [], []
        for text in texts:
            own = text.replace(SPACE, LITERAL).split(" ") if text else []
            words += own
            counts.append(len(own))
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if not len(which):
            return [np.zeros(0, np.int32) for _ in texts]
        if fresh := self.known.take_fresh():
            self.learn(fresh)
        counts = np.array(counts)
        # A word draws at most once per character, so its place in the text gives it seeds of its own.
        place = np.cumsum(self.sizes[which]) - self.sizes[which]
        starts = np.append(place, 0)[np.cumsum(counts) - counts]
        seed = np.repeat(seeds, counts) + (place - np.repeat(starts, counts)).astype(np.uint64)
        live = np.argsort(which, kind="stable")  # equal words together: neighbouring look-ups
        left, node, drawn = self.sizes[which[live]], self.last_node[which[live]], []
        steps = np.zeros(len(which), np.int64)
        while len(live):
            edge = np.searchsorted(self.reach, node + uniform(seed[live] + np.uint64(len(drawn))), side="right")
            drawn.append((live, self.ids[edge]))
            steps[live] += 1
            size = self.length[edge]
            left, node = left - size, node - size
            on = left > 0
            live, left, node = live[on], left[on], node[on]
        after = np.cumsum(steps)
        out = np.zeros(int(after[-1]), np.int64)
        for k, (at, piece) in enumerate(drawn):
            out[after[at] - 1 - k] = piece
        bounds = np.append(0, after)[np.append(0, np.cumsum(counts))]
        return self._with_bytes(out, bounds)

    def _with_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Characters without a piece replaced by their byte pieces; one array per text."""
        wide = ids >= self.size
        if wide.any():
            encoded = [(SPACE if c == ord(LITERAL) else chr(c)).encode() for c in (ids[wide] - self.size).tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[wide] = [len(e) for e in encoded]
            bounds = np.append(0, np.cumsum(sizes))[bounds]
            ids, wide = np.repeat(ids, sizes), np.repeat(wide, sizes)
            ids[wide] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        ids = ids.astype(np.int32)
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def uniform(seed: np.ndarray) -> np.ndarray:
    """A number in [0, 1) per 64-bit seed (SplitMix64), a multiple of STEP."""
    z = (seed + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(36)) * STEP


def row_seed(key: object, seed: int) -> int:
    return xxhash.xxh64_intdigest(str(key), seed)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` characters, one text at least."""
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(first, k)
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def encode_pieces(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, sharpness: float = 1.0, decoded: bool = False
) -> DataFrame:
    """Per document: doc_id, piece_ids and, if ``decoded``, text: what those ids spell,
    decoded by the task that drew them.  The model file is read here and travels with the
    job; its size is that of a fixed vocabulary."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece_ids", "text"][: 2 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, spelled = PieceLattice(model.value, sharpness), piece_bytes(model.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                rows = batch.slice(a, 256)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                seeds = np.array([row_seed(k, seed) for k in rows.column("key").to_pylist()], np.uint64)
                for part in blocks(texts):
                    ids = lattice.sample(texts[part], seeds[part])
                    bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    columns = [rows.column("doc_id")[part], pa.ListArray.from_arrays(bounds, np.concatenate(ids))]
                    if decoded:
                        columns.append(pa.array([spell(i, spelled) for i in ids], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>" + ", text string" * decoded)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` with the column text: what the pieces spell."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = piece_bytes(model.value)
        for batch in batches:
            yield pd.Series([spell(ids, spelled) for ids in batch])

    return encoded.withColumn("text", decode(ids_col))


def spell(ids: np.ndarray, spelled: list[bytes]) -> str:
    """The text of ``ids``, without the space that every encoded text starts with."""
    return b"".join(map(spelled.__getitem__, ids.tolist()))[1:].decode()


def piece_bytes(model: bytes) -> list[bytes]:
    """What each piece id spells, in UTF-8."""
    sp = SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
