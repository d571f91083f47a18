"""Token ids of a corpus in shards of wavelet matrices.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit-plane
per binary digit of the ids, each reordered so that zeros come first, with a count
of ones before every block of 512 bits.  From those planes alone a shard answers
which id stands at a place, how often an id occurs before a place, and where its
k-th occurrence is, without unpacking the ids.

Files are Parquet, one row per shard (Zstandard-compressed), in ascending order of
document ids: ``shard`` orders the rows, ``doc_ids`` and ``doc_sizes`` say which
documents a shard holds.  A document is never cut: a shard closes once it holds
``SHARD_TOKENS`` ids.

A null text is empty and has only its end id.  Null ids come first; rows that share
an id each keep their own place, in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from skyledger.session import new_run_dir

SHARD_TOKENS = 1 << 20
#: Text that one sorted partition holds on average.
PARTITION_BYTES = 24 << 20
#: Text that a task encodes at once.
ENCODED_BYTES = 8 << 20
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_sizes array<long>, matrix binary"


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest digit first."""

    BLOCK = 8  # 64-bit words between stored counts

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray, ones: np.ndarray):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        words = -(-len(ids) // 64)
        planes, zeros = np.zeros((levels, words * 8), np.uint8), np.zeros(levels, np.int64)
        for k in range(levels):
            bit = (now & (1 << (levels - 1 - k))) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[k, : len(packed)] = packed
            low = now.compress(~bit)
            zeros[k] = len(low)
            now = np.concatenate((low, now.compress(bit)))
        planes = planes.view("<u8")
        filled = np.cumsum(np.bitwise_count(planes), axis=1, dtype=np.uint32)
        ones = np.concatenate((np.zeros((levels, 1), np.uint32), filled[:, cls.BLOCK - 1 :: cls.BLOCK]), axis=1)
        return cls(len(ids), zeros, planes, np.ascontiguousarray(ones))

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.zeros)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.zeros.astype("<i8"), self.planes, self.ones.astype("<u4")))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, levels = np.frombuffer(data, "<i8", 2).tolist()
        words = -(-size // 64)
        zeros = np.frombuffer(data, "<i8", levels, 16)
        planes = np.frombuffer(data, "<u8", levels * words, 16 + 8 * levels).reshape(levels, words)
        ones = np.frombuffer(data, "<u4", offset=16 + 8 * levels * (1 + words)).reshape(levels, -1)
        return cls(size, zeros, planes, ones)

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        word, bits = divmod(place, 64)
        block = word // self.BLOCK
        whole = self.planes[level, block * self.BLOCK : word]
        part = int(self.planes[level, word]) & ((1 << bits) - 1) if bits else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(whole).sum()) + part.bit_count()

    def _select(self, level: int, one: bool, k: int) -> int:
        """Place of the k-th (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if one else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, place: int) -> int:
        out = 0
        for k in range(len(self.zeros)):
            bit = int(self.planes[k, place // 64]) >> (place % 64) & 1
            ones = self._rank(k, place)
            place = int(self.zeros[k]) + ones if bit else place - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` lie below the last plane."""
        low, high = 0, stop
        if token >> len(self.zeros):
            return 0, 0
        for k in range(len(self.zeros)):
            a, b = self._rank(k, low), self._rank(k, high)
            if token >> (len(self.zeros) - 1 - k) & 1:
                low, high = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of ``token`` before ``stop``."""
        low, high = self._range(token, self.size if stop is None else stop)
        return high - low

    def find(self, token: int, k: int = 0) -> int:
        """Place of the k-th (from 0) occurrence of ``token``; -1 if there are fewer."""
        low, high = self._range(token, self.size)
        if k >= high - low:
            return -1
        place = low + k
        for level in reversed(range(len(self.zeros))):
            one = place >= self.zeros[level]
            place = self._select(level, bool(one), place - int(self.zeros[level]) if one else place)
        return place

    def ids(self) -> np.ndarray:
        """All ids, unpacked from the last plane up."""
        levels = len(self.zeros)
        now = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for k in reversed(range(levels)):
            bit = np.unpackbits(self.planes[k].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            up = np.empty_like(now)
            up[np.flatnonzero(~bit)] = now[: self.zeros[k]]
            up[np.flatnonzero(bit)] = now[self.zeros[k] :] | now.dtype.type(1 << (levels - 1 - k))
            now = up
        return now.astype("<u4")


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``flat[first[0] : first[0] + size[0]]``, then the same for the next, joined."""
    after = np.cumsum(size)
    place = np.repeat((first - (after - size)).astype(np.int32), size)
    place += np.arange(len(place), dtype=np.int32)
    return flat[place]


class Remembered:
    """The ids of all distinct words met so far; only new ones are encoded."""

    #: Words remembered; beyond them the memory starts afresh.
    MOST = 600_000

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode, self.words = encode, None

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(flat ids, where each word's begin, how many they are) of distinct ``words``."""
        if self.words is None or len(self.words) > self.MOST:
            self.words, self.flat, self.size = words.slice(0, 0), np.zeros(0, "<u4"), np.zeros(0, np.int64)
        place = pc.index_in(words, value_set=self.words)
        missing = pc.is_null(place)
        new, place = words.filter(missing), pc.fill_null(place, 0).to_numpy(zero_copy_only=False).copy()
        if len(new):
            place[missing.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
            flat, size = self.encode(new)
            self.words = pa.concat_arrays([self.words, new])
            self.flat, self.size = np.concatenate((self.flat, flat)), np.concatenate((self.size, size))
            self.first = np.cumsum(self.size) - self.size
        elif not len(self.words):
            return self.flat, self.size, self.size
        return self.flat, self.first[place], self.size[place]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that takes a line break for a space
    and never merges across one.

    Each distinct word is encoded once, also over several batches, and a word of Latin letters
    without the full stop or comma after it, which is always a token of its own.  Such
    words go through a copy of the tokenizer without the patterns that they cannot match."""

    END = "</w>"
    #: Letters that are lower-cased alike everywhere and have no shorter composed form.
    LATIN = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{148}\x{14A}-\x{17E}]+[.,]?$"
    #: Words given to the tokenizer at once.
    SLICE = 20_000

    def __init__(self, tokenizer: str):
        self.full = Tokenizer.from_str(tokenizer)
        self.plain = Tokenizer.from_str(tokenizer)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends = np.zeros(self.full.get_vocab_size(), bool)
        for piece, i in self.full.get_vocab().items():
            self.ends[i] = piece.endswith(self.END)
        self.marks = {m: self.full.encode(m, add_special_tokens=False).ids[0] for m in ".,"}
        self.stems, self.others = Remembered(self._encode_stems), Remembered(self._encode_other)

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat, size = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for a in range(0, len(stems), self.SLICE):
            line = " ".join(stems.slice(a, self.SLICE).to_pylist())
            ids = np.array(self.plain.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32)
            flat.append(ids), size.append(np.diff(np.flatnonzero(self.ends[ids]), prepend=-1))
        return np.concatenate(flat).astype("<u4"), np.concatenate(size)

    def _encode_latin(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids per word) of words that match LATIN."""
        stems = pc.utf8_lower(pc.utf8_rtrim(words, characters=".,")).dictionary_encode()
        flat, first, size = self.stems(stems.dictionary)
        mark = np.zeros(len(words), "<u4")
        marked = np.zeros(len(words), bool)
        for sign, i in self.marks.items():
            has = pc.ends_with(words, sign).to_numpy(zero_copy_only=False)
            mark[has], marked = i, marked | has
        which = stems.indices.to_numpy()
        own = size[which] + marked
        # A marked word takes one id more than its stem; the surplus one is overwritten.
        ids = gather(np.append(flat, np.uint32(0)), first[which], own)
        ids[np.cumsum(own)[marked] - 1] = mark[marked]
        return ids, own

    def _encode_other(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        flat, size = [np.zeros(0, "<u4")], []
        for a in range(0, len(words), self.SLICE):
            found = [e.ids for e in self.full.encode_batch_fast(words.slice(a, self.SLICE).to_pylist(), add_special_tokens=False)]
            size += map(len, found)
            flat.append(np.fromiter(chain.from_iterable(found), "<u4"))
        return np.concatenate(flat), np.array(size, np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string array without nulls."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        latin = pc.match_substring_regex(words.dictionary, self.LATIN)
        one, one_size = self._encode_latin(words.dictionary.filter(latin))
        two, two_first, two_size = self.others(words.dictionary.filter(pc.invert(latin)))
        latin = latin.to_numpy(zero_copy_only=False)
        first, size = np.zeros(len(latin), np.int64), np.zeros(len(latin), np.int64)
        first[latin], size[latin] = np.cumsum(one_size) - one_size, one_size
        first[~latin], size[~latin] = len(one) + two_first, two_size
        which = words.indices.to_numpy()
        ids = gather(np.concatenate((one, two)), first[which], size[which])
        stops = np.append(0, np.cumsum(size[which]))[np.cumsum(pc.list_value_length(parts).to_numpy())]
        return np.split(ids, stops[:-1])


def text_slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + most, "right")))
        yield a, b
        a = b


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Writes the ids of every text, each followed by ``end_id``, and returns the folder.
    The tokenizer's file is read here and travels with the job."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        # A worker process keeps a broadcast value while it lives, and the encoder with it.
        shared = spark.sparkContext.broadcast({"tokenizer": file.read()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_here, number = shared.value, TaskContext.get().partitionId() << 32
        if "encoder" not in held_here:
            held_here["encoder"] = WordEncoder(held_here["tokenizer"])
        encoder = held_here["encoder"]
        end = np.array([end_id], "<u4")
        docs_held, ids_held, held = [], [], 0

        def shard() -> pa.RecordBatch:
            joined = np.concatenate([x for ids in ids_held for x in (ids, end)])
            columns = [[number], [held], [docs_held], [[len(x) + 1 for x in ids_held]], [WaveletMatrix.of(joined).to_bytes()]]
            longs = pa.list_(pa.int64())
            types = {"shard": pa.int64(), "n_tokens": pa.int64(), "doc_ids": longs, "doc_sizes": longs, "matrix": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        for batch in batches:
            keys, texts = batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "")
            for a, b in text_slices(texts, ENCODED_BYTES):
                for key, ids in zip(keys[a:b], encoder.encode(texts.slice(a, b - a))):
                    docs_held.append(key), ids_held.append(ids)
                    held += len(ids) + 1
                    if held >= SHARD_TOKENS:
                        yield shard()
                        number += 1
                        docs_held, ids_held, held = [], [], 0
        if held:
            yield shard()
        del docs_held, ids_held
        pa.default_memory_pool().release_unused()  # the worker process lives on

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(max(total // PARTITION_BYTES, min(8, total >> 20)) + 1, "doc_id").sortWithinPartitions("doc_id")
    path = new_run_dir(spark, "token-shards")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)
    return path


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in a folder that :func:`write_shards` returned."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """(shard, before): the number of ids in all shards before each one."""
    group = F.shiftright("shard", 32).alias("group")
    groups = shards.groupBy(group).agg(F.sum("n_tokens").alias("n"))  # one row per written partition
    earlier = groups.select("group", (F.sum("n").over(Window.orderBy("group")) - F.col("n")).alias("earlier"))
    within = F.sum("n_tokens").over(Window.partitionBy("group").orderBy("shard")) - F.col("n_tokens")
    return shards.select("shard", "n_tokens", group).withColumn("within", within).join(earlier, "group").select(
        "shard", (F.col("earlier") + F.col("within")).alias("before")
    )


def stored_documents(shards: DataFrame) -> DataFrame:
    """Per document, read back from its shard: doc_id, start (ids before it in the whole
    corpus), n_tokens, ids_crc32 (of the ids as little-endian 32-bit integers).  Shards
    are unpacked where they are read; only these short rows are joined."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard, docs, sizes, matrix = (c[k] for c in batch.columns)
                ids, sizes = WaveletMatrix.from_bytes(matrix.as_buffer()).ids(), sizes.values.to_numpy()
                stops = np.cumsum(sizes)
                sums = [zlib.crc32(ids[b - n : b]) for n, b in zip(sizes.tolist(), stops.tolist())]
                columns = [pa.repeat(shard, len(sizes)), docs.values, pa.array(stops - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = shards.select("shard", "doc_ids", "doc_sizes", "matrix").mapInArrow(unpack, "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(shard_starts(shards), "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_counts(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """(shard, token, n, first): occurrences of each id per shard and the place of the
    first, answered from the bit-planes."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, matrix in zip(batch.shard, batch.matrix):
                held = WaveletMatrix.from_bytes(matrix)
                yield pd.DataFrame([(shard, t, held.count(t), held.find(t)) for t in tokens], columns=["shard", "token", "n", "first"])

    return shards.select("shard", "matrix").mapInPandas(ask, "shard long, token long, n long, first long")
