"""Store a corpus as token ids in wavelet-matrix files and read it back.

A file holds one shard: the ids of consecutive documents (by ``doc_id``), each
followed by the end id. The ids' bits are kept in planes, highest bit first;
before each further plane the ids are stably split by the current bit, zeros in
front. With counts of ones per block, a plane answers rank and select, so one
compressed file gives the id at any place (``access``), how often an id occurs
up to a place (``rank``) and where its n-th occurrence lies (``select``) without
being unpacked as a whole.

Shards are Parquet rows written by Spark, so they work on any store that Spark
writes to: ``shard``, ``first`` (ids in all shards before it), ``docs``, ``ends`` (the
documents' ids and last positions) and ``planes``. Null and empty texts hold
the end id alone. Repeated ``doc_id`` values are kept as separate documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanfold.llm.common import written
from scanfold.operators.joins import small_side
from scanfold.sources.tables import table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SHARD_BYTES = 8_000_000
SLICE_ROWS = 2_000
FIRST = -2**63  # the place of documents without an id
MARK = "\x01"  # stands between pieces that are encoded as one text
JOINED = 50
SENTENCE_MARKS = ".,;:!?"
BLOCK = 512  # bits per count of ones


class WaveletMatrix:
    """Token ids in bit planes with rank, select and access."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes  # each plane: packed bits, little-endian in a byte
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(np.pad(p, (0, -len(p) % (BLOCK // 8)))
                                                                   .reshape(-1, BLOCK // 8)).sum(1, dtype=np.int64))])
                     for p in planes]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(np.max(ids, initial=0)).bit_length())
        planes, ids = [], np.asarray(ids, np.uint16 if depth <= 16 else np.uint32)
        for b in reversed(range(depth)):
            bit = (ids & ids.dtype.type(1 << b)) != 0
            planes.append(np.packbits(bit, bitorder="little"))
            ids = np.concatenate([ids.compress(~bit), ids.compress(bit)])
        return cls(len(ids), planes)

    def to_bytes(self) -> list[bytes]:
        return [zlib.compress(p.tobytes(), 1) for p in self.planes]

    @classmethod
    def from_bytes(cls, n: int, planes: list[bytes]) -> WaveletMatrix:
        return cls(n, [np.frombuffer(zlib.decompress(p), np.uint8) for p in planes])

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones before place ``i``."""
        block = i // BLOCK
        part = self.planes[level][block * BLOCK // 8:(i + 7) // 8].copy()
        if i & 7 and len(part):
            part[-1] &= (1 << (i & 7)) - 1
        return int(self.ones[level][block]) + int(np.bitwise_count(part).sum())

    def access(self, i: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value = value << 1 | bit
            i = zeros + ones if bit else i - ones
        return value

    def _range(self, value: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``i`` lie after the last split."""
        start, depth = 0, len(self.planes)
        if value >> depth:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, i)
            start, i = (zeros + a, zeros + b) if value >> (depth - 1 - level) & 1 else (start - a, i - b)
        return start, i

    def rank(self, value: int, i: int) -> int:
        """How often ``value`` occurs before place ``i``."""
        start, end = self._range(value, i)
        return end - start

    def select(self, value: int, k: int) -> int:
        """Place of the occurrence number ``k`` (from 0) of ``value``; -1 beyond the last."""
        start, end = self._range(value, self.n)
        if k < 0 or start + k >= end:
            return -1
        i = start + k
        for level in reversed(range(len(self.planes))):
            one = i >= self.zeros[level]
            target = i - self.zeros[level] if one else i
            counts = self.ones[level] if one else np.minimum(np.arange(len(self.ones[level])) * BLOCK, self.n) - self.ones[level]
            block = int(np.searchsorted(counts, target, "right")) - 1
            bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
            i = block * BLOCK + int(np.flatnonzero(bits == one)[target - int(counts[block])])
        return i

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the splits plane by plane from the last."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for b, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, bitorder="little")[:self.n].astype(bool)
            out = np.empty_like(ids)
            zeros = self.n - int(bit.sum())
            out[np.flatnonzero(~bit)], out[np.flatnonzero(bit)] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << b)
            ids = out
        return ids


class Pieces:
    """Ids of pieces of text between white space, each distinct piece encoded once while it is remembered.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its pieces in order. Where it also reads words of the letters a-z
    whole, in either case alike and apart from sentence marks behind them
    (``by_word``), "The", "the" and "the," share one piece, and such words go
    straight to the vocabulary's model.
    """

    def __init__(self, tokenizer, most: int = 1_000_000):
        self.tokenizer, self.most = tokenizer, most
        self.mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        self.by_word = self._reads_words(tokenizer)
        self.clear()

    @staticmethod
    def _reads_words(tokenizer) -> bool:
        """Whether a word with all pairs of letters stays whole; added tokens that end like a word could cut others."""
        word = "".join(a + b for a in ascii_lowercase for b in ascii_lowercase)
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
                re.search(f"[A-Za-z][{SENTENCE_MARKS}]*$", x.content) for x in tokenizer.get_added_tokens_decoder().values()):
            return False
        text = tokenizer.normalizer.normalize_str(word.upper() + SENTENCE_MARKS)
        return [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] == [word, SENTENCE_MARKS]

    def clear(self) -> None:
        self.known, self.sizes, self.flat = {}, array("q"), array("I")

    def learn(self, pieces: list[str]) -> np.ndarray:
        """The places of ``pieces`` among those remembered."""
        if len(self.known) > self.most:
            self.clear()
        words, others = [], []
        for x in dict.fromkeys(x for x in pieces if x not in self.known):
            (words if self.by_word and x.isascii() and x.isalpha() else others).append(x)
        for new, ids_of in ((words, self.encoded_words), (others, self.encoded)):
            for i in range(0, len(new), 5_000):
                part = new[i:i + 5_000]
                ids, sizes = ids_of(part)
                self.known.update(zip(part, range(len(self.sizes), len(self.sizes) + len(part))))
                self.sizes.frombytes(sizes.astype(np.int64).tobytes())
                self.flat.frombytes(ids.tobytes())
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encoded``, for lower-case words that the vocabulary reads whole."""
        found = [[x.id for x in tokens] for tokens in map(self.tokenizer.model.tokenize, words)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and each piece's number of ids.

        Many pieces in one text cost less than one by one. Their ends show by the
        mark's id, unless that occurs in a piece or is more than one id.
        """
        def ids_of(texts: list[str]) -> list[list[int]]:
            return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        if len(self.mark) == 1:
            texts = [f" {MARK} ".join([*pieces[i:i + JOINED], ""]) for i in range(0, len(pieces), JOINED)]
            ids = np.concatenate([np.array(x, np.uint32) for x in ids_of(texts)])
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(pieces):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        found = ids_of(pieces)
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            texts = pc.replace_substring_regex(texts, rf"([A-Za-z])([{SENTENCE_MARKS}]+)(\s|$)", r"\1 \2\3")
        pieces = pc.ascii_split_whitespace(texts)
        per_text = np.diff(pieces.offsets.to_numpy())
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary
        if self.by_word:
            distinct = pc.if_else(pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct)
        at = self.learn(distinct.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
        size, flat = np.array(self.sizes), np.array(self.flat, np.uint32)
        each = size[at]
        ends = np.cumsum(each)
        ids = flat[np.repeat((np.cumsum(size) - size)[at] - (ends - each), each) + np.arange(int(each.sum()))]
        return ids, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])])


@lru_cache(1)
def _pieces(path: str) -> Pieces:
    """The pieces known to this Python worker, which later tasks use again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
    return Pieces(Tokenizer.from_file(path))


def _encoder(path: str, kind: str, bounds: list[int]):
    """Ids of every document, with the number of its range of ``doc_id``; ``bounds`` are the last of all ranges but one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path)
        for batch in batches:
            for i in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                ids, size = pieces.encode(part.column("text"))
                ends = np.cumsum(size)
                with_end = np.insert(ids, ends, END_ID).astype(kind)
                cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * np.dtype(kind).itemsize
                blob = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(with_end.tobytes())])
                place = np.searchsorted(bounds, pc.fill_null(part.column("doc_id"), FIRST).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), part.column("doc_id"), blob], ["partition", "doc_id", "ids"])
    return run


def _shards(kind: str):
    """Wavelet matrices over the sorted documents of one partition, cut at ``SHARD_BYTES`` of ids."""
    def shard(place: int, part: int, docs: list, ids: list[bytes]) -> pd.DataFrame:
        m = WaveletMatrix.build(np.frombuffer(b"".join(ids), kind))
        ends = np.cumsum([len(x) // np.dtype(kind).itemsize for x in ids])
        return pd.DataFrame({"partition": [place], "part": [part], "n": [m.n], "docs": [docs], "ends": [ends], "planes": [m.to_bytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, part, docs, ids, held = 0, 0, [], [], 0
        for batch in batches:
            for place, doc_id, x in zip(batch["partition"], batch["doc_id"], batch["ids"]):
                docs.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(x)
                held += len(x)
                if held >= SHARD_BYTES:
                    yield shard(place, part, docs, ids)
                    part, docs, ids, held = part + 1, [], [], 0
        if docs:
            yield shard(place, part, docs, ids)
    return run


def write_files(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the shards; returns the written files' rows."""
    kind = "<u2" if Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The ranges come from the ids of the documents alone, so that the texts are encoded once.
    shares = [i / parts for i in range(1, parts)]
    bounds = docs.select(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] if shares else []
    ordered = (docs.mapInArrow(_encoder(vocabulary, kind, bounds or []), "partition int, doc_id long, ids binary")
               .repartitionById(parts, "partition").sortWithinPartitions("doc_id"))
    return written(ordered.mapInPandas(
        _shards(kind), "partition int, part int, n long, docs array<long>, ends array<long>, planes array<binary>"), "token-files")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids = WaveletMatrix.from_bytes(row.n, list(row.planes)).decode().astype("<u4")
            starts = np.concatenate([[0], row.ends[:-1]]).astype(np.int64)
            yield pd.DataFrame({"doc_id": pd.array(row.docs, "Int64"), "start": row.first + starts, "n_tokens": row.ends - starts,
                                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, row.ends)]})


def read_digests(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, from the decoded planes."""
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("partition", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return files.join(small_side(firsts, files.count()), ["partition", "part"]).mapInPandas(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_read(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and describe each document from what the files hold."""
    return read_digests(write_files(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return encode_and_read(table(spark, folder, "documents"))
