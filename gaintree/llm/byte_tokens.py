"""Encode texts with a byte-level vocabulary of merges, and decode them.

Frequent words come with their ids from an automaton that all tasks map into memory; any
other word is merged exactly, pair by pair.  A word here is a stretch of text that no token
crosses: it begins before white space that follows another character.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path, table_path
from .text_bytes import SPACE, blocks, utf8
from .word_automaton import WordAutomaton, compile_words

VOCABULARY = "byte_bpe_50k.json"
#: Words that make up at least one in so many are frequent, so there are never more than that.
FREQUENT = 250_000
BLOCK = 4_000_000
#: Pieces of a word in byte-level vocabularies: endings, letters, digits, signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces of up to so many bytes are merged side by side, longer ones each by themselves.
SIDE_BY_SIDE = 64
#: Stands for the rank of a pair that is never merged.
UNMERGED = np.int64(2**62)


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``start`` and have ``count`` places."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


class Vocabulary:
    """Ids, merges and added tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.split_rule = Tokenizer.from_file(path).pre_tokenizer
        # printable characters stand for their own byte, the rest of the bytes for characters from 256 on
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in own} | {
            chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
        self.of_byte = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.of_byte[byte] = ids[char]
        self.size = max([*ids.values(), *self.added.values()]) + 1
        contents = [b""] * self.size
        for token, number in ids.items():
            contents[number] = bytes(byte_of[c] for c in token)
        for token, number in self.added.items():
            contents[number] = token.encode()
        self.lengths = np.fromiter(map(len, contents), np.int64, self.size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(contents), np.uint8)
        merges = stored["model"]["merges"]
        pairs = np.array([ids[left] * self.size + ids[right] for left, right in merges], np.int64)
        self.joined = np.array([ids[left + right] for left, right in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair is merged, or ``UNMERGED``."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], UNMERGED)

    def merge_long(self, ids: np.ndarray) -> list[int]:
        """Join neighbours, the earliest merge first and the leftmost pair of it, until none is left."""
        size, rank = len(ids), self.ranks(ids[:-1], ids[1:])
        ids, after, before = ids.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(rank.tolist()) if r < UNMERGED]
        heapq.heapify(waiting)
        known = {}
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if j == size or (ids[i], ids[j]) != (left, right):
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < size:
                    pair = ids[k], ids[after[k]]
                    if pair not in known:
                        known[pair] = int(self.ranks(*np.array(pair)))
                    if known[pair] < UNMERGED:
                        heapq.heappush(waiting, (known[pair], k, *pair))
        return [x for x in ids if x >= 0]

    def merge(self, ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces side by side: each round joins the earliest pair of every piece.

        Takes and returns the ids of all pieces one after another, and their number in each.
        """
        piece = np.repeat(np.arange(len(size)), size)
        rank = np.full(len(ids), UNMERGED)
        rank[:-1] = np.where(piece[1:] == piece[:-1], self.ranks(ids[:-1], ids[1:]), UNMERGED)
        ready = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            on = least < UNMERGED
            ready.append((piece[~on], ids[~on]))
            piece, ids, rank, least = piece[on], ids[on], rank[on], least[on]
            at = np.flatnonzero(rank == least)
            at = at[np.r_[True, piece[at[1:]] != piece[at[:-1]]][:len(at)]]
            ids[at] = self.joined[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            piece, ids, rank = piece[keep], ids[keep], rank[keep]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            near, last = near[near < len(ids) - 1], near[near == len(ids) - 1]
            rank[last] = UNMERGED
            rank[near] = np.where(piece[near] == piece[near + 1], self.ranks(ids[near], ids[near + 1]), UNMERGED)
        owner, merged = (np.concatenate(x) for x in zip(*ready)) if ready else (piece, ids)
        return merged[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))

    def pieces(self, word: str) -> list[str]:
        """Cut a word where no merge reaches across, by the rule of byte-level vocabularies.

        Added tokens stand alone.  Letters from U+0530 on include some that the installed
        expressions know and the vocabulary does not, so its own rule cuts them.
        """
        for token in self.added:
            if token in word:
                parts = [self.pieces(part) for part in word.split(token)]
                return [piece for part in parts for piece in (token, *part)][1:]
        if word.isascii() or max(word) < "\u0530":
            return PIECE.findall(word)
        return [word[a:b] for _, (a, b) in self.split_rule.pre_tokenize_str(word)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and their number in each."""
        cut = [self.pieces(word) for word in words]
        coded = pa.array([piece for pieces in cut for piece in pieces], pa.large_string()).dictionary_encode()
        data, offsets = utf8(coded.dictionary)
        size, ids = np.diff(offsets), self.of_byte[data]
        special = {coded.dictionary.index(token).as_py(): [number] for token, number in self.added.items()}
        special.pop(-1, None)
        for i in np.flatnonzero(size > SIDE_BY_SIDE).tolist():
            if i not in special:
                special[i] = self.merge_long(ids[offsets[i]:offsets[i + 1]])
        plain = np.ones(len(size), bool)
        plain[list(special)] = False
        merged, count = self.merge(ids[np.repeat(plain, size)], size[plain])
        number = np.zeros(len(size), np.int64)
        number[plain] = count
        first = np.cumsum(number) - number
        for i, found in special.items():
            first[i], number[i] = len(merged), len(found)
            merged = np.r_[merged, found]
        piece = coded.indices.to_numpy()
        per_word = np.fromiter(map(len, cut), np.int64, len(cut))
        before = np.r_[0, np.cumsum(number[piece])]
        return merged[spread(first[piece], number[piece])], np.diff(before[np.r_[0, np.cumsum(per_word)]])


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def _automaton(name: str) -> WordAutomaton:
    return WordAutomaton(SparkFiles.get(name))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words one after another, and where each text's words begin, with the end last.

    A word ends before white space that follows a visible ASCII character or a two-byte
    letter.  No token holds a visible character and then white space, so none is cut.
    """
    data, offsets = utf8(texts)
    x = np.r_[np.zeros(2, np.uint8), data]
    visible = ((x[1:-1] > 0x20) & (x[1:-1] < 0x80)) | ((x[1:-1] >= 0x80) & (x[:-2] >= 0xC3) & (x[:-2] < 0xE0))
    begins = np.r_[SPACE[data] & visible, False]
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    return words, np.searchsorted(cuts, offsets)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, frequent: WordAutomaton | None) -> tuple[
        np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and where each text's begin, with the end last."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    data, bounds = np.frombuffer(coded.dictionary.buffers()[2] or b"", np.uint8), np.frombuffer(
        coded.dictionary.buffers()[1], np.int64)[:len(coded.dictionary) + 1]
    rank = np.full(len(coded.dictionary), -1)
    if frequent:
        rank = frequent.ranks(data, bounds[:-1], bounds[1:])
    rare, seen = rank < 0, rank >= 0
    count, first = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
    flat, count[rare] = vocabulary.encode_words(
        coded.dictionary.filter(pa.array(rare)).cast(pa.large_string()).to_pylist())
    first[rare] = np.cumsum(count[rare]) - count[rare]
    if seen.any():
        start, stop = frequent.ends[rank[seen]], frequent.ends[rank[seen] + 1]
        count[seen] = stop - start
        first[seen] = len(flat) + np.cumsum(count[seen]) - count[seen]
        flat = np.r_[flat, frequent.values[spread(start, count[seen])]]
    word = coded.indices.to_numpy()
    return flat[spread(first[word], count[word])], np.r_[0, np.cumsum(count[word])][offsets]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """Texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
    size = vocabulary.lengths[ids]
    data = memoryview(vocabulary.bytes[spread(vocabulary.starts[ids], size)])
    at = np.r_[0, np.cumsum(size)][offsets].tolist()
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(at, at[1:])]


def frequent_words(documents: DataFrame, vocabulary: str, frequent: int = FREQUENT) -> str:
    """Count the words of all texts, compile the frequent ones, and give the file to all executors.

    Returns the name under which tasks find it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK):
            coded = split_words(block.column("text"))[0].dictionary_encode()
            times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary.cast(pa.binary()), pa.array(times, pa.int64())], ["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, size = _vocabulary(vocabulary).encode_words(batch.column("word").cast(pa.string()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(size)], pa.int32()), pa.array(ids, pa.int32()))], ["word", "ids"])

    spark = documents.sparkSession
    counts = cut_lineage(documents.select("text").mapInArrow(count, "word binary, n bigint")
                         .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    chosen = counts.where(F.col("n") * frequent >= total).select("word").mapInArrow(encode, "word binary, ids array<int>")
    path = scratch_path(spark, "frequent-words")
    automaton = compile_words({bytes(word): ids for word, ids in chosen.collect()})
    # written by the file system of the shared folder, which every executor copies the file from
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    stream.write(automaton)
    stream.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encoded_documents(documents: DataFrame, vocabulary: str, words: str) -> DataFrame:
    """``doc_id, ids`` of every text; a null or empty text has no ids.

    ``words`` comes from :func:`frequent_words`, over these documents or others.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK):
            ids, offsets = encode_texts(block.column("text"), _vocabulary(vocabulary), _automaton(words))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decoded_documents(encoded: DataFrame, vocabulary: str, columns: str = "doc_id bigint, text string") -> DataFrame:
    """Texts of documents given by ``doc_id, ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            texts = decode_ids(lists.flatten().to_numpy(), offsets, _vocabulary(vocabulary))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, columns)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode its ids, and return the number of ids and digests of both."""
    words = frequent_words(documents, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK):
            ids, offsets = encode_texts(block.column("text"), _vocabulary(vocabulary), _automaton(words))
            texts, data = decode_ids(ids, offsets, _vocabulary(vocabulary)), memoryview(ids.astype("<u4").tobytes())
            at = (4 * offsets).tolist()
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the vocabulary in the folder ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
