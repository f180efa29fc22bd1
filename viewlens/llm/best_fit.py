"""Packing of whole documents into windows by online best fit with a fixed number of open windows."""

from __future__ import annotations

import itertools
import json
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class OpenBins:
    """Bins that are open at one time, at most `most`. Bit f of `free` is set while some open bin has f places left."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count = size, most, 0
        self.free = 0
        self.bins: defaultdict[int, list[int]] = defaultdict(list)
        self.numbers = itertools.count()

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.count -= 1
        return number

    def _lowest(self, bits: int) -> int:
        return (bits & -bits).bit_length() - 1

    def place(self, length: int) -> tuple[int, int]:
        """The number of the fullest open bin that an item fits in, and its place there. Without one, a new bin opens.

        Where that would be one too many, the fullest bin closes.
        """
        fitting = self.free >> length
        if fitting:
            space = length + self._lowest(fitting)
            number = self._take(space)
        else:
            space, number = self.size, next(self.numbers)
            if length < self.size and self.count == self.most:
                self._take(self._lowest(self.free))
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.size - space


# A word of letters up to U+00FF and the ASCII punctuation after it. Word tokenizers split it there and nowhere else.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
# Stands for the end of a word within tokens. UTF-8 has no such byte.
WORD_END = b"\xff"


def ranks_with_word_ends(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary as bytes. In its written form, bytes that don't print are shifted to 256 and up."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printed]
    values = {chr(byte): byte for byte in printed} | {chr(256 + at): byte for at, byte in enumerate(others)}
    raw = lambda token: bytes(values[character] for character in token)
    return {raw(token.removesuffix("</w>") or token) + WORD_END * (token.endswith("</w>") and token != "</w>"): rank for token, rank in vocabulary.items()}


class WordTokens:
    """Token ids of texts, for byte-level tokenizers that ignore white space and the case of letters, and mark word ends.

    Each word's ids are worked out once; the first `kept` words stay in memory, which holds all common ones. Plain words are
    merged by tiktoken, which takes a sixth of the time, and all others by the tokenizer itself.
    """

    def __init__(self, tokenizer: str, kept: int = 1 << 19):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer, self.kept, self.known = Tokenizer.from_str(tokenizer), kept, {}
        ranks = ranks_with_word_ends(json.loads(tokenizer)["model"]["vocab"])
        self.merged = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def _ids(self, word: bytes) -> list[int]:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        letters, marks = plain.groups()
        if not letters.isascii():
            letters = letters.decode().lower().encode()
        return self.merged(letters + WORD_END) + (self.merged(marks + WORD_END) if marks else [])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit numbers."""
        # Marks such as <|endoftext|> are tokens only as they are written.
        raw = [text.encode() for text in texts]
        words = [(text if b"<|" in text else text.lower()).split() for text in raw]
        known = self.known
        new = [word for word in set().union(*words) if word not in known]
        for word in new:
            ids = self._ids(word)
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
        found = [b"".join(map(known.__getitem__, own)) for own in words]
        for word in new[len(new) - max(0, len(known) - self.kept) :]:
            del known[word]
        return found


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


def pack(
    df: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", window: int = 4096, end_id: int = 1, open_windows: int = 1024, chunk_chars: int = 1 << 22
) -> DataFrame:
    """Put documents into sequences of at most `window` tokens, whole wherever they fit.

    `tokenizer` is a tokenizer file's JSON, of the kind that `WordTokens` takes. Each document ends with `end_id`. Longer ones are cut into
    pieces of `window` tokens, the last of which may be shorter. Every piece goes to the fullest open sequence
    that has room. Texts are read in chunks of about `chunk_chars` characters, and each chunk's longest pieces are placed first.
    Nothing is shuffled, and sequences hold only documents of one task.

    Returns one row per piece: the document's id, `piece` (from 0), `start` (tokens of the document before it),
    `length`, `ids` (little-endian unsigned 32-bit), `sequence_id` and `offset` within the sequence. A null or
    empty text gives one piece that holds only `end_id`. Repeated rows are packed as often as they occur, other
    columns are left out, and an empty table gives an empty one.
    """
    kinds = {"piece": T.IntegerType(), "ids": T.BinaryType()}
    names = ("piece", "start", "length", "ids", "sequence_id", "offset")
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType)] + [T.StructField(name, kinds.get(name, T.LongType())) for name in names])
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        bins = OpenBins(window, open_windows)
        first = TaskContext.get().partitionId() << 32

        def packed(documents: pa.Array, texts: list[str]) -> pa.RecordBatch:
            pieces = []
            for row, ids in enumerate(tokens.encode(texts)):
                ids += end
                pieces += [(row, at, ids[4 * at * window : 4 * (at + 1) * window]) for at in range(-(-len(ids) // (4 * window)))]
            pieces.sort(key=lambda piece: -len(piece[2]))
            lengths = [len(ids) // 4 for _, _, ids in pieces]
            places = [bins.place(length) for length in lengths]
            rows, at = [p[0] for p in pieces], [p[1] for p in pieces]
            columns = [pa.array(at, pa.int32()), pa.array([i * window for i in at], pa.int64()), pa.array(lengths, pa.int64()), pa.array([p[2] for p in pieces], pa.binary())]
            columns += [pa.array([first + number for number, _ in places], pa.int64()), pa.array([offset for _, offset in places], pa.int64())]
            return pa.RecordBatch.from_arrays([documents.take(pa.array(rows, pa.int64())), *columns], names=schema.names)

        for rows in batches:
            start, texts, held = 0, [], 0
            for text in rows.column(1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= chunk_chars:
                    yield packed(rows.column(0).slice(start, len(texts)), texts)
                    start, texts, held = start + len(texts), [], 0
            if texts:
                yield packed(rows.column(0).slice(start), texts)

    return df.select(id_col, text_col).mapInArrow(run, schema)
