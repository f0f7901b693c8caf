"""Token counts of whole texts under a byte-level byte-pair vocabulary.

A count needs no token ids in its result: each piece of a text starts as one
symbol per byte and every merge removes one symbol, so the count is the number of
symbols less the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.llm.words import small_batches
from rivulet.sources.landing import read_table

#: The published split pattern of this vocabulary family.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of each table of counts that a worker keeps, some 20 MB.
REMEMBERED = 200_000
#: Stands for the count of a word that can't be told without what surrounds it.
UNCLEAR = -(1 << 60)
#: A merge is one number: its rank in the high half, the id of the merged symbol in the low half.
ID = 0xFFFFFFFF
RANK = ~ID
#: Stands for the merge of two symbols that the vocabulary doesn't join; above every merge.
NO_MERGE = 1 << 64
#: Pieces of up to so many bytes are merged by looking through all their pairs.
SHORT_PIECE = 64


def byte_characters() -> list[str]:
    """The printable character that the vocabulary file writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PieceCounts(dict):
    """Tokens of each piece seen so far. A piece is merged once and then looked up.

    At most ``REMEMBERED`` pieces are kept; others are merged each time they occur.
    """

    def __init__(self, vocabulary: dict):
        super().__init__()
        ids = vocabulary["model"]["vocab"]
        self.symbols = [ids[c] for c in byte_characters()]
        self.merges = {}
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 32 | ids[right]] = rank << 32 | ids[left + right]
        self.special = [t["content"] for t in vocabulary.get("added_tokens", [])]

    def __reduce__(self):
        return _restored, (self.symbols, self.merges, self.special)

    def __missing__(self, piece: str) -> int:
        found = self.merged(piece.encode("utf-8", "replace"))
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = found
        return found

    def merged(self, piece: bytes) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left."""
        return (self.short_merged if len(piece) <= SHORT_PIECE else self.long_merged)(piece)

    def short_merged(self, piece: bytes) -> int:
        """``merged`` for few symbols, where a search through all pairs beats a heap."""
        pair_rank = self.merges.get
        symbol = [self.symbols[b] for b in piece]
        merges = [pair_rank(left << 32 | right, NO_MERGE) for left, right in zip(symbol, symbol[1:])]
        while merges and (lowest := min(merges)) != NO_MERGE:
            at = merges.index(lowest)
            joined = symbol[at] = lowest & ID
            del symbol[at + 1], merges[at]
            if at:
                merges[at - 1] = pair_rank(symbol[at - 1] << 32 | joined, NO_MERGE)
            if at < len(merges):
                merges[at] = pair_rank(joined << 32 | symbol[at + 1], NO_MERGE)
        return len(symbol)

    def long_merged(self, piece: bytes) -> int:
        """``merged`` with a heap, so that time grows little faster than the piece."""
        pair_rank = self.merges.get
        symbol = [self.symbols[b] for b in piece]
        count = size = len(symbol)
        symbol.append(-1)
        heap = []
        for at in range(size - 1):
            merge = pair_rank(symbol[at] << 32 | symbol[at + 1])
            if merge is not None:
                heap.append(merge & RANK | at)
        if not heap:
            return count
        heapify(heap)
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        while heap:
            entry = heappop(heap)
            at = entry & ID
            gone = after[at]
            merge = pair_rank(symbol[at] << 32 | symbol[gone])
            if merge is None or merge & RANK != entry & RANK:
                continue
            joined = symbol[at] = merge & ID
            symbol[gone] = -1
            count -= 1
            follows = after[at] = after[gone]
            before[follows] = at
            merge = pair_rank(joined << 32 | symbol[follows])
            if merge is not None:
                heappush(heap, merge & RANK | at)
            ahead = before[at]
            if ahead >= 0:
                merge = pair_rank(symbol[ahead] << 32 | joined)
                if merge is not None:
                    heappush(heap, merge & RANK | ahead)
        return count


def _restored(symbols: list, merges: dict, special: list) -> PieceCounts:
    counts = PieceCounts.__new__(PieceCounts)
    counts.symbols, counts.merges, counts.special = symbols, merges, special
    return counts


class WordCounts(dict):
    """Tokens of each word seen so far, with the space before it.

    A piece starts at every space that a visible character follows, whatever comes before
    it. So a text split at its spaces can be counted word by word, unless one of the words
    is empty or starts with another blank: that word is ``UNCLEAR``.
    """

    def __init__(self, pieces: Callable[[str], list[str]], counts: PieceCounts):
        super().__init__()
        self.pieces, self.counts = pieces, counts

    def __missing__(self, word: str) -> int:
        if word.isascii() and word.isalpha():
            # Letters are one piece; it needs no place in the table of pieces too.
            found = self.counts.merged(b" " + word.encode())
        elif not word or word[0].isspace():
            found = UNCLEAR
        else:
            found = self.whole(" " + word)
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = found
        return found

    def whole(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, self.pieces(text)))

    def count(self, text: str) -> int:
        first, *words = text.split(" ")
        found = sum(map(self.__getitem__, words))
        return self.whole(text) if found < 0 else found + self.whole(first)


class TokenCounter:
    """Counts the tokens of texts; special strings inside a text are one token each."""

    def __init__(self, vocabulary: dict):
        self.counts = PieceCounts(vocabulary)
        self.words = None

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "words": None}

    def __call__(self, texts: Iterator[str | None]) -> list[int]:
        if self.words is None:
            self.words = WordCounts(regex.compile(PIECES).findall, self.counts)
        tokens, special = self.words.count, self.counts.special
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        found = []
        for text in texts:
            if not text:
                found.append(0)
            elif any(s in text for s in special):
                parts = cut.split(text)
                found.append(len(parts) - 1 + sum(map(tokens, parts)))
            else:
                found.append(tokens(text))
        return found


def read_vocabulary(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_counts(
    docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens", keep_text: bool = True
) -> DataFrame:
    """Add the token count of each whole text in column ``text`` as long ``into``.

    ``vocabulary`` is the path of a byte-level vocabulary in JSON, read where the job
    starts; its tables are broadcast (their size is that of the vocabulary). NULL and
    empty texts have 0 tokens. Other columns pass through; a column already named
    ``into`` is replaced. Without ``keep_text`` the texts are left out of the result, so
    they need not come back from Python. One narrow pass, no shuffle.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(read_vocabulary(vocabulary)))
    counted = docs.drop(into)
    kept = counted if keep_text else counted.drop(text)
    names = kept.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            tokens = pa.array(counter.value(batch.column(text).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, tokens], [*names, into])

    return counted.mapInArrow(count, StructType([*kept.schema, StructField(into, LongType())]))


def document_token_counts(
    spark: SparkSession, root: str, vocabulary: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = vocabulary or default_vocabulary()
    docs = read_table(spark, root, "documents").selectExpr(
        "doc_id", "text", "coalesce(cast(octet_length(text) as long), 0L) as n_bytes"
    )
    counted = with_token_counts(docs, path)
    return counted.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} as over_limit")
