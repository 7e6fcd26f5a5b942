"""Exact token counts of whole texts, however long.

The tokenizer is byte-level: white space opens a token and never stands inside
one.  So white space that follows another character always starts a token,
whatever comes before, and a text can be cut there without changing its tokens.
Texts of ordinary length are cut at all these places and each distinct piece is
encoded once.  Huge texts are encoded in overlapping chunks with offsets.  Two
chunks are spliced at a place of that kind where both start a token; if their
overlap has none, it is widened.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.encoding import tokenizer_file
from shoplens.llm.tables import map_batches, read_table

#: Characters encoded at a time, and by which two chunks overlap at first.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: Pieces kept per worker before the store starts afresh, which bounds its memory.
KEPT_PIECES = 800_000
TOKEN_LIMIT = 512

_STABLE = re.compile(r"(?<=\S)\s")
#: White space before a space, or a byte that stands for something else in pieces.
_UNUSUAL = re.compile(r"\s |\s\n|\x00")
_LAST_MARK = re.compile(rb"(?<=[a-z])([,.])(?=[ \n])")


class TokenCounter:
    """Counts the tokens that a byte-level tokenizer gives whole texts."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
                 kept_pieces: int = KEPT_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        self.chunk, self.overlap, self.kept_pieces = chunk, overlap, kept_pieces
        self.known: dict[bytes, int] = {}

    def count(self, text: str) -> int:
        if len(text) > self.chunk + self.overlap:
            return self._count_huge(text)
        if _UNUSUAL.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return self._count_pieces(text.encode())

    def _count_pieces(self, data: bytes) -> int:
        """Pieces start at a space, which is left out, at a line feed, or at a zero byte for no white space."""
        pieces = (b"\0" + _LAST_MARK.sub(rb" \0\1", data).replace(b"\n", b" \n")).split(b" ")
        found = list(map(self.known.get, pieces))
        if None in found:
            missing = list({piece for piece, size in zip(pieces, found, strict=True) if size is None})
            if len(self.known) + len(missing) > self.kept_pieces:
                self.known.clear()
            texts = [(piece.removeprefix(b"\0") if piece[:1] in (b"\0", b"\n") else b" " + piece).decode()
                     for piece in missing]
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            new = dict(zip(missing, map(len, encoded), strict=True))
            self.known.update(new)
            found = [new[piece] if size is None else size for piece, size in zip(pieces, found, strict=True)]
        return sum(found)

    def _starts(self, text: str, start: int, stop: int) -> list[int]:
        """Where in ``text`` the tokens of one chunk start."""
        encoded = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        return [start + first for first, _ in encoded.offsets]

    def _count_huge(self, text: str) -> int:
        total = joint = start = 0
        stop = self.chunk + self.overlap
        left = self._starts(text, start, stop)
        while stop < len(text):
            splice, overlap = None, self.overlap
            while splice is None:
                following = max(start, stop - overlap)
                end = stop + max(self.chunk, overlap)
                right = self._starts(text, following, end)
                splice = self._splice(text, max(following, joint), stop, left, right)
                if following == start:
                    break
                overlap *= 2
            if splice is not None:
                total += sum(joint <= first < splice for first in left)
                joint = splice
            start, stop, left = following, end, right
        return total + sum(first >= joint for first in left)

    @staticmethod
    def _splice(text: str, start: int, stop: int, left: list[int], right: list[int]) -> int | None:
        """The first place after ``start`` that must start a token and does so in both chunks."""
        both = set(left).intersection(right)
        return next((found.start() for found in _STABLE.finditer(text, start + 1, stop)
                     if found.start() in both), None)


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """This worker's counter."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, over_limit``.

    NULL and empty texts have no bytes and no tokens.  Rows without an id and
    repeated rows are counted like any other; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"))

    def count(batch: pa.RecordBatch) -> dict:
        counter = token_counter(tokenizer)
        return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                "n_tokens": [counter.count(text) for text in batch["text"].to_pylist()]}

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (map_batches(rows, count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
