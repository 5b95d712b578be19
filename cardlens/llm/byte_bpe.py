"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once where the job is submitted and broadcast (under a
megabyte), so executors need no copy of it. Texts are encoded whole: a long
text is cut where a word ends and white space begins, which no match of the
split pattern crosses, and very long white space is encoded by itself, so the
ids equal those of an uncut text. Decoding joins
raw bytes and therefore also works on ids that split a character.

Null counts as an empty text. Control strings such as ``<|endoftext|>`` are
ordinary text. Every input column is kept; an existing column with the name of
the output is replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

# The split pattern that the public rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
PIECE_CHARS = 1 << 16
# White space as the split pattern sees it. The pattern's own matcher fails on very long runs.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = re.compile(f"(?<!{BLANK}){BLANK}{{1000,}}")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in order, cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Codec:
    """Encoder and decoder for the content of one rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.names = [str(i) for i in range(self.bpe.n_vocab)]

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            # A run is one match as a whole at the end of a text; elsewhere its last character belongs to what follows.
            end = run.end() - (run.end() < len(text))
            ids += self._encode_pieces(text[start : run.start()]) + self.bpe._encode_single_piece(text[run.start() : end])
            start = end
        return ids + self._encode_pieces(text[start:])

    def _encode_pieces(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return self.bpe.encode_ordinary(text)
        return [i for piece in pieces(text) for i in self.bpe.encode_ordinary(piece)]

    def decode(self, ids: list[int] | None) -> bytes:
        return self.bpe.decode_bytes(ids or [])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _with_column(df: DataFrame, source: str, name: str, kind, convert) -> DataFrame:
    """``df`` plus a column made from ``source`` by ``convert(list) -> arrow array``."""
    kept = [f for f in df.schema.fields if f.name != name]

    def run(batches):
        for batch in batches:
            made = convert(batch.column(source).to_pylist())
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, made], names=[*[f.name for f in kept], name])

    return df.mapInArrow(run, StructType([*kept, StructField(name, kind)]))


def _broadcast_ranks(df: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text."""
    ranks = _broadcast_ranks(df, ranks_path)
    return _with_column(df, text, ids, ArrayType(IntegerType()), lambda texts: pa.array([codec(ranks.value).encode(t) for t in texts], pa.list_(pa.int32())))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the raw bytes that each list of token ids stands for."""
    ranks = _broadcast_ranks(df, ranks_path)
    return _with_column(df, ids, data, BinaryType(), lambda rows: pa.array([codec(ranks.value).decode(r) for r in rows], pa.binary()))


def round_trip_digests(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of each text, and SHA-256 of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so that ids of a large corpus need not be stored to be verified.
    """
    ranks = _broadcast_ranks(df, ranks_path)
    schema = StructType([df.schema[id_col], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])

    def run(batches):
        for batch in batches:
            c, counts, of_ids, of_bytes = codec(ranks.value), [], [], []
            for t in batch.column(text):
                ids = c.encode(t.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(c.names.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(c.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], names=schema.names)

    return df.select(id_col, text).mapInArrow(run, schema)
