"""Token ids of documents in seekable zstandard files.

Each shard file holds one independent zstandard frame per document (its token
ids as little-endian unsigned 32-bit integers), then a skippable frame with the
documents' ids, then the seek table of the zstandard seekable format: for every
frame its compressed size, its decompressed size and a checksum (the low 32
bits of XXH64 of the content). A reader finds the table from the end of the
file and decompresses only the documents it wants.

Tasks write shards under unique names and report them in a manifest table.
Only shards in the manifest belong to the archive, so a lost executor or a
repeated task leaves at most an unused file.

Null text counts as empty: such a document holds only the end id. A null
document id is stored as the smallest 64-bit integer and read back as null.
Repeated ids keep all their rows; an empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.catalog import materialize, table_path, work_dir

END_ID = 2
NO_DOC_ID = -(1 << 63)

# The zstandard seekable format: skippable frames and the seek table's footer.
_IDS_MAGIC, _SEEK_MAGIC, _FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80

# White space as byte-level BPE splits it; a piece is one run of it and the
# word after it. No token crosses a border between pieces.
_SPACE = "".join(map(chr, (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Most pieces are a word and perhaps punctuation, which are split between the
# two; these skip the tokenizer's splitting and go straight to its merges.
_WORD = re.compile("( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-&(-/:-@[-`{-~]*)")
_KNOWN_PIECES = 400_000
_LONG_PIECE = 40

MANIFEST = "shard int, path string, n_docs long, n_tokens long"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte: the byte's
    own character where that is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of short pieces.

    Once ``_KNOWN_PIECES`` are known they become the older ones, of which only
    those met again are kept, so memory stays bounded and common pieces stay."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._letters = _byte_letters()

    def forget_older(self) -> None:
        """Frees the older pieces, for work that follows in the same process."""
        self._older = {}

    def _merge(self, word: str) -> bytes:
        ids = self._known.get(word) or self._older.get(word)
        if ids is None:
            tokens = self._tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self._letters))
            ids = self._known[word] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [PIECE.findall(t or "") for t in texts]
        if len(self._known) > _KNOWN_PIECES:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        new = set().union(*pieces).difference(known)
        again = new.intersection(older)
        known.update((piece, older[piece]) for piece in again)
        new = list(new - again)
        other = []
        for piece in new:
            word = _WORD.fullmatch(piece)
            if word:
                known[piece] = self._merge(word[1]) + (self._merge(word[2]) if word[2] else b"")
            else:
                other.append(piece)
        for k in range(0, len(other), 10_000):
            part = other[k:k + 10_000]
            for piece, e in zip(part, self._tokenizer.encode_batch(part, add_special_tokens=False)):
                known[piece] = np.array(e.ids, dtype="<u4").tobytes()
        out = [b"".join([known[p] for p in ps]) for ps in pieces]
        for piece in new:
            if len(piece) > _LONG_PIECE:
                del known[piece]
        return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_path)


class ShardWriter:
    """Writes frames in order, then the document ids and the seek table."""

    def __init__(self, stream, level: int = 1):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._ids: list[int] = []

    def add(self, doc_id: int, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack("<III", len(frame), len(content),
                                     xxhash.xxh64_intdigest(content) & 0xFFFFFFFF)
        self._ids.append(doc_id)

    def finish(self) -> None:
        ids = np.array(self._ids, dtype="<i8").tobytes()
        self._stream.write(struct.pack("<II", _IDS_MAGIC, len(ids)) + ids)
        self._entries += struct.pack("<III", len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)
        footer = struct.pack("<IBI", len(self._entries) // 12, _CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(struct.pack("<II", _SEEK_MAGIC, len(self._entries) + 9) + self._entries + footer)


def read_shard(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Yields (document id, tokens before it in the shard, content) in file
    order. With ``wanted``, only those documents are read and decompressed."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        size = file.size()
        n, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC or not flags & _CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(file.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(table[:, 0])])
        tokens = np.concatenate([[0], np.cumsum(table[:, 1])]) // 4
        ids = np.frombuffer(file.read_at(int(table[-1, 0]) - 8, int(begin[n - 1]) + 8), "<i8").tolist()
        decompressor = zstandard.ZstdDecompressor()
        for k, doc_id in enumerate(ids):
            if wanted is not None and doc_id not in wanted:
                continue
            content = decompressor.decompress(file.read_at(int(table[k, 0]), int(begin[k])))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table[k, 2]:
                raise ValueError(f"frame {k} of {path} fails its checksum")
            yield doc_id, int(tokens[k]), content


def write_archive(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encodes ``text`` of every document and writes the archive in ascending
    ``doc_id`` order. Returns the manifest, one row per shard; ``shard`` gives
    the order. ``folder`` and ``tokenizer_path`` must be open to all executors."""
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = stream = None
        n_docs = n_bytes = 0
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                store, inner = fs.FileSystem.from_uri(path)
                store.create_dir(os.path.dirname(inner))
                stream = store.open_output_stream(inner, compression=None)
                writer = ShardWriter(stream)
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                contents = _encoder(tokenizer_path).encode(part.column(1).to_pylist())
                for doc_id, content in zip(part.column(0).fill_null(NO_DOC_ID).to_pylist(), contents):
                    writer.add(doc_id, content + end)
                    n_docs, n_bytes = n_docs + 1, n_bytes + len(content) + 4
        if writer is not None:
            writer.finish()
            stream.close()
            _encoder(tokenizer_path).forget_older()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
                "n_docs": [n_docs], "n_tokens": [n_bytes // 4]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(docs.sparkSession, ordered.mapInArrow(write, MANIFEST), "token-manifest")


def archive_digest(manifest: DataFrame) -> DataFrame:
    """Reads an archive back: per document its id, ``start`` (the tokens of all
    documents before it), ``n_tokens`` and the CRC-32 of its ids as stored."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, content in read_shard(path):
                    rows.append((None if doc_id == NO_DOC_ID else doc_id, before + start,
                                 len(content) // 4, zlib.crc32(content)))
                    if len(rows) == 10_000:
                        yield _digest_batch(rows)
                        rows = []
                yield _digest_batch(rows)

    shards = manifest.select(
        "path", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))
    return (shards.repartition(max(1, manifest.count()))
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenized_digest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes the token archive of ``docs`` to the shared work folder and
    returns what its files hold, one row per document."""
    folder = work_dir(docs.sparkSession, "token-archive")
    return archive_digest(write_archive(docs, folder, tokenizer_path))


def token_archive_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token archive of all documents, read back and digested per document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return tokenized_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
