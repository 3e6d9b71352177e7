"""Byte-level BPE: texts to token ids and back, with a local rank file.

Every match of the split pattern is encoded on its own and no text is ever read as a special
token, so decoding the ids gives back the exact bytes of the text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, slices, text_or_empty, without

#: Split pattern of the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Longer texts are encoded piece by piece, so that memory follows the piece.
PIECE_CHARS = 1 << 18

# A space or line feed after a character that isn't white space: no match spans this point, and
# what follows is matched as if the text began here.
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
# White space as the split pattern knows it. Its lookahead overflows the library's stack on very long runs.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{4096,}")
_encodings: dict[str, tiktoken.Encoding] = {}


def read_ranks(path: str) -> bytes:
    """The rank file's content. Vocabularies have a fixed size of about a megabyte."""
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for a rank file's content, built once per process."""
    key = hashlib.sha256(ranks).hexdigest()
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[key] = tiktoken.Encoding(
            key, pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        )
    return _encodings[key]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries, each piece at least ``size`` characters but the last."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoder: tiktoken.Encoding, text: str, size: int = PIECE_CHARS) -> np.ndarray:
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The pattern takes a run of white space whole, but for the last character before a word.
        end = run.end() - (run.end() < len(text))
        ids += map(encoder.encode_ordinary, pieces(text[start:run.start()], size))
        ids.append(encoder._encode_single_piece(text[run.start():end]))
        start = end
    ids += map(encoder.encode_ordinary, pieces(text[start:], size))
    return np.concatenate([np.array(part, dtype="<u4") for part in ids])


def encode_documents(docs: DataFrame, ranks: bytes, column: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``ids_sha256`` to every row.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers. Null and
    empty texts have no tokens. Rows are independent: repeated rows and ids stay as they are.
    Columns of ``docs`` with one of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value)
        for (texts,) in (part for batch in batches for part in slices((batch,))):
            ids = [encode_text(encoder, text.as_py() or "") for text in texts]
            sizes = np.array([len(x) for x in ids], dtype=np.int64)
            values = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                        pa.array(values),
                    ),
                    pa.array(sizes),
                    pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                ],
                names=["token_ids", "n_tokens", "ids_sha256"],
            )

    encoded = arrow_function(
        docs.sparkSession, encode, "struct<token_ids:array<int>,n_tokens:bigint,ids_sha256:string>"
    )
    rest = without(docs, "token_ids", "n_tokens", "ids_sha256")
    kept = [F.col(f"`{c}`") for c in rest.columns]
    return docs.select(*kept, encoded(text_or_empty(column)).alias("__encoded")).select(
        *kept, "__encoded.*"
    )


def decode_documents(docs: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids decode to no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(shared.value)
        for (lists,) in (part for batch in batches for part in slices((batch.fill_null([]),))):
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield pa.array(
                [encoder.decode_bytes(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])],
                pa.binary(),
            )

    decoded = arrow_function(docs.sparkSession, decode, "binary")
    return without(docs, "decoded").withColumn("decoded", decoded(F.col(column)))
