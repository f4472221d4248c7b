"""Byte-level BPE with a sentencepiece model built from a rank file.

A rank file lists byte strings in the order in which they were merged.  The model gets one
piece for each of them, every byte written as one character, scored by its negative rank:
sentencepiece then joins the neighbours whose union has the lowest rank first, which is
what byte-level BPE does.  Normalisation is the identity.  Texts are first split into
pre-tokens by the vocabulary's pattern, and each is encoded on its own.  Decoding maps the
pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb

#: Splits a text into contractions, words, numbers, marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 500_000

_FIRST = 0x100  # byte b is written as the character with this number plus b
_TO_CHARS = {b: _FIRST + b for b in range(256)}
_TO_BYTES = {_FIRST + b: b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    model = model_pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_TO_CHARS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one task."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern)
        names = (self._pieces.id_to_piece(k) for k in range(self._pieces.get_piece_size() - 1))
        self._bytes = [name.translate(_TO_BYTES).encode("latin-1") for name in names]
        self._whole = {token: np.uint32(k).tobytes() for k, token in enumerate(self._bytes)}
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, unsigned 32-bit."""
        words = self._split.findall(text)
        new = [w for w in set(words) if w not in self._known]
        if new:
            if len(self._known) > REMEMBERED:
                self._known.clear()
                new = list(set(words))
            raw = [w.encode() for w in new]
            merged = self._pieces.encode([r.decode("latin-1").translate(_TO_CHARS) for r in raw], num_threads=1)
            # A pre-token that is a token itself stays whole, whether or not merges lead to it.
            self._known.update(
                (w, self._whole.get(r) or np.array(ids, "<u4").tobytes()) for w, r, ids in zip(new, raw, merged)
            )
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


def _run(rows: DataFrame, source: str, model: bytes, out: str, kind: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)
    encoding = out == "ids"

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                column = part.column(source)
                if encoding:
                    made = [bpe.encode(t.as_py() or "").tobytes() for t in column]
                else:
                    made = [bpe.decode(np.frombuffer(t.as_py() or b"", "<u4")) for t in column]
                kept = [c for c, name in zip(part.columns, part.schema.names) if name != source]
                yield pa.record_batch([*kept, pa.array(made, pa.binary())], [*names, out])

    names = [c for c in rows.columns if c != source]
    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != source)
    return rows.mapInArrow(applied, f"{types}{out} {kind}")


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) per row of ``documents`` (doc_id, text): token ids of the whole text as
    little-endian unsigned 32-bit integers.  A NULL text counts as empty and has no ids.
    Other columns are ignored."""
    return _run(documents.select("doc_id", "text"), "text", model, "ids", "binary")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the bytes of the text in column ``decoded`` instead of ``ids``."""
    return _run(encoded, "ids", model, "decoded", "binary")


def load_model(folder: str | None = None) -> bytes:
    """Model of the multilingual rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return serialize_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))
