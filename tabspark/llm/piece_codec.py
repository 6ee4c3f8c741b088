"""SentencePiece encoding and decoding that keeps every piece's place in the original text.

Text is normalised through the model's compiled character map: at each place the longest mapped
prefix is replaced, and each byte written remembers the source byte it came from. The vocabulary
then cuts the normalised text into pieces, and the remembered alignment projects every piece back
to a span of bytes of the original text. Decoding the ids gives the normalised text again.

Defined results: a NULL text counts as empty and has no ids; ids hold no begin or end marks. Spans
are half-open byte offsets into the UTF-8 text. The space written before the first word has an
empty span of its own at 0, and a byte piece has the span of its byte.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb

from tabspark.llm.rows import map_slices, texts, tokenizer_path
from tabspark.llm.wordtable import WordTable

SPACE = "▁"


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 prefixes and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob[4: 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]
        # Only texts with a character that begins some mapped prefix need the walk.
        self.first = {b for b in range(256) if self.units and self._child(self._root(), b)}

    def _root(self) -> int:
        return self._offset(self.units[0])

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _child(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        label = self.units[at] & 0x800000FF if at < len(self.units) else -1
        return at if label == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:]."""
        base, found = self._root(), None
        for k in range(at, len(text)):
            node = self._child(base, text[k]) if text[k] else None
            if node is None:
                break
            unit = self.units[node]
            base = node ^ self._offset(unit)
            if unit >> 8 & 1:  # a prefix ends here; its value lies at the zero label
                start = self.units[base] & 0x7FFFFFFF
                found = k + 1 - at, self.replacements[start:self.replacements.index(0, start)]
        return found


class PieceCodec:
    def __init__(self, path: str):
        model = model_pb.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models that mark spaces after words, or not at all, aren't handled")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.decoder = sentencepiece.SentencePieceProcessor(model_file=path)
        # The cutter gets text that is normalised already, so its own map is emptied.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(
            model_proto=model.SerializeToString())
        kinds = model_pb.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode())
                                 for p in model.pieces], np.int64)
        long = [p.piece for p in model.pieces if len(p.piece) > 1 and p.type != kinds.BYTE]
        # Where no piece runs on into a space, merging can't either, and words are cut one by one.
        apart = (model.trainer_spec.byte_fallback
                 and model.trainer_spec.model_type == model_pb.TrainerSpec.BPE
                 and not any(p.type == kinds.USER_DEFINED for p in model.pieces)
                 and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long))
        self.known_bytes = model.trainer_spec.byte_fallback
        line = "\n" if apart and not any("\n" in p for p in long) else ""
        self.segment = re.compile(
            f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (f"|{line}" if line else "")
            if apart else r"(?s:.+)")
        self.segments = WordTable(self._cut)

    def _cut(self, segment: str) -> tuple[bytes, bytes]:
        """Ids and byte lengths of the pieces of a normalised segment, as packed integers."""
        if self.known_bytes:
            ids = np.array(self.cutter.encode(segment), np.int32)
            return ids.tobytes(), self.lengths[ids].astype(np.int32).tobytes()
        pieces = self.cutter.encode(segment, return_type="proto").pieces
        return (np.array([p.id for p in pieces], np.int32).tobytes(),
                np.array([p.end - p.begin for p in pieces],
                         np.int32).tobytes())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source's byte."""
        raw = text.encode()
        if self.map.first or self.squeeze:
            out, source = self._walk(raw)
        else:
            out, source = raw, np.arange(len(raw) + 1)
        if not out:
            return "", np.zeros(1, np.int64)
        if self.prefix:
            out, source = b" " + out, np.concatenate([source[:1], source])
        wide = np.ones(len(out) + 1, np.int64)
        wide[:-1][np.frombuffer(out, np.uint8) == 32] = len(SPACE.encode())
        return out.decode(errors="replace").replace(" ", SPACE), np.repeat(source, wide)

    def _walk(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        """Longest-prefix replacement; with ``squeeze``, single spaces between words only."""
        out, source, at, end = bytearray(), [], 0, 0
        while at < len(raw):
            found = self.map.longest(raw, at) if raw[at] in self.map.first else None
            if found:
                size, new = found
            else:
                size = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
                new = raw[at:at + size]
            same = not found
            if self.squeeze and (not out or out[-1] == 32):
                new = new.lstrip(b" ")
            if new:
                source += range(at, at + size) if same and len(new) == size else [at] * len(new)
                out += new
                end = at + size
            at += size
        if self.squeeze:
            while out.endswith(b" "):
                out.pop()
                end = source.pop()
        return bytes(out), np.array([*source, end], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end of each piece in the UTF-8 text."""
        normal, source = self.normalise(text)
        cut = [*map(self.segments.__getitem__, self.segment.findall(normal))]
        ids = np.frombuffer(b"".join([c[0] for c in cut]), np.int32)
        edges = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.frombuffer(b"".join([c[1] for c in cut]), np.int32), out=edges[1:])
        spans = source[edges].astype(np.int32)
        return ids, spans[:-1], spans[1:]

    def decode(self, ids: list[int]) -> str:
        return self.decoder.decode(ids)


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec per worker and file, so that its tables outlive a task."""
    return PieceCodec(path)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def encode_texts(docs: DataFrame, path: str, decode: bool = False,
                 more: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ids, starts and ends of every text, and with ``decode`` also ``decoded``, the text
    that its ids give. ``path`` names the model file, which every executor must be able to
    open. The columns ``more`` come along; rows keep their order."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = codec(path)
        ids, starts, ends = zip(*map(pieces.encode, batch.column("text").to_pylist()))
        columns = [batch.column("doc_id"), *map(_lists, (ids, starts, ends))]
        names = ["doc_id", "ids", "starts", "ends"]
        if decode:
            columns.append(pa.array([pieces.decode(x.tolist()) for x in ids], pa.string()))
            names.append("decoded")
        columns += [batch.column(c) for c in more]
        return pa.RecordBatch.from_arrays(columns, [*names, *more])

    return map_slices(texts(docs, "doc_id", "text", *more), encode,
                      "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"
                      + (", decoded string" if decode else "")
                      + "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in more))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id and the text of each row's ``ids``; NULL ids give the empty text."""

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids").to_pylist()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([codec(path).decode(x or []) for x in ids],
                                              pa.string())], ["doc_id", "text"])

    return map_slices(encoded.select("doc_id", "ids"), decode, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: the number of ids, digests of the ids and of the decoded text, and the bytes
    of the original text that the pieces' spans cover."""
    return encode_texts(docs, path, decode=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0))
         - F.coalesce(F.get("starts", F.lit(0)), F.lit(0))).alias("covered_bytes"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                            tokenizer_path("piece_bpe_32k.model"))
