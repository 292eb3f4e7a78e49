"""SentencePiece encoding as a streaming Viterbi search, and decoding.

The search goes over a text once and keeps, for each boundary between characters,
the best last piece that ends there.  Only a window as long as the longest piece can
still change the future, so ids are committed as soon as the paths back from all
boundaries of that window meet in one.  Memory doesn't grow with the text.

For a unigram model the best path has the highest sum of scores.  For a BPE model a
path survives if merging its characters gives just these pieces; exactly one does at
each boundary.  The ids are those of the SentencePiece library; where two paths of a unigram
model have equal scores, the library may choose the other.

Where two neighbouring characters stand together in no piece, all paths meet.
Texts are cut there, and the ids of the stretches met lately are remembered until the task ends.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from feedmart.llm.storage import releasing

SPACE = "\u2581"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class PieceCodec:
    """Encoder and decoder for one model file of the unigram or BPE type."""

    def __init__(self, model: bytes, remembered: int = 250_000):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        if not self.unigram and proto.trainer_spec.model_type != BPE:
            raise ValueError("only unigram and BPE models are supported")
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        spec = proto.normalizer_spec
        self.plain = not (spec.precompiled_charsmap or spec.remove_extra_whitespaces) and (
            spec.add_dummy_prefix and spec.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix)
        self.library = SentencePieceProcessor(model_proto=model)
        self.prefixed = spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        # Whether each beginning of a piece is a piece itself.
        self.begun = {piece[:n]: piece[:n] in self.ids for piece in self.ids for n in range(1, len(piece) + 1)}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.scores.values(), default=0) - 10
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == BYTE] if proto.trainer_spec.byte_fallback else []
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.texts = [p.piece.encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.texts[self.unknown] = " \u2047 ".encode()
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        self.limit = remembered
        self.forget()

    def forget(self) -> None:
        """Drop all that was remembered of texts; the vocabulary stays."""
        self.recent, self.older = {}, {}
        self.pairs, self.n_pairs = defaultdict(dict), 0

    def normalized(self, text: str) -> str:
        """The text as the model sees it: normalised by its rules, with visible spaces."""
        if self.plain:
            return SPACE + text.replace(" ", SPACE) if text else ""
        return self.library.normalize(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without start and end marks."""
        out: list[int] = []
        recent = self.recent
        for stretch in STRETCH.findall(self.normalized(text)):
            if (ids := recent.get(stretch)) is None:
                ids = self._remember(stretch)
            out += ids
        return out

    def _remember(self, stretch: str) -> tuple[int, ...]:
        if (ids := self.older.get(stretch)) is None:
            ids = tuple(self._cut(stretch))
        if len(self.recent) >= self.limit:
            self.older = dict(self.recent)
            self.recent.clear()
        if len(stretch) <= 64:
            self.recent[stretch] = ids
        return ids

    def _cut(self, text: str) -> list[int]:
        """Search each part between certain boundaries; parts met before are looked up."""
        joined = self.joined
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined]
        if not cuts:
            return self.search(text)
        out: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            part = text[start:end]
            out += self.recent.get(part) or self._remember(part)
        return out

    def search(self, text: str) -> list[int]:
        """Streaming Viterbi over one stretch of normalised text."""
        ids, begun, length = self.ids, self.begun.get, len(text)
        last, score = {0: ""}, {0: 0.0}  # by boundary: the best last piece, and the path's score
        out: list[int] = []
        done, pause = 0, min(length - 1, 4 * self.longest)
        for start in range(length):
            if (before := last.get(start)) is None:
                continue
            after = self.pairs[before]
            for end in range(start + 1, length + 1):
                piece = text[start:end]
                if not (whole := begun(piece)):
                    if whole is None:
                        break
                elif self.unigram:
                    total = score[start] + self.scores[piece]
                    if end not in last or total > score[end]:
                        last[end], score[end] = piece, total
                elif end not in last:
                    if (stays := after.get(piece)) is None:
                        stays = self._stays(before, piece)
                    if stays:
                        last[end] = piece
            if start + 1 not in last and text[start] not in ids:
                last[start + 1], score[start + 1] = text[start], score.get(start, 0) + self.unknown_score
            if start >= pause:
                # Follow the boundaries that the search can go on from back until they meet.
                alive = {length} if start + 1 == length else {b for b in last if b > start}
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - len(last[latest]))
                meet, path = alive.pop(), []
                while meet > done:
                    path.append(last[meet])
                    meet -= len(last[meet])
                for piece in reversed(path):
                    out += (ids[piece],) if piece in ids else self._ids(piece)
                    done += len(piece)
                pause = min(length - 1, done + 4 * self.longest)
                if start + 1 < length:
                    for old in [b for b in last if b < done]:
                        del last[old]
                        score.pop(old, None)
        return out

    def _ids(self, piece: str) -> list[int]:
        if (i := self.ids.get(piece)) is not None:
            return [i]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]

    def _stays(self, before: str, piece: str) -> bool:
        """Whether merging the characters of two neighbouring pieces gives just these two."""
        if self.n_pairs > 4 * self.limit:
            self.pairs.clear()
            self.n_pairs = 0
        parts = [*before, *piece] if before in self.ids else [*piece]
        while len(parts) > 1 and before + piece not in (self.ids if before in self.ids else ()):
            merged = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            i = merged.index(max(merged))
            if merged[i] == -np.inf:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        self.n_pairs += 1
        known = self.pairs[before][piece] = parts == ([before, piece] if before in self.ids else [piece])
        return known

    def decode(self, ids) -> str:
        """The text of ids; for a model that changes no characters, exactly what was encoded."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if self.prefixed and text[:1] == " " else text


@cache
def codec(file: str) -> PieceCodec:
    with open(file, "rb") as f:
        return PieceCodec(f.read())


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and restored of every document.

    ``restored`` tells whether decoding the ids gives the text back, as it does unless
    the model's rules alter it or the text itself holds the model's sign for a space.
    A NULL or empty text has no ids.  Rows that repeat a doc_id are encoded each.  Other columns are
    ignored.  ``model`` is a model file that all executors can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    texts = [t or "" for t in part["text"].to_pylist()]
                    ids = [np.array(pieces.encode(t), np.int32) for t in texts]
                    sizes = np.array([len(i) for i in ids], np.int64)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(ids)))
                    same = [pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array(sizes), lists, pa.array(same)],
                        ["doc_id", "n_tokens", "token_ids", "restored"])
        finally:
            pieces.forget()  # the codec outlives the task in its worker process

    return docs.select("doc_id", "text").mapInArrow(
        releasing(run), "doc_id bigint, n_tokens bigint, token_ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with the 32k-piece model of ``TOKENIZER_DIR``."""
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
