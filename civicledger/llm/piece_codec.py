"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters. An agenda holds every pair of neighbouring
symbols that form a known piece, best score first and leftmost first among
equals; the best pair is merged and its new neighbours join the agenda, until
none is left. Characters without a piece become byte pieces. The vocabulary
shows which characters never stand side by side inside a piece, so texts are
cut there and each distinct chunk is merged once per worker.

Every whole text is also encoded and decoded with the sentencepiece library, and
a difference stops the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicledger.llm.chunk_memo import ChunkMemo, chunk_starts
from civicledger.llm.text_batch import TextBytes, map_texts, spread

SPACE_MARK = "▁"


class PieceCodec:
    """Encoder and decoder for the bytes of a SentencePiece model file.

    Covers BPE models with byte fallback that leave the text as it is and put a
    space in front of it; other models are refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as formats

        spec = formats.ModelProto.FromString(model)
        kinds = formats.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != formats.TrainerSpec.BPE
            or not spec.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(p.type == kinds.USER_DEFINED for p in spec.pieces)
        ):
            raise ValueError("only BPE models with byte fallback, identity normalization and a dummy prefix are covered")
        self.library = SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.UNUSED)}
        self.cost = {p: -spec.pieces[i].score for p, i in self.ids.items()}
        self.byte_ids = [0] * 256
        surface = [b""] * len(spec.pieces)
        for piece, i in self.ids.items():
            surface[i] = piece.replace(SPACE_MARK, " ").encode()
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                surface[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.UNKNOWN:
                surface[i] = " ⁇ ".encode()
        self.surface_bytes = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_length = np.array([len(s) for s in surface])
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.cuts = self._cuts()
        self.memo = ChunkMemo(self._merge_all)

    def _cuts(self) -> np.ndarray:
        """Cut between ASCII characters that no piece holds side by side, and before
        a space after any other character if no piece has a space inside."""
        ascii_only = np.zeros(256, bool)
        ascii_only[:128] = True
        cut = np.outer(ascii_only, ascii_only)
        inner_space = False
        for piece in self.ids:
            for left, right in zip(piece, piece[1:]):
                inner_space |= right == SPACE_MARK != left
                left, right = left.replace(SPACE_MARK, " "), right.replace(SPACE_MARK, " ")
                if left < "\x80" and right < "\x80":
                    cut[ord(left), ord(right)] = False
        if not inner_space:
            cut[128:, 0x20] = True
            cut[SPACE_MARK.encode()[-1], 0x20] = False  # the mark itself reads as a space
        return cut.reshape(-1)

    def _merge_all(self, chunks: list[bytes]) -> list[list[int]]:
        return [self.merge(c.decode().replace(" ", SPACE_MARK)) for c in chunks]

    def merge(self, text: str) -> list[int]:
        """Ids of a text in which spaces are marks, merged through the agenda."""
        cost, n = self.cost, len(text)
        size = [1] * n  # characters of the symbol that starts here; 0 inside a symbol
        before = list(range(-1, n - 1))  # where the symbol before this one starts
        agenda = [(cost[p], i, 2) for i in range(n - 1) if (p := text[i : i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, i, length = heappop(agenda)
            right = i + size[i]
            if not size[i] or right >= n or size[i] + size[right] != length:
                continue  # one of the two symbols has been merged since
            size[i], size[right], after = length, 0, i + length
            if after < n:
                before[after] = i
                if (p := text[i : after + size[after]]) in cost:
                    heappush(agenda, (cost[p], i, len(p)))
            if i and (p := text[before[i] : after]) in cost:
                heappush(agenda, (cost[p], before[i], len(p)))
        out, i = [], 0
        while i < n:
            piece = text[i : i + size[i]]
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
            i += size[i]
        return out

    def encode(self, text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        spaced = text.padded(b" ")
        return self.memo.token_ids(spaced, *chunk_starts(spaced, self.cuts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBytes:
        """The texts that ids stand for, without the space in front."""
        lengths = self.surface_length[ids]
        data = self.surface_bytes[spread(self.surface_start[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        first = ends[:-1][np.diff(ends) > 0]
        extra = np.zeros(len(data), bool)
        extra[first] = data[first] == 0x20
        dropped = np.concatenate([[0], np.cumsum(extra)])
        return TextBytes(data[~extra], ends - dropped[ends])

    def check(self, text: TextBytes, ids: np.ndarray, offsets: np.ndarray, decoded: TextBytes) -> None:
        """Compare the ids and the decoded texts of all texts with the library's."""
        for i in range(len(text)):
            whole = text.data[text.offsets[i] : text.offsets[i + 1]].tobytes().decode()
            own = ids[offsets[i] : offsets[i + 1]].tolist()
            back = decoded.data[decoded.offsets[i] : decoded.offsets[i + 1]].tobytes()
            if own != self.library.encode(whole) or back != self.library.decode(own).encode():
                raise ValueError(f"encoding differs from the sentencepiece library for a text that begins {whole[:80]!r}")


def digits(most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each id below `most`, its decimal digits and a comma in a row of bytes, and which bytes of the row count."""
    width = len(str(most)) + 1
    rows = np.array([f"{i},".ljust(width) for i in range(most)], f"S{width}").view(np.uint8).reshape(most, width)
    return rows, rows != 0x20


_codecs: dict[str, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """One codec per worker and model, so that chunks stay known between tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", carry: Sequence[str] | None = None, with_ids: bool = True, with_text: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text in UTF-8) and, if asked for, ids and the
    decoded text. A null text counts as empty: no ids. Repeated rows are encoded
    alike; an input column with the name of a new one is left out. The model
    file is read on the driver and sent to the workers.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def compute(part: TextBytes) -> dict[str, np.ndarray | pa.Array]:
        codec = codec_of(model)
        ids, offsets = codec.encode(part)
        back = codec.decode(ids, offsets)
        codec.check(part, ids, offsets, back)
        rows, shown = _digits_of(codec)
        shown = shown[ids]
        written = rows[ids][shown].tobytes()
        ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[offsets].tolist()
        decoded, at = back.data.tobytes(), back.offsets.tolist()
        out = {
            "n_tokens": np.diff(offsets),
            "ids_sha256": pa.array([hashlib.sha256(written[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
        }
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
        if with_text:
            out["decoded"] = pa.array([decoded[a:b].decode(errors="replace") for a, b in zip(at, at[1:])], pa.string())
        return out

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids + ", decoded string" * with_text
    return map_texts(docs, compute, added, text, carry)


_digit_rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _digits_of(codec: PieceCodec) -> tuple[np.ndarray, np.ndarray]:
    n = len(codec.surface_length)
    if n not in _digit_rows:
        _digit_rows[n] = digits(n)
    return _digit_rows[n]
