"""SentencePiece encoding and decoding as weighted transducers.

A model file is compiled into one machine: the normaliser writes spaces as ``U+2581`` and
puts one before the text, piece arcs read a piece and write its id, and byte arcs write
the bytes of characters that have no piece. The machine's states remember the last piece,
and an arc leads only to pieces that the model's merge rules would leave next to it; arcs
weigh the piece's negative score. Composed with a text, this leaves exactly the
segmentation the model defines, and the tropical shortest path reads it off.

Why neighbours are enough: merges on both sides of a border do not influence each other
until one crosses it, so a segmentation stands if no two neighbours, taken alone, merge
across their border.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.shipping import ship_by_value
from ledgerline.llm import texts
from ledgerline.llm.pieces import PieceEncoder

ship_by_value(__name__)

SPACE = "▁"

# What a worker process remembers before it starts afresh. Several share an executor.
WORDS = 500_000
NEIGHBOURS = 300_000

# Text bytes encoded at a time.
SLICE_BYTES = 1_500_000


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Transducer:
    """The compiled machine of one model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.weight: dict[str, float] = {}
        self.output: dict[str, list[int]] = {}
        self.bytes = [-1] * 256
        self.text: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.text.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                self.weight[piece] = -model.get_score(i)
                self.output[piece] = [i]
                self.text.append(piece.replace(SPACE, " ").encode())
        if min(self.bytes) < 0:
            raise ValueError("the model has no byte fallback")
        # How long pieces with these first two characters get.
        self.reach: dict[str, int] = {}
        for piece in self.weight:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 1), len(piece))
        self.neighbours: dict[tuple[str, str], bool] = {}
        # Bytes that stand side by side in some piece, or inside a character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in self.weight:
            for written in (piece, piece.replace(SPACE, " ")):
                raw = np.frombuffer(written.encode(), np.uint8)
                self.joined[raw[:-1], raw[1:]] = True

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts can be cut for encoding: at their start, and between bytes that no piece joins."""
        start = np.zeros(data.size, bool)
        start[1:] = ~self.joined[data[:-1], data[1:]]
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.nonzero(start)[0]

    def stand(self, left: str, right: str) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` side by side."""
        known = self.neighbours.get((left, right))
        if known is None:
            weight, parts, border = self.weight, list(left + right), len(left)
            while len(parts) > 1:
                best, at = None, 0
                for i in range(len(parts) - 1):
                    w = weight.get(parts[i] + parts[i + 1])
                    if w is not None and (best is None or w < best):
                        best, at = w, i
                if best is None:
                    break
                parts[at: at + 2] = [parts[at] + parts[at + 1]]
            known = parts == [left, right] and len(parts[0]) == border
            if len(self.neighbours) > NEIGHBOURS:
                self.neighbours.clear()
            self.neighbours[left, right] = known
        return known

    def shortest_path(self, word: str) -> list[str]:
        """The pieces of one normalised word.

        States are (place, last piece). The machine accepts one path only, so the first
        complete one is the shortest; long pieces are tried first and states that lead
        nowhere are not entered twice.
        """
        if word in self.weight:
            return [word]
        size, weight, stand, reach = len(word), self.weight, self.stand, self.reach
        path: list[str] = []
        ends = [min(size, reach.get(word[:2], 1))]
        places = [0]
        dead = set()
        while places[-1] < size:
            start, end = places[-1], ends[-1]
            last = path[-1] if path else None
            while end > start:
                piece = word[start:end]
                if (piece in weight or end == start + 1) and (last is None or stand(last, piece)) and (end, piece) not in dead:
                    break
                end -= 1
            if end > start:
                ends[-1] = end - 1
                path.append(piece)
                places.append(end)
                ends.append(min(size, end + reach.get(word[end: end + 2], 1)))
            else:
                dead.add((start, last))
                path.pop()
                places.pop()
                ends.pop()
        return path

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of words as they stand in a text, each with the spaces before it."""
        output, fallback = self.output, self.bytes
        for word in words:
            ids: list[int] = []
            for piece in self.shortest_path(word.replace(" ", SPACE)):
                ids += output.get(piece) or [fallback[b] for b in piece.encode()]
            yield ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids: the machine run backwards, without the first space."""
        return b"".join(map(self.text.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


class TextEncoder:
    """``Transducer`` applied to columns of texts, once per distinct word."""

    def __init__(self, model_file: str):
        self.machine = Transducer(model_file)
        self.words = PieceEncoder(self.machine.encode, self.machine.starts, WORDS)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = pc.fill_null(column, "")
        spaced = pc.binary_join_element_wise(" ", column, "")
        return self.words(*texts.utf8(pc.if_else(pc.equal(column, ""), "", spaced)))


def _encoder(model_file: str | None) -> TextEncoder:
    source = model_file or default_model()
    return texts.kept_in_worker(f"piece encoder {source}", lambda: TextEncoder(source))


def encode(docs: DataFrame, *, text: str = "text", model_file: str | None = None, into: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of every text in the list column ``into`` (replaced if present).

    NULL and empty texts have no ids; repeated rows are encoded alike.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in texts.slices(batches, ("row", text), SLICE_BYTES):
            ids, counts = encoder(texts.column(batch, ("row", text)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "ids"])

    encoded = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != into]
    return encoded.select(*kept, F.col("ids").alias(into))


def decode(docs: DataFrame, *, ids: str = "piece_ids", model_file: str | None = None, into: str = "text") -> DataFrame:
    """``docs`` with the text of every id list in ``into`` (replaced if present); NULL gives empty text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _encoder(model_file).machine
        for batch in batches:
            decoded = [machine.decode(i or []) for i in texts.column(batch, ("row", ids)).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(decoded, pa.string())], ["row", "decoded"])

    found = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, decoded string")
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != into]
    return found.select(*kept, F.col("decoded").alias(into))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: length and hash of the ids, and is the text back?"""
    docs = texts.documents(spark, root, "doc_id", "text")
    decoded = decode(encode(docs), into="decoded")
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("ids_hash"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )
