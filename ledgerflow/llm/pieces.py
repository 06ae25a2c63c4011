"""SentencePiece encoding and decoding of texts of any length.

A text is cut into the vocabulary pieces with the best total score (the library's unigram rule).
No piece holds a word end followed by a space, so a path passes every such cut, and each stretch
between cuts is solved once and remembered. Texts longer than ``CHUNK`` characters are split over
tasks: each chunk yields a matrix of scores between the states at its two ends, a state being how
far a piece reaches over the end; max-plus products of the matrices choose the states, and then
every chunk finds its own pieces.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

CHUNK = 1 << 15
SPACE = "▁"
#: What a character that no piece covers costs below the worst piece, as in the library.
UNKNOWN_PENALTY = 10.0
MODEL_FILE = "piece_bpe_32k.model"
_SLICE_CHARS = 1 << 21
_DECODED_ROWS = 500
_REMEMBERED = 1 << 18
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """Pieces of a SentencePiece model with byte fallback and no text normalisation.

    Models made by merging hold merge ranks, not scores. Their ranks ``r`` count as ``-log(1 + r)``,
    since a piece's frequency falls about as fast as its rank grows (Zipf's law).
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        normal = {i: model.get_score(i) for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if all(s == int(s) for s in normal.values()):
            normal = {i: -math.log1p(-s) for i, s in normal.items()}
        self.output = [b""] * len(every)
        self.bytes_from = model.piece_to_id("<0x00>")
        if not model.is_byte(self.bytes_from):
            raise ValueError(f"{model_file} has no byte pieces, so it can't hold every text")
        for value in range(256):
            self.output[self.bytes_from + value] = bytes([value])
        self.pieces: dict[str, tuple[int, float]] = {}
        #: Pieces by character: what may follow, and the id (-1 for none) and score of what ends here.
        self.follow: dict[str, tuple[dict, int, float]] = {}
        for i, score in normal.items():
            piece = model.id_to_piece(i)
            if re.search(f"[^{SPACE}]{SPACE}", piece):
                raise ValueError(f"piece {i} of {model_file} reaches over a word's end")
            self.output[i] = piece.replace(SPACE, " ").encode()
            self.pieces[piece] = (i, score)
            follow = self.follow
            for char in piece[:-1]:
                follow = follow.setdefault(char, ({}, -1, 0.0))[0]
            follow[piece[-1]] = (follow[piece[-1]][0] if piece[-1] in follow else {}, i, score)
        self.longest = max(len(p) for p in self.pieces)
        self.unknown = min(normal.values()) - UNKNOWN_PENALTY

    def lattice(self, text: str, start: int = 0, stop: int | None = None) -> tuple[list[float], list[int], list[int]]:
        """Best score at each position, and where the last piece begins and its id (-1: unknown character).

        The way begins at ``start``; all its pieces begin before ``stop``.
        """
        size, root, longest, pieces = len(text), self.follow, self.longest, self.pieces
        score, begin, ids = [-math.inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        score[start] = 0.0
        for i in range(start, size if stop is None else stop):
            here = score[i]
            if here == -math.inf:
                continue
            if text[i] not in pieces and here + self.unknown > score[i + 1]:
                score[i + 1], begin[i + 1], ids[i + 1] = here + self.unknown, i, -1
            follow, j = root, i
            for char in text[i : i + longest]:
                found = follow.get(char)
                if found is None:
                    break
                j += 1
                follow, piece, value = found
                if piece >= 0 and here + value > score[j]:
                    score[j], begin[j], ids[j] = here + value, i, piece
        return score, begin, ids

    def solve(self, text: str) -> bytes:
        """Ids of the best pieces, packed as 32-bit integers."""
        _, begin, ids = self.lattice(text)
        out, at = [], len(text)
        while at:
            if ids[at] >= 0:
                out.append(ids[at])
            else:
                out += [self.bytes_from + b for b in reversed(text[begin[at] : at].encode())]
            at = begin[at]
        out.reverse()
        return array("i", out).tobytes()

    def transfer(self, text: str, stop: int) -> np.ndarray:
        """Scores between entering ``text`` at each state and leaving its first ``stop`` characters at each.

        Between the first and the last certain cut all ways are one; that part adds the same to
        every entry and is left out.
        """
        out = np.full((self.longest, self.longest), -math.inf)
        cuts = [m.start() for m in re.finditer(f"(?<=[^{SPACE}]){SPACE}", text[:stop])]
        if not cuts:
            for enter in range(min(self.longest, stop + 1)):
                leave = self.lattice(text, enter, stop)[0][stop : stop + self.longest]
                out[enter, : len(leave)] = leave
            return out
        leave = np.array(self.lattice(text[cuts[-1] :], 0, stop - cuts[-1])[0][stop - cuts[-1] :][: self.longest])
        for enter in range(min(self.longest, cuts[0] + 1)):
            out[enter, : len(leave)] = self.lattice(text[: cuts[0]], enter)[0][-1] + leave
        return out


class Remembered(dict):
    """Solved stretches; forgotten when there are too many."""

    def __init__(self, solve: Callable[[str], bytes]) -> None:
        super().__init__()
        self.solve = solve

    def __missing__(self, text: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self.solve(text)
        if len(text) < 64:
            self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _STRETCH.findall(text)))


def _lists(packed: list[bytes | None]) -> pa.Array:
    """Packed 32-bit integers as a list column; None stays null."""
    ends = np.cumsum([0, *(len(x or b"") // 4 for x in packed)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(x or b"" for x in packed), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([x is None for x in packed], pa.bool_()))


def _slices(column: pa.Array) -> Iterator[tuple[int, list]]:
    """Values of a text column in runs of bounded total length."""
    first, held, size = 0, [], 0
    for i, value in enumerate(column):
        held.append(value.as_py())
        size += len(held[-1] or ())
        if size >= _SLICE_CHARS:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def _spelled(lists: pa.Array, output: pa.Array) -> pa.Array:
    """Texts of lists of ids; ``output`` has the bytes of every id, and at its end those of any other."""
    other = len(output) - 1
    ids, ends = lists.flatten().fill_null(other).to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
    _, places, data = output.take(pa.array(np.where((ids >= 0) & (ids < other), ids, other))).buffers()
    places = np.frombuffer(places, np.int64)[ends] if len(ids) else np.zeros(len(ends), np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(places), data or pa.py_buffer(b"")])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([x.decode(errors="replace") for x in texts.view(pa.large_binary()).to_pylist()], pa.large_string())
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(lists.is_null(), None, texts).cast(pa.string())


def _choose_states(table: pa.Table) -> pa.Table:
    """States between the chunks of one text: the best way through the product of their matrices."""
    table = table.sort_by("chunk")
    matrices = [np.frombuffer(x).reshape(-1, int(math.isqrt(len(x) // 8))) for x in table["scores"].to_pylist()]
    best, came = np.full(len(matrices[0]), -math.inf), []
    best[0] = 0.0
    for matrix in matrices:
        through = best[:, None] + matrix
        came.append(through.argmax(axis=0))
        best = through.max(axis=0)
    leave = [0]
    for step in reversed(came):
        leave.append(int(step[leave[-1]]))
    states = leave[::-1]
    return pa.table({"row": table["row"], "chunk": table["chunk"], "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), the SentencePiece ids of each text; a column of that name is replaced.

    A null text has null ids, an empty text none. Characters without a piece become their UTF-8
    bytes. Repeated rows are all returned; an empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != "ids"]
    at = f"c{names.index(text)}"
    rows = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)))
    length = F.length(at) + 1
    schema = StructType(list(rows.schema)).add("ids", ArrayType(IntegerType()))

    def prepared(value: str) -> str:
        return SPACE + value.replace(" ", SPACE) if value else ""

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved = Remembered(vocabulary.solve)
        for batch in batches:
            for first, texts in _slices(batch[at]):
                ids = _lists([None if t is None else solved.encode(prepared(t)) for t in texts])
                part = batch.slice(first, len(texts))
                yield pa.record_batch([*part.columns, ids], [*part.schema.names, "ids"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [vocabulary.transfer(t, min(len(t), CHUNK)).tobytes() for t in batch["part"].to_pylist()]
            yield pa.record_batch([batch["row"], batch["chunk"], pa.array(scores, pa.binary())], ["row", "chunk", "scores"])

    def encode_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved = Remembered(vocabulary.solve)
        for batch in batches:
            spans = zip(batch["part"].to_pylist(), batch["enter"].to_pylist(), batch["leave"].to_pylist(), strict=True)
            ids = _lists([solved.encode(t[a : min(len(t), CHUNK) + b]) for t, a, b in spans])
            yield pa.record_batch([batch["row"], batch["chunk"], ids], ["row", "chunk", "ids"])

    short = rows.where((length <= CHUNK) | F.col(at).isNull()).mapInArrow(encode_short, schema)
    # Equal rows are folded into one and repeated at the end, so a hash of all columns names a row.
    long = rows.where(length > CHUNK).groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("row", F.xxhash64(*rows.columns))
    marked = F.concat(F.lit(SPACE), F.translate(at, " ", SPACE))
    chunks = (
        long.select("row", marked.alias("all"), F.explode(F.sequence(F.lit(0), F.floor((length - 1) / CHUNK).cast("int"))).alias("chunk"))
        .select("row", "chunk", F.substring("all", F.col("chunk") * CHUNK + 1, F.lit(CHUNK + vocabulary.longest - 1)).alias("part"))
        .repartition("row", "chunk")
    )
    states = chunks.mapInArrow(transfer, "row long, chunk int, scores binary").groupBy("row").applyInArrow(_choose_states, "row long, chunk int, enter int, leave int")
    encoded = (
        chunks.join(states, ["row", "chunk"])
        .mapInArrow(encode_chunk, "row long, chunk int, ids array<int>")
        .groupBy("row")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("ids"))
    )
    whole = long.join(encoded, "row").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*rows.columns, "ids")
    return short.union(whole).select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of each list of ids as column ``into``, which is replaced if it exists.

    Null ids give null. Unknown or special ids give nothing; bytes that are no UTF-8 become U+FFFD.
    """
    names = [c for c in encoded.columns if c != into]
    rows = encoded.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)))
    at = f"c{names.index(ids)}"

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = pa.array([*vocabulary.output, b""], pa.large_binary())
        for batch in batches:
            for first in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(first, _DECODED_ROWS)
                yield pa.record_batch([*part.columns, _spelled(part[at], output)], [*part.schema.names, "text"])

    out = rows.mapInArrow(spell, StructType(list(rows.schema)).add("text", "string"))
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), F.col("text").alias(into))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they spell the text again exactly."""
    vocabulary = load_vocabulary(tokenizer_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs, vocabulary), vocabulary)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"), "ids")
