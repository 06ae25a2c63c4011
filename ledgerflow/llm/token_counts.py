"""Token counts that follow edits: only the touched regions of a text are encoded again.

A text is cut into leaves of about ``LEAF_CHARS`` characters at places where the tokeniser's split
pattern always starts a new word: before a single space between two other characters. A tree over
the leaves sums their characters and tokens. An edit finds its leaves by their character sums,
joins them, takes in a neighbour where the edit has spoilt the cut between them, encodes what that
gives and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

LEAF_CHARS = 256
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(tokenizer_dir: str | None = None) -> tiktoken.Encoding:
    """The tokeniser of the rank file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_cut(text: str, at: int) -> bool:
    """Whether a word of the split pattern starts at this place, whatever stands further off."""
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


class CountTree:
    """Sums of characters and tokens: node ``i`` covers ``2i`` and ``2i + 1``, the leaves come last."""

    def __init__(self, encoding: tiktoken.Encoding, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.encoding, self.chars, self.tokens = encoding, chars, tokens

    @classmethod
    def of(cls, encoding: tiktoken.Encoding, text: str) -> CountTree:
        cuts, at = [0], 0
        while (at := text.find(" ", max(at + 1, cuts[-1] + LEAF_CHARS))) >= 0:
            if is_cut(text, at):
                cuts.append(at)
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        size = 1 << (len(parts) - 1).bit_length()
        chars, tokens = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64)
        chars[size : size + len(parts)] = [len(p) for p in parts]
        tokens[size : size + len(parts)] = [len(encoding.encode_ordinary(p)) for p in parts]
        for sums in (chars, tokens):
            for level in range(size.bit_length() - 2, -1, -1):
                low = 1 << level
                sums[low : 2 * low] = sums[2 * low : 4 * low].reshape(-1, 2).sum(axis=1)
        return cls(encoding, chars, tokens)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds this character (the last one, past the end) and where it begins."""
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if place >= begin + self.chars[node] and self.chars[node + 1]:
                begin += int(self.chars[node])
                node += 1
        return node, begin

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def edit(self, text: str, start: int, end: int, insert: str) -> str:
        """Replace ``text[start:end]`` and bring the sums up to date."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, begin = self.leaf_at(start)
        last, last_begin = self.leaf_at(max(end - 1, start))
        stop = last_begin + int(self.chars[last])
        text, shift = text[:start] + insert + text[end:], len(insert) - (end - start)
        while begin > 0 and not is_cut(text, begin):
            first, begin = self.leaf_at(begin - 1)
        while stop + shift < len(text) and not (stop + shift > begin and is_cut(text, stop + shift)):
            last, last_begin = self.leaf_at(stop)
            stop = last_begin + int(self.chars[last])
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._set(leaf, 0, 0)
        part = text[begin : stop + shift]
        self._set(first, len(part), len(self.encoding.encode_ordinary(part)))
        return text


def _with_trees(docs: DataFrame, encoding: tiktoken.Encoding, text: str, edits: str | None) -> DataFrame:
    added = ("n_tokens", "char_sums", "token_sums")
    names = [c for c in docs.columns if edits or c not in added]
    rows = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)))
    column = {c: f"c{i}" for i, c in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, trees = [], []
            for i, value in enumerate(batch[column[text]]):
                value = value.as_py()
                if edits and value is not None:
                    tree = CountTree(encoding, *(np.array(batch[column[c]][i].as_py(), np.int64) for c in added[1:]))
                    for change in batch[column[edits]][i].as_py() or ():
                        value = tree.edit(value, change["start"], change["end"], change["insert"] or "")
                else:
                    tree = CountTree.of(encoding, value or "")
                texts.append(value)
                trees.append(tree)
            new = {text: pa.array(texts, pa.string()), "n_tokens": pa.array([t.total for t in trees], pa.int64())}
            new |= {"char_sums": pa.array([t.chars for t in trees], pa.list_(pa.int64())), "token_sums": pa.array([t.tokens for t in trees], pa.list_(pa.int64()))}
            kept = [c for c in names if c not in new]
            yield pa.record_batch([*(batch[column[c]] for c in kept), *new.values()], [*(column[c] for c in kept), "text", *added])

    kept = [c for c in names if c not in (text, *added)]
    schema = StructType([rows.schema[column[c]] for c in kept]).add("text", "string").add("n_tokens", "long")
    for name in added[1:]:
        schema.add(name, ArrayType(LongType()))
    out = rows.mapInArrow(count, schema)
    return out.select(*(F.col({**{c: column[c] for c in kept}, text: "text"}[c]).alias(c) for c in names if c not in added), *added)


def count_tokens(docs: DataFrame, encoding: tiktoken.Encoding, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the trees' sums (``char_sums``, ``token_sums``) to every document.

    A null text has no tokens. Columns of these names are replaced; an empty table gives an empty result.
    """
    return _with_trees(docs, encoding, text, None)


def apply_edits(counted: DataFrame, encoding: tiktoken.Encoding, edits: str = "edits", text: str = "text") -> DataFrame:
    """Edit the texts of ``count_tokens``' result and update their counts and trees.

    ``edits`` is an array of structs: ``insert`` replaces the characters from ``start`` up to
    ``end``. They apply in order, each to the text that the one before has left; places beyond the
    text's ends mean the ends. Null edits change nothing, and a null text stays null.
    """
    return _with_trees(counted, encoding, text, edits)
