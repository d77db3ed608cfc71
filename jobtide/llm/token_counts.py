"""Token counts of a byte-level BPE vocabulary by rank-synchronous array merging.

Texts are cut into pre-tokens. The distinct ones of a batch are held as one
flat array of symbols with a row number each (a ragged array). Every round
merges, in all rows at once, each row's pair of lowest rank, until no row has a
pair of the vocabulary left; the surviving symbols are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import chunks, id_and_bytes

#: How byte-level vocabularies cut a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max
#: Counts of distinct pre-tokens that a worker keeps between batches.
KEPT_PRE_TOKENS = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class PairMerger:
    """Counts the tokens of texts under a byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, cut = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        self.first = np.array([vocab[c] for c in byte_letters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank_of = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self.cut = regex.compile(PRE_TOKENS)
        self.kept: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NO_RANK)

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty byte string."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        row = np.repeat(np.arange(len(pieces)), lengths)
        symbol = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(symbol), NO_RANK)
        inner = np.flatnonzero(row[1:] == row[:-1])
        rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])
        counts = lengths
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            size = np.diff(np.r_[starts, len(row)])
            best = np.minimum.reduceat(rank, starts)
            open_rows = best != NO_RANK
            counts[row[starts[~open_rows]]] = size[~open_rows]
            keep = np.repeat(open_rows, size)
            row, symbol, rank, best = row[keep], symbol[keep], rank[keep], np.repeat(best, size)[keep]
            hit = np.flatnonzero((rank == best) & (rank != NO_RANK))
            if not len(hit):
                break
            # In a run such as "aaa" every other pair merges, from the left.
            run = np.r_[True, np.diff(hit) != 1]
            since = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[since % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            stay = np.ones(len(symbol), bool)
            stay[hit + 1] = False
            at = np.cumsum(stay)[hit] - 1
            row, symbol, rank = row[stay], symbol[stay], rank[stay]
            for i in (at, at - 1):
                i = i[i >= 0]
                more = i + 1 < len(row)
                more[more] = row[i[more]] == row[i[more] + 1]
                rank[i[~more]] = NO_RANK
                rank[i[more]] = self.ranks(symbol[i[more]], symbol[i[more] + 1])
        return counts

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special token's own text counts as that one token."""
        special = [0] * len(texts)
        cut = []
        for i, text in enumerate(texts):
            parts = self.split.split(text) if self.split else [text]
            special[i] = len(parts) - 1
            cut.append([p for part in parts for p in self.cut.findall(part)])
        new = list(set().union(*cut) - self.kept.keys())
        if len(self.kept) + len(new) > KEPT_PRE_TOKENS:
            self.kept = {}
            new = list(set().union(*cut))
        if new:
            self.kept.update(zip(new, self.count_pieces([p.encode() for p in new]).tolist(), strict=True))
        return [n + sum(map(self.kept.__getitem__, pieces)) for n, pieces in zip(special, cut, strict=True)]


def token_counts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` for every row, whole texts, without begin, end or padding tokens.

    ``tokenizer_json`` is the path of a vocabulary file that the driver can
    read; its size bounds what is sent to the workers. Null and empty texts have
    no bytes and no tokens; repeated rows each get a row; other columns are
    ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = id_and_bytes(docs, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(shared.value)
        for batch in batches:
            counts = [n for _, part in chunks(batch)
                      for n in merger.count_texts([t.decode("utf-8", "replace") for t in part])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return (texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint"))
