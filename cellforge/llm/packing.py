"""Packing tokenised documents into sequences of balanced attention cost."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text packed together by one task, which are at least as many as its
# tokens.  Every document counts DOC_BYTES more for its row.
GROUP_BYTES, DOC_BYTES = 16 << 20, 1 << 10
# Where byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# A token's attention to others, relative to its own cost, at full length.
ATTENTION = 1.0

PIECES = ("doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian 32-bit numbers.

    ``definition`` is the JSON of a byte-level BPE tokenizer in the form of
    the `tokenizers` library.  Its vocabulary runs in `tiktoken`, which gives
    the same ids for a third of the time.  Only white space of about a million
    characters is more than that library's patterns can take; `tokenizers`
    encodes such a text itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    model, splitter = parts["model"], parts["pre_tokenizer"] or {}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if (splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter.get("use_regex", True)
            or parts["normalizer"] or any(a >= b for a, b in zip(merged, merged[1:]))):
        raise ValueError("the tokenizer must be a plain byte-level BPE whose ids follow its merges")
    # Bytes without a visible character of their own are written as U+0100 onwards.
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    fast = tiktoken.Encoding("text", pat_str=SPLIT, special_tokens=special, mergeable_ranks={
        bytes(map(byte_of.get, token)): number for token, number in vocabulary.items() if token not in special})
    complete = Tokenizer.from_str(definition)

    def encode(text: str) -> bytes:
        try:
            ids = fast.encode(text, allowed_special="all")
        except ValueError:
            ids = complete.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int) -> DataFrame:
    """(doc_id, doc_tokens, start, ids): documents cut into pieces of ``limit`` tokens and a rest.

    ``tokenizer`` is the path of a definition that the driver can read; it is
    sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text or "") + end
                rows += [(doc_id, len(ids) // 4, at // 4, ids[at:at + 4 * limit])
                         for at in range(0, len(ids), 4 * limit)]
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, doc_tokens long, start long, ids binary")


def pack_lengths(lengths: list[int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, from, length, sequence, offset) for pieces of the given lengths.

    As few sequences as can hold all tokens are opened.  Pieces go, longest
    first, to the cheapest sequence that has room; the cost of a piece is
    linear in its tokens plus quadratic for their attention.  A piece that
    fits nowhere is cut to fill the emptiest sequence.  A piece of ``limit``
    tokens is a sequence by itself and is not compared with others.
    """
    full = [k for k, length in enumerate(lengths) if length == limit]
    placed = [(piece, 0, limit, sequence, 0) for sequence, piece in enumerate(full)]
    rest = [k for k, length in enumerate(lengths) if length != limit]
    opened = -(-sum(lengths[k] for k in rest) // limit)
    cost, room = np.zeros(opened), np.full(opened, limit)
    for piece in sorted(rest, key=lambda k: -lengths[k]):
        at, left = 0, lengths[piece]
        while left:
            fits = np.where(room >= left, cost, np.inf)
            sequence = int(fits.argmin())
            if fits[sequence] == np.inf:
                sequence = int(room.argmax())
            size = min(left, int(room[sequence]))
            placed.append((piece, at, size, len(full) + sequence, limit - int(room[sequence])))
            cost[sequence] += size + ATTENTION * size * size / limit
            room[sequence] -= size
            at, left = at + size, left - size
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, limit: int = 1024) -> DataFrame:
    """One row per piece: doc_id, doc_tokens, start, length, sequence_id, offset and ids.

    A document is its text's token ids and ``end_id``; ``ids`` are little-endian
    32-bit numbers.  No sequence is longer than ``limit``, and within each
    group of pieces that are packed together only the spare room of one
    sequence stays empty.  Pieces are dealt to groups by hash, and there are
    as many groups as the bytes of all texts need, so tasks keep their size
    when the table or its documents grow.

    A null or empty text is ``end_id`` alone.  A very long text is spread over
    many groups.  A repeated row is packed again.  Other columns are ignored.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + DOC_BYTES
    groups = max(1, -(-(docs.agg(F.sum(size)).first()[0] or 0) // GROUP_BYTES))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start"], kind="stable").reset_index(drop=True)
        placed = pd.DataFrame(pack_lengths([len(ids) // 4 for ids in frame["ids"]], limit),
                              columns=["piece", "from", "length", "sequence_id", "offset"])
        out = frame.loc[placed["piece"], ["doc_id", "doc_tokens", "start"]].reset_index(drop=True)
        out["start"] += placed["from"]
        out["length"] = placed["length"]
        out["sequence_id"] = placed["sequence_id"] * groups + int(frame["part"].iloc[0])
        out["offset"] = placed["offset"]
        out["ids"] = [frame["ids"].iat[k][4 * a:4 * (a + n)]
                      for k, a, n in zip(placed["piece"], placed["from"], placed["length"])]
        return out

    part = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups))
    return (token_pieces(docs, tokenizer, end_id, limit).withColumn("part", part)
            .groupBy("part").applyInPandas(pack, PIECES))
