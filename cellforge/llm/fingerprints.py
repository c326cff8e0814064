"""SimHash fingerprints of documents from word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import xxh64_slices
from .words import find_words, in_steps

HASH_SEED = 42
# Shingle hashes whose bits are counted together.
STEP_HASHES = 200_000


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP_HASHES):
        part = hashes[at:at + STEP_HASHES].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_texts(texts: list[bytes], shingle: int) -> list[int]:
    """The fingerprint of every text, as a signed 64-bit number."""
    words = find_words([t.lower() for t in texts])
    # A shingle begins at every word that has enough words of its text after
    # it; a shorter text is one shingle.
    width = np.minimum(words.count, shingle)
    n_shingles = np.where(words.count > 0, words.count - width + 1, 0)
    after = np.cumsum(n_shingles)
    before = after - n_shingles
    begin = np.arange(after[-1]) - np.repeat(before - words.first, n_shingles)
    last = begin + np.repeat(width, n_shingles) - 1
    hashes = xxh64_slices(words.data, words.starts[begin], words.ends[last], HASH_SEED)
    return [_majority(hashes[a:b]) for a, b in zip(before.tolist(), after.tolist())]


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint`` (long).

    Words are separated by ASCII white space and A to Z count as lower case.
    Each run of ``shingle`` words is hashed (XXH64, seed 42), and a bit of the
    fingerprint is set if it is set in more than half of the hashes.  A text
    with fewer words is one shingle; one without words, or null, gives zero.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        data = [t.encode() if t else b"" for t in texts]
        return pd.Series([f for _, step in in_steps(data) for f in fingerprint_texts(step, shingle)], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(F.col(text)))
