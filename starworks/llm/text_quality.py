"""Quality of texts by how well they compress.

Repeated text compresses far better than prose, and encoded or random data far worse.  Short
texts compress less than long ones, so each range of lengths (a band) has limits of its own.
A text is measured as a whole, and again in chunks of a fixed size: a long text may hide a
part that is unlike the rest, and whole-text ratios fall as a text repeats itself far apart.

Counts of words, symbols and repeats come with the verdict.  They use all words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (bytes from which the band begins, least and largest compressed share).  Prose takes about
#: 0.7 of 300 bytes and 0.4 of 20,000, base64 text about 0.76 at any length.
BANDS = ((256, 0.35, 0.95), (1_024, 0.25, 0.80), (4_096, 0.20, 0.70), (16_384, 0.15, 0.65))
CHUNK_BYTES = 4_096
#: Share of chunks outside their band that a text may have.
MAX_ODD_CHUNKS = 0.25
LEVEL = 3

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
WINDOW = 5
#: Bytes of text whose words are counted together.
BATCH_BYTES = 4 << 20

_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compressed_share double, odd_chunks double"
)


def compressed_share(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(compressor.compress(data)) / len(data) if data else 1.0


def in_band(size: int, share: float) -> bool:
    """Whether ``share`` is usual for ``size`` bytes.  Below the first band all shares are."""
    limits = [(low, high) for least, low, high in BANDS if size >= least]
    return not limits or limits[-1][0] <= share <= limits[-1][1]


def _odd_chunks(data: bytes, compressor: zstandard.ZstdCompressor) -> float:
    chunks = [data[k : k + CHUNK_BYTES] for k in range(0, len(data), CHUNK_BYTES)]
    return sum(not in_band(len(c), compressed_share(c, compressor)) for c in chunks) / max(1, len(chunks))


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text the number of its words in runs of ``WINDOW`` words that it has twice."""
    sizes = np.array([len(words) for words in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    if len(owner) < WINDOW:
        return np.zeros(len(texts), np.int64)
    flat = np.empty(len(owner), object)
    flat[:] = [word for words in texts for word in words]

    # Numbers of ever longer runs, each made of two that are known.
    one = pd.factorize(flat)[0].astype(np.int64)
    number = lambda left, right: pd.factorize(left * (int(right.max()) + 1) + right)[0].astype(np.int64)
    two = number(one[:-1], one[1:])
    four = number(two[:-2], two[2:])
    run = number(number(four[:-1], one[WINDOW - 1 :]), owner[: -(WINDOW - 1)])

    whole = owner[: -(WINDOW - 1)] == owner[WINDOW - 1 :]
    begins = whole & (np.bincount(run[whole], minlength=int(run.max()) + 1)[run] > 1)
    inside = np.zeros(len(owner), bool)
    for k in range(WINDOW):
        inside[k : k + len(begins)] |= begins
    return np.bincount(owner[inside], minlength=len(texts))


def _measured(ids: list, texts: list[bytes], lengths: list[int]) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    words = [data.split() for data in texts]
    repeated = repeated_words(words)
    rows = []
    for k, data in enumerate(texts):
        lines = [line for line in data.split(b"\n") if line.strip()]
        n = len(words[k])
        failed = bool(n < 10 or 100 * repeated[k] > 20 * n)
        share, odd = compressed_share(data, compressor), _odd_chunks(data, compressor)
        kept = not failed and in_band(len(data), share) and odd <= MAX_ODD_CHUNKS
        spaces = len(data) - len(data.translate(None, SPACES))
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        counts = (n, lengths[k] - spaces, symbols, len(lines) - len(set(lines)), int(repeated[k]))
        rows.append((ids[k], *counts, failed, kept, share, odd))
    names = [part.split(" ") for part in _COLUMNS.split(", ")]
    types = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), names)], [name for name, _ in names])


def judge(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with counts and the verdict ``kept``.

    Words are what white space of ASCII separates.  ``base_failed`` marks texts of fewer than
    ten words and those with over a fifth of their words in repeated runs of five.  The others
    are kept if they compress as texts of their length do: ``compressed_share`` is that of the
    whole text, ``odd_chunks`` the share of chunks outside their band.  NULL counts as empty.
    Other columns are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, lengths = (column.to_pylist() for column in batch.columns)
            start, held = 0, 0
            for k, text in enumerate(texts):
                held += len(text)
                if held >= BATCH_BYTES or k + 1 == len(texts):
                    yield _measured(ids[start : k + 1], texts[start : k + 1], lengths[start : k + 1])
                    start, held = k + 1, 0

    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.cast("binary").alias("text"), F.length(text).alias("n")).mapInArrow(judged, _COLUMNS)
