"""Allow or block URLs by host and path rules, all rules matched at once.

Rules become glob patterns over a canonical URL ``.host/path``.  The patterns
are laid end to end in a few 64-bit words, one bit for each state, and a
Shift-And automaton moves all states of all patterns with a handful of word
operations for each character.  NumPy runs it for a whole batch of URLs in step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.words import text_buffers

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``pattern`` is a host and the start of a path, such as ``example.org/es/``.

    It fits the host and its subdomains.  ``*`` stands for any characters but a slash.
    """

    verdict: str
    pattern: str


class GlobAutomaton:
    """All patterns as one bit-parallel automaton over bytes.

    A pattern fits when it matches from the start of the text; the text may go on after it.
    """

    def __init__(self, patterns: Iterable[str]) -> None:
        starts, loops, finals, steps = [], [], [], []
        bit = 0
        for pattern in patterns:
            starts.append(bit)
            for byte in pattern.encode():
                if byte == ord("*"):
                    loops.append(bit)
                else:
                    bit += 1
                    steps.append((byte, bit))
            finals.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.start, self.loop = self._mask(starts), self._mask(loops)
        self.moves = np.zeros((256, self.words), dtype=np.uint64)
        for byte, at in steps:
            self.moves[byte, at // 64] |= np.uint64(1 << (at % 64))
        self.finals = [(at // 64, np.uint64(1 << (at % 64))) for at in finals]

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for at in bits:
            out[at // 64] |= np.uint64(1 << (at % 64))
        return out

    def match(self, texts: pa.Array) -> np.ndarray:
        """One row for each text and one column for each pattern: whether it fits."""
        data, bounds = text_buffers(texts)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = bounds[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        seen = state.copy()
        for at in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -at, side="left"))
            now, byte = state[:live], data[begin[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.moves[byte]
            moved |= np.where((byte != ord("/"))[:, None], now & self.loop, np.uint64(0))
            if not moved.any():
                break
            state[:live] = moved
            seen[:live] |= moved
        fits = np.empty((len(order), len(self.finals)), dtype=bool)
        for k, (word, bit) in enumerate(self.finals):
            fits[order, k] = (seen[:, word] & bit) != 0
        return fits


def url_parts(url: str) -> tuple:
    """Columns host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each URL, or ``default`` where none does.

    Returns ``id``, host, path, rule (null where none fits) and verdict, one row for each input
    row.  A null URL or one without ``://`` has an empty host and path and gets the default.  Of two
    fitting rules of one length, a blocking one wins, then the first in code point order.
    """
    ranked = sorted(set(rules), key=lambda r: (-len(r.pattern), r.verdict != "block", r.pattern))
    host, path = url_parts(url)
    parts = pages.select(F.col(id), host.alias("host"), path.alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton("*." + r.pattern for r in ranked)
        names = pa.array([r.pattern for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())
        for batch in batches:
            canonical = pa.array(["." + h + p for h, p in zip(batch[1].to_pylist(), batch[2].to_pylist())], pa.string())
            fits = np.column_stack([automaton.match(canonical), np.ones(batch.num_rows, dtype=bool)])
            best = pa.array(fits.argmax(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(best), verdicts.take(best)], names=[id, "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, f"`{id}` {parts.schema[0].dataType.simpleString()}, host string, path string, rule string, verdict string")
