"""Count the tokens that a SentencePiece BPE model gives each text, without tokenizing most of it.

No piece of such a model has a space after another character, so no merge joins
two words, and a text's count is the sum over its words.  Words that are one
piece as a whole are found once, by encoding every piece of the vocabulary alone.
Text words among them count as one; only other words are merged, and each of
these once while it stays in the cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CACHED_WORDS = 400_000
CACHED_LENGTH = 64
_MARK = "▁"
_SEGMENT = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Tokens of a word that stands after a single space; unknown words are merged by the model."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError("a piece of this model spans two words; its words can't be counted alone")
        if self.model.encode("a  a") == self.model.encode("a a"):
            raise ValueError("this model drops spaces; its words can't be counted alone")
        words = [p[1:] for p in pieces if p.startswith(_MARK) and len(p) > 1 and p[1] != _MARK]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word))
        if len(word) <= CACHED_LENGTH:
            if len(self) > CACHED_WORDS:
                self.clear()
                self.update(self.whole)
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if _MARK in text:
            text = text.replace(_MARK, " ")
        words = text.split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        # A longer run of spaces belongs to the word after it.
        return sum(self[s[1:]] if len(s) > 1 else 1 for s in _SEGMENT.findall(" " + text))


def count_tokens(documents: DataFrame, model_file: str, id: str = "doc_id", text: str = "text", limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    Returns ``id``, n_bytes, n_tokens and over_limit, one row for each input row.  Begin, end and
    other special tokens are not added, and their names inside a text are ordinary text.  A null
    text counts as empty: no bytes, no tokens.
    """
    model = Path(model_file).read_bytes()
    rows = documents.select(id, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(model)
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([counts.of_text(t.as_py()) for t in texts], pa.int64())
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, pc.greater(tokens, limit)], names=[id, "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"`{id}` {rows.schema[0].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean")
