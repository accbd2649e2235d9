"""Identify the language of whole texts with a small convolutional network over bytes.

The network is trained here, in NumPy, on a bounded sample of labelled text.  It
reads fixed windows of bytes: filters of several widths, the maximum of each
filter over the window, and a softmax over the languages.  A text's score for a
language is the mean over all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from subscope.llm.words import slices, text_buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
BLOCK_WINDOWS = 256
# A-Z count as a-z; control characters, and the filling after a text's end, as spaces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:32] = 32


class ByteNetwork(NamedTuple):
    """``filters[w][k]`` maps the byte at offset k to the part it adds to each filter of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows: their bytes, the text each belongs to, and how many bytes it holds."""
    data, bounds = text_buffers(texts)
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.full(int(first[-1]) * WINDOW, 32, dtype=np.uint8)
    for i in np.flatnonzero(sizes):
        at = first[i] * WINDOW
        out[at : at + sizes[i]] = data[bounds[i] : bounds[i + 1]]
    of = np.repeat(np.arange(len(sizes)), counts)
    held = np.minimum(sizes[of] - (np.arange(len(of)) - first[of]) * WINDOW, WINDOW)
    return _FOLD[out].reshape(-1, WINDOW), of, held


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam.  Every language weighs the same, however many texts it has."""
    random = np.random.default_rng(seed)
    windows, of, held = windows_of(pa.array(texts, pa.string()))
    keep = (held >= WINDOW // 2) | (of != np.roll(of, 1))
    windows, of = windows[keep], of[keep]
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])[of]
    importance = (len(target) / len(languages) / np.maximum(1, np.bincount(target, minlength=len(languages))))[target]
    total = FILTERS * len(WIDTHS)
    params = {f"w{w}": random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params |= {"b": np.zeros(total, np.float32), "d": random.normal(0, 0.1, (total, len(languages))).astype(np.float32), "db": np.zeros(len(languages), np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            x, rows = windows[pick], np.arange(len(pick))
            tops, places = [], []
            for w in WIDTHS:
                length = WINDOW - w + 1
                seen = sum(params[f"w{w}"][k][x[:, k : k + length]] for k in range(w))
                place = seen.argmax(axis=1)
                places.append(place)
                tops.append(np.take_along_axis(seen, place[:, None], axis=1)[:, 0])
            raw = np.concatenate(tops, axis=1) + params["b"]
            pooled = np.maximum(raw, 0)
            error = _softmax(pooled @ params["d"] + params["db"])
            error[rows, target[pick]] -= 1
            error *= (importance[pick] / len(pick))[:, None].astype(np.float32)
            back = (error @ params["d"].T) * (raw > 0)
            slopes = {"d": pooled.T @ error, "db": error.sum(axis=0), "b": back.sum(axis=0)}
            for i, w in enumerate(WIDTHS):
                part, slope = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(params[f"w{w}"])
                for k in range(w):
                    np.add.at(slope[k], (x[rows[:, None], places[i] + k], np.arange(FILTERS)[None, :]), part)
                slopes[f"w{w}"] = slope
            step += 1
            for k, slope in slopes.items():
                mean, spread = moments[k]
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope * slope - spread)
                params[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, {w: params[f"w{w}"] for w in WIDTHS}, params["b"], params["d"], params["db"])


class Scorer:
    """The network with its filters added up for all pairs of bytes, so that a window takes few look-ups."""

    def __init__(self, network: ByteNetwork) -> None:
        self.network = network
        two, three, four = (network.filters[w] for w in WIDTHS)
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
        self.first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        self.third = np.ascontiguousarray(three[2])
        self.last = pair(four[2], four[3])

    def windows(self, windows: np.ndarray) -> np.ndarray:
        """Share of each language for each window."""
        out = []
        for at in range(0, len(windows), BLOCK_WINDOWS):
            x = windows[at : at + BLOCK_WINDOWS]
            pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            seen = self.first[pairs]
            seen[:, :-1, FILTERS : 2 * FILTERS] += self.third[x[:, 2:]]
            seen[:, :-2, 2 * FILTERS :] += self.last[pairs[:, 2:]]
            pooled = np.concatenate([
                seen[:, : WINDOW - w + 1, i * FILTERS : (i + 1) * FILTERS].max(axis=1) for i, w in enumerate(WIDTHS)
            ], axis=1)
            out.append(_softmax(np.maximum(pooled + self.network.bias, 0) @ self.network.dense + self.network.dense_bias))
        return np.concatenate(out) if out else np.zeros((0, len(self.network.languages)), np.float32)

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Share of each language for each text; zero for a text without bytes."""
        windows, of, held = windows_of(texts)
        shares = self.windows(windows) * held[:, None]
        sums = np.zeros((len(texts), len(self.network.languages)))
        np.add.at(sums, of, shares)
        return sums / np.maximum(1, np.bincount(of, held, len(texts)))[:, None]


def train_on(
    documents: DataFrame, usable: Column, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 4000, least: int = 50, excerpt: int = 1024
) -> ByteNetwork | None:
    """Train on a bounded number of labelled documents of every language, with an excerpt of ``excerpt`` characters of each.

    Each language has ``sample`` / number of languages documents, but ``least`` at least, or all if it has fewer.  They are
    those with the lowest hash of their id and text, so reruns pick the same.  Returns None when no document is labelled.
    """
    labelled = documents.where(usable & F.col(lang).isNotNull() & F.rlike(text, F.lit(r"\p{L}"))).withColumn("draw", F.pmod(F.xxhash64(F.col(id), F.col(text), F.lit(3)), F.lit(1 << 40)))
    counts = labelled.groupBy(F.col(lang).alias("of_lang")).count().collect()
    if not counts:
        return None
    most = max(least, sample // len(counts))
    # Only a share of each language that is a little too large is ordered.
    bounds = documents.sparkSession.createDataFrame([(r[0], int(min(1.0, (1.5 * most + 50) / r[1]) * (1 << 40))) for r in counts], "of_lang string, bound long")
    start = F.pmod("draw", F.greatest(F.length(text) - excerpt, F.lit(1))).cast("int") + 1
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = (
        labelled.join(F.broadcast(bounds), (F.col(lang) == F.col("of_lang")) & (F.col("draw") <= F.col("bound")))
        .select("draw", F.substring(F.col(text), start, F.lit(excerpt)).alias("text"), F.col("of_lang").alias("lang"))
        .withColumn("place", place).where(F.col("place") <= most).orderBy("draw", "text", "lang").collect()
    )
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_language(documents: DataFrame, network: ByteNetwork | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Adds lang_pred and score (0 to 1) to the columns of ``documents``, replacing columns of these names.
    A text that is null, empty or without a letter gets ``und`` and score 0, and so do all texts
    when there is no network.
    """
    rows = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network) if network else None
        names = pa.array([*(network.languages if network else []), UNKNOWN])
        for batch in slices(batches, text):
            texts = batch.column(text)
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            shares = scorer.texts(texts) if scorer else np.zeros((batch.num_rows, 1))
            best = np.where(known & bool(scorer), shares.argmax(axis=1), len(names) - 1)
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(score, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rows.mapInArrow(predict, StructType([*rows.schema.fields, *added]))
