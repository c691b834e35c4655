"""Quality rules: repetition limits and a classifier of word and character
n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.tables import keeps_columns, read_table
from reelmart.llm.text import SPACE, mix, row_blocks, span_hashes, utf8, window_hashes, word_spans

MIN_WORDS = 10
MAX_REPEATED = 20  # hundredths of the words
REPEAT_WINDOW = 5
# The classifier's hashed features of each kind, and its sample of labelled rows:
# how many at most, and the largest text among them.
FEATURES = 1 << 17
TRAINING_ROWS, TRAINING_TEXT_BYTES = 4000, 50_000
MIN_PROBABILITY = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over spans."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[np.maximum(starts, ends)] - total[starts]


def _within(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class TextBlock:
    """The bytes, words and word hashes of some texts."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = utf8(column)
        self.starts, self.ends, self.first = word_spans(self.data, self.offsets)
        self.words = span_hashes(self.data, self.starts, self.ends)
        self.rows = np.repeat(np.arange(len(column)), np.diff(self.first))

    def measures(self) -> list[np.ndarray]:
        """The columns of ``MEASURES``."""
        data, (a, b) = self.data, (self.offsets[:-1], self.offsets[1:])
        in_words = ~SPACE[data]
        chars = _sums(in_words & ((data & 0xC0) != 0x80), a, b)
        return [np.diff(self.first), chars, _sums(SYMBOLS[data], a, b), self._repeated_lines(in_words),
                self._repeated_words()]

    def _repeated_lines(self, in_words: np.ndarray) -> np.ndarray:
        feeds = np.flatnonzero(self.data == 0x0A)
        starts, ends = np.sort(np.append(feeds + 1, self.offsets[:-1])), np.sort(np.append(feeds, self.offsets[1:]))
        filled = _sums(in_words, starts, ends) > 0
        starts, ends = starts[filled], ends[filled]
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        first = np.unique(_within(span_hashes(self.data, starts, ends), rows), return_index=True)[1]
        n = len(self.offsets) - 1
        return np.bincount(rows, minlength=n) - np.bincount(rows[first], minlength=n)

    def _repeated_words(self) -> np.ndarray:
        windows = window_hashes(self.words, REPEAT_WINDOW)
        inner = np.flatnonzero(self.rows[:len(windows)] == self.rows[REPEAT_WINDOW - 1:])
        keys = _within(windows[inner], self.rows[inner])
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        twice = inner[order[np.append(False, same) | np.append(same, False)]] if len(inner) else inner
        cover = np.zeros(len(self.words) + REPEAT_WINDOW + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + REPEAT_WINDOW, -1)
        return _sums(np.cumsum(cover)[:len(self.words)] > 0, self.first[:-1], self.first[1:])

    def features(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For words, word pairs and runs of four bytes: the hashed feature at
        each position, and where each text's positions start and end."""
        mask, data = np.uint64(FEATURES - 1), self.data.astype(np.uint32)
        grams = data[3:] | data[2:-1] << 8 | data[1:-2] << 16 | data[:-3] << 24 if len(data) > 3 else data[:0]
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        a, b = self.first[:-1], self.first[1:]
        return [((self.words & mask).astype(np.int32), a, b),
                ((window_hashes(self.words, 2) & mask).astype(np.int32), a, np.maximum(a, b - 1)),
                (grams.astype(np.int32), np.minimum(self.offsets[:-1], len(grams)),
                 np.clip(self.offsets[1:] - 3, 0, len(grams)))]


@dataclass
class QualityModel:
    """Weights for the share that each feature has among those of its kind."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """The calibrated probability that each text is good."""
        score = np.full(len(block.offsets) - 1, self.bias)
        for weights, (features, a, b) in zip(self.weights, block.features()):
            score += _sums(weights[features], a, b) / np.maximum(1, b - a)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _scores(parts: list[tuple], weights: np.ndarray, rows: int) -> np.ndarray:
    """Weighted sums of sparse rows, given in parts of (rows, columns, values)."""
    return sum((np.bincount(r, weights[c] * v, minlength=rows) for r, c, v in parts), np.zeros(rows))


def _fit_logistic(parts: list[tuple], labels: np.ndarray, used: np.ndarray, size: int, steps: int, rate: float,
                  decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression on the ``used`` rows by Adam steps over all of them."""
    weights, moments = np.zeros(size + 1), np.zeros((2, size + 1))
    for step in range(1, steps + 1):
        score = _scores(parts, weights, len(labels)) + weights[-1]
        error = used * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / used.sum()
        slope = np.append(decay * weights[:-1], error.sum())
        for rows, columns, values in parts:
            slope[:-1] += np.bincount(columns, error[rows] * values, minlength=size)
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        weights -= rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_model(texts: pa.Array, labels: np.ndarray) -> QualityModel | None:
    """Train on four of five texts and calibrate on the others; None if the
    labels don't hold both classes."""
    if len(np.unique(labels)) < 2:
        return None
    parts = []
    for a, b in row_blocks(texts):
        for kind, (features, starts, ends) in enumerate(TextBlock(texts.slice(a, b - a)).features()):
            rows = np.repeat(np.arange(b - a), ends - starts)
            at = np.arange(len(rows)) + np.repeat(starts - (np.cumsum(ends - starts) - (ends - starts)), ends - starts)
            keys, counts = np.unique(rows * FEATURES + features[at], return_counts=True)
            rows = keys // FEATURES
            parts.append(((rows + a).astype(np.int32), (keys % FEATURES + kind * FEATURES).astype(np.int32),
                          (counts / (ends - starts)[rows]).astype(np.float32)))
    held = np.arange(len(labels)) % 5 == 0
    weights, bias = _fit_logistic(parts, labels, ~held, 3 * FEATURES, steps=60, rate=0.5, decay=1e-6)
    model = QualityModel(weights.reshape(3, FEATURES).astype(np.float32), bias)
    if len(np.unique(labels[held])) == 2:
        score = _scores(parts, weights, len(labels)) + bias
        one_feature = [(np.arange(len(score)), np.zeros(len(score), np.int64), score)]
        slope, model.shift = _fit_logistic(one_feature, labels, held, 1, steps=300, rate=0.05, decay=1e-3)
        model.slope = float(slope[0])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                        text_bytes: int = TRAINING_TEXT_BYTES) -> QualityModel | None:
    """Fit the classifier on at most ``rows`` labelled documents (``quality`` 1
    or 0), chosen by a hash of their ids. Unlabelled rows are left out, and so are
    texts over ``text_bytes``, so that the sample always fits the application that
    fits the model. Texts of any length are judged."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").where(F.octet_length("text") <= text_bytes).join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).select("text", "quality").toArrow())
    if not len(sample):
        return None
    return fit_model(sample["text"].combine_chunks().cast(pa.large_string()), sample["quality"].to_numpy().astype(float))


@keeps_columns("text")
def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality`` to documents, a struct of ``MEASURES``, ``base_failed``
    and ``kept``.

    A text fails with fewer than 10 words, or if over 20 percent of them lie in
    runs of five words that it holds twice or more. Of the others the classifier
    keeps those whose probability of being good is at least one half; without a
    model all are kept. A null text has no words. Other columns stay (see
    ``keeps_columns``)."""
    model = docs.sparkSession.sparkContext.broadcast(model)
    kind = ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, kept boolean"

    @F.arrow_udf(f"struct<{kind}>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [[np.zeros(0, np.int64)] * len(MEASURES) + [np.zeros(0, bool)] * 2]
            for a, b in row_blocks(texts):
                block = TextBlock(texts.slice(a, b - a))
                measures = block.measures()
                failed = (measures[0] < MIN_WORDS) | (100 * measures[4] > MAX_REPEATED * measures[0])
                good = True if model.value is None else model.value.probabilities(block) >= MIN_PROBABILITY
                parts.append([*measures, failed, ~failed & good])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                             [*MEASURES, "base_failed", "kept"])

    return docs.withColumn("quality", judge("text"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table with a model of its labelled rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, model).select("doc_id", "quality.*")
