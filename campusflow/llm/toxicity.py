"""Score texts for toxicity with a small convolutional network, trained and run in numpy.

Words are hashed to embeddings; a hash that few labelled texts hold has none.  Filters one, two and three words wide slide over the
whole text, and the strongest response of each filter anywhere in it feeds a logistic
output.  The decision threshold is calibrated by language, as told from the text, on all
labelled texts; only the network and the language filters learn from samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.language import LanguageFilters, build_filters, learn_languages
from campusflow.llm.texts import blocks, sample_groups, with_text_column, word_hashes
from campusflow.sources.tables import read_table

# Labelled texts of each label from which the network learns.
TEXTS_PER_LABEL = 1500
BUCKET_BITS, DIMENSIONS, FILTERS, WIDTHS = 20, 8, 8, (1, 2, 3)
PAD = 1 << BUCKET_BITS
EPOCHS, BATCH, RATE = 6, 32, 0.05
# Fewest labelled texts that hold a hash for it to get an embedding.
LEAST_HOLDERS = 3
# How many missed texts a false alarm weighs when a threshold is chosen.
ALARM_WEIGHT = 5
# Fewest labelled texts of each label for a language to get a threshold of its own.
LEAST_TEXTS = 20
# Labelled texts are counted by logit in bins of this width, up to a logit of this size.
BIN_WIDTH, MOST_LOGIT = 1 / 64, 64

# Upper case becomes lower case and ASCII punctuation becomes a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_buckets(texts: list[bytes], joined: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word, with padding after each text, and where each text starts."""
    hashes, starts, _ = word_hashes(joined.translate(_PLAIN))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    gap = WIDTHS[-1]
    rows = np.full(len(hashes) + gap * len(texts), PAD, dtype=np.int64)
    rows[np.arange(len(hashes)) + gap * owner] = hashes >> np.uint64(64 - BUCKET_BITS)
    firsts = np.searchsorted(owner, np.arange(len(texts))) + gap * np.arange(len(texts))
    return rows, firsts


@dataclass
class ToxicityModel:
    index: np.ndarray  # row of the embeddings for each bucket
    embeddings: np.ndarray  # the first row stands for padding and rare words and stays 0
    filters: list[np.ndarray]  # per width: words x dimensions x filters
    biases: np.ndarray
    output: np.ndarray
    thresholds: dict[str, float]
    languages: LanguageFilters

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each width, the response of its filters at every word."""
        found, vectors = [], self.embeddings[rows]
        for k, weights in enumerate(self.filters):
            total = np.zeros((len(rows), FILTERS), dtype=np.float32)
            for i, part in enumerate(weights):
                total[: len(rows) - i] += vectors[i:] @ part
            found.append(np.maximum(total + self.biases[k], 0))
        return found

    def logits(self, texts: list[str]) -> np.ndarray:
        raw, result = [t.encode() for t in texts], np.zeros(len(texts))
        for first, last, joined, offsets in blocks(raw):
            rows, firsts = word_buckets(raw[first:last], joined, offsets)
            pooled = np.hstack([np.maximum.reduceat(r, firsts) for r in self.responses(self.index[rows])])
            result[first:last] = pooled @ self.output[:-1] + self.output[-1]
        return result

    def scores(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        default = self.thresholds[""]
        limits = [self.thresholds.get(self.languages.predict(t)[0], default) for t in texts]
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - np.array(limits), -30, 30)))


def _log_odds(samples: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets held by enough texts, and how much likelier each occurs in texts of label 1."""
    counts = np.zeros((2, PAD + 1))
    for buckets, label in zip(samples, labels):
        counts[label, np.unique(buckets)] += 1
    counts[:, PAD] = 0
    common = np.flatnonzero(counts.sum(axis=0) >= LEAST_HOLDERS)
    ratio = np.log((counts[:, common] + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1))
    certainty = counts[:, common].sum(axis=0) / (counts[:, common].sum(axis=0) + 5)
    return common, (ratio[1] - ratio[0]) * certainty


def _best_threshold(counts: np.ndarray) -> float:
    """A point in the widest range of thresholds that errs least, on the side of the toxic texts.

    ``counts`` has a row for each bin of logits, with its texts of label 0 and of label 1.
    """
    used = np.flatnonzero(counts.sum(axis=1))
    clean, toxic = counts[used].T
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(1, toxic.sum())
    alarms = 1 - np.concatenate([[0], np.cumsum(clean)]) / max(1, clean.sum())
    errors = missed + ALARM_WEIGHT * alarms
    starts = used * BIN_WIDTH - MOST_LOGIT
    lows = np.concatenate([[starts[0] - 1], starts + BIN_WIDTH])
    highs = np.concatenate([starts, [starts[-1] + BIN_WIDTH + 1]])
    best = int(np.argmax(np.where(errors <= errors.min() + 1e-9, highs - lows, -1)))
    return float(0.35 * lows[best] + 0.65 * highs[best])


def train(texts: list[str], labels: list[int], languages: Sequence[str | None] = (), seed: int = 0) -> ToxicityModel:
    """Fit the network to texts labelled 0 or 1.  Without texts of both labels all scores are near 0.

    The threshold is at even odds for all languages until ``calibrate`` sets others.
    """
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    by_language: dict[str, list[str]] = {}
    for text, language in zip(texts, languages):
        if language is not None:
            by_language.setdefault(language, []).append(text)
    model = ToxicityModel(
        np.zeros(PAD + 1, np.int32), np.zeros((1, DIMENSIONS), np.float32), [normal(w, DIMENSIONS, FILTERS) for w in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS), np.float32), np.zeros(len(WIDTHS) * FILTERS + 1), {"": 30.0},
        build_filters(by_language),
    )
    y = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        return model
    samples = [word_buckets([t], t, np.zeros(1, np.int64))[0] for t in (text.encode() for text in texts)]
    common, odds = _log_odds(samples, y)
    model.index[common] = np.arange(1, len(common) + 1)
    model.embeddings = normal(len(common) + 1, DIMENSIONS) * np.float32(0.1)
    model.embeddings[1:, 0] = np.clip(odds, -3, 3)
    model.embeddings[0] = 0
    samples = [model.index[buckets] for buckets in samples]
    model.output[:-1] = 0.1
    weights = [*model.filters, model.biases, model.output, model.embeddings]
    squares = [np.full(w.shape, 1e-2, dtype=np.float32) for w in weights]
    importance = len(y) / (2 * np.bincount(y, minlength=2))
    for _ in range(EPOCHS):
        shuffled = random.permutation(len(y))
        for start in range(0, len(y), BATCH):
            steps = [np.zeros_like(w) for w in weights]
            for n in shuffled[start : start + BATCH]:
                _add_gradient(model, samples[n], y[n], importance[y[n]], steps)
            for w, square, step in zip(weights, squares, steps):
                square += step**2
                w -= RATE * step / np.sqrt(square)
            model.embeddings[0] = 0
    model.thresholds = {"": 0.0}
    return model


def _add_gradient(model: ToxicityModel, rows: np.ndarray, label: int, importance: float, steps: list[np.ndarray]) -> None:
    """Add the gradient of one text's loss; it flows only through the words that won the pooling."""
    pooled, winners = [], []
    for response in model.responses(rows):
        winners.append(response.argmax(axis=0))
        pooled.append(response.max(axis=0))
    values = np.concatenate(pooled)
    error = importance * (1 / (1 + np.exp(-(values @ model.output[:-1] + model.output[-1]))) - label)
    *filter_steps, bias_step, output_step, embedding_step = steps
    output_step[:-1] += error * values
    output_step[-1] += error
    back = (error * model.output[:-1] * (values > 0)).reshape(len(WIDTHS), FILTERS)
    bias_step += back
    for k, width in enumerate(WIDTHS):
        for i in range(width):
            words = rows[np.minimum(winners[k] + i, len(rows) - 1)]
            filter_steps[k][i] += model.embeddings[words].T * back[k]
            np.add.at(embedding_step, words, (model.filters[k][i] * back[k]).T)


def calibrate(model: ToxicityModel, documents: DataFrame, labels: DataFrame) -> None:
    """Set the threshold of each language with enough texts of both labels, and one for the rest.

    Texts are scored where they lie and only their language and bin of logits meet the
    labels, so no text is shuffled; counts by language, label and bin are gathered.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    last = int(2 * MOST_LOGIT / BIN_WIDTH) - 1

    def place(texts: list[str]) -> pa.Array:
        bins = np.clip((shared.value.logits(texts) + MOST_LOGIT) // BIN_WIDTH, 0, last)
        told = [shared.value.languages.predict(t)[0] for t in texts]
        return pa.StructArray.from_arrays([pa.array(told, pa.string()), pa.array(bins, pa.int32(), safe=False)], ["lang", "bin"])

    placed = with_text_column(documents.select("doc_id", "text"), "place", place, "struct<lang:string,bin:int>").drop("text")
    judged = placed.join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    counts: dict[str, np.ndarray] = {}
    for language, position, label, count in judged.groupBy("place.lang", "place.bin", "toxic").count().collect():
        counts.setdefault(language, np.zeros((last + 1, 2), np.int64))[position, label] = count
    model.thresholds = {"": _best_threshold(sum(counts.values()))}
    for language in model.languages.languages:
        if language in counts and counts[language].sum(axis=0).min() >= LEAST_TEXTS:
            model.thresholds[language] = _best_threshold(counts[language])


def learn_toxicity(documents: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Train on about ``texts_per_label`` rows of each label, chosen by hash of ``doc_id``, and calibrate on all rows.

    Rows are chosen before their texts are fetched, so no text is shuffled.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1); rows without a text or label are left out.
    """
    documents, labels = documents.where("text is not null"), labels.where("toxic in (0, 1)")
    known = labels.select("doc_id", "toxic").join(documents.select("doc_id"), "doc_id", "left_semi")
    picked = documents.join(F.broadcast(sample_groups(known, "toxic", texts_per_label, "doc_id")), "doc_id")
    found = sorted(tuple(r) for r in picked.select("text", F.col("toxic").cast("int")).toLocalIterator())
    texts, toxic = map(list, zip(*found)) if found else ([], [])
    model = train(texts, toxic)
    if len(set(toxic)) == 2:
        model.languages = learn_languages(documents)
        calibrate(model, documents, labels)
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with the toxicity of each text in ``into``, from 0 to 1; from 0.5 on a text is toxic.

    Null and empty texts are scored as texts without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return with_text_column(df, into, lambda texts: pa.array(shared.value.scores(texts), pa.float64()), "double", text)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labelled rows."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(documents.where(~held_out), labels)
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
