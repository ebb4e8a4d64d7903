"""Toxic documents: a convolutional text classifier over hashed words.

Each word is hashed to rows of an embedding table: one for the word, and one each for its
first four and five bytes, so that an inflected or lengthened form resembles the forms seen in
training. Filters over one, two and three words in
a row respond to words and short phrases, and each filter's largest response in the whole text
feeds a logistic output. So one insult in a long text counts as much as in a short one.

The model is trained in numpy on a bounded sample of labelled documents. Its score needs the
text alone. All labelled documents that it was not trained on set the thresholds: one over all
languages, at which the score is shifted to 0.5, and one for each language with enough toxic
examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.stages import in_arrow
from tidepool.llm.text_arrays import byte_view, mix, rolling_sums, slices, span_hashes, words

SAMPLE = 6000          # most labelled documents that a model is fitted on
BITS = 19
ROWS = 1 << BITS       # embedding rows; one more stands for "no word"
BEGINNINGS = (4, 5)    # bytes of a word's start that have rows of their own
SIZE = 8               # numbers for each word
FILTERS = 8            # for each width
WIDTHS = (1, 2, 3)
EXAMPLES = 48_000      # texts seen in training, each several times
STEPS = 256            # parts of one log-odds that thresholds tell apart
ENOUGH = 20            # toxic examples that a language needs for a threshold of its own


@dataclass
class Model:
    words: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    out: np.ndarray
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)


def new_model(seed: int = 7) -> Model:
    draw = np.random.default_rng(seed)
    words = draw.normal(0, 0.1, (ROWS + 1, SIZE)).astype(np.float32)
    words[ROWS] = 0
    return Model(words, {w: draw.normal(0, 0.5 / w, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
                 {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                 np.concatenate((draw.normal(0, 0.3, FILTERS * len(WIDTHS)), [-1.0])).astype(np.float32))


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words, each text followed by empty places so that no filter
    sees two texts, and where each text starts."""
    data, offsets = byte_view(column)
    begin, end, owner = words(data, offsets)
    sums = rolling_sums(data, fold=True)
    n, gap = len(column), max(WIDTHS)
    counts = np.bincount(owner, minlength=n)
    starts = np.concatenate(([0], np.cumsum(counts + gap)))
    rows = np.full((starts[-1] + gap, 1 + len(BEGINNINGS)), ROWS, np.int32)
    places = np.arange(len(begin)) + owner * gap
    for k, size in enumerate((None, *BEGINNINGS)):
        hashes = span_hashes(sums, begin, np.minimum(begin + size, end) if size else end)
        rows[places, k] = mix(hashes + np.uint64(k)) >> np.uint64(64 - BITS)
    return rows, starts[:-1]


def _vectors(model: Model, rows: np.ndarray) -> np.ndarray:
    """A word's numbers: the sum of its rows."""
    return sum(model.words[rows[..., k]] for k in range(rows.shape[-1]))


def _responses(model: Model, rows: np.ndarray, width: int) -> np.ndarray:
    """The filters of one width at every place."""
    x, n = _vectors(model, rows), len(rows) - width + 1
    return sum(x[j:j + n] @ model.filters[width][j] for j in range(width)) + model.bias[width]


def logits(model: Model, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-odds of each text; no text gives none."""
    if not len(starts):
        return np.zeros(0)
    pooled = [np.maximum(np.maximum.reduceat(_responses(model, rows, w), starts), 0) for w in WIDTHS]
    return (np.concatenate(pooled, 1) @ model.out[:-1] + model.out[-1]).astype(np.float64) + model.shift


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _gap() -> np.ndarray:
    return np.full((max(WIDTHS), 1 + len(BEGINNINGS)), ROWS, np.int32)


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit by stochastic gradients with a step size for each weight. ``texts`` holds the
    embedding rows of each text, empty places included. Only the places where a filter
    responds most pass gradients on."""
    model, draw = new_model(seed), np.random.default_rng(seed)
    seen = {id(a): np.full(a.shape, 1e-3, np.float32) for a in
            (model.words, model.out, *model.filters.values(), *model.bias.values())}
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))

    def step(a, gradient, rate=0.05):
        seen[id(a)] += gradient ** 2
        a -= rate * gradient / np.sqrt(seen[id(a)])

    for _ in range(min(max(EXAMPLES // len(texts), 8), 40)):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), 32):
            batch = order[at:at + 32]
            rows = np.concatenate([*(texts[i] for i in batch), _gap()])
            starts = np.concatenate(([0], np.cumsum([len(texts[i]) for i in batch])))
            pooled, places = [], []
            for w in WIDTHS:
                found = _responses(model, rows, w)
                best = np.stack([a + found[a:b].argmax(0) for a, b in zip(starts[:-1], starts[1:], strict=True)])
                places.append(best)
                pooled.append(np.maximum(np.take_along_axis(found, best, 0), 0))
            x = np.concatenate(pooled, 1)
            error = ((sigmoid(x @ model.out[:-1] + model.out[-1]) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = (error[:, None] * model.out[:-1]) * (x > 0)
            step(model.out, np.append(error @ x, error.sum()).astype(np.float32))
            touched, slopes = [], []
            for k, w in enumerate(WIDTHS):
                g, best = back[:, k * FILTERS:(k + 1) * FILTERS], places[k]
                change = np.empty_like(model.filters[w])
                for j in range(w):
                    at_j = rows[best + j]
                    change[j] = np.einsum("dk,dks->sk", g, _vectors(model, at_j))
                    slope = (g[:, :, None] * model.filters[w][j].T[None]).reshape(-1, SIZE)
                    for part in range(at_j.shape[-1]):
                        touched.append(at_j[..., part].ravel())
                        slopes.append(slope)
                step(model.filters[w], change)
                step(model.bias[w], g.sum(0))
            touched, slopes = np.concatenate(touched), np.concatenate(slopes)
            unique, inverse = np.unique(touched, return_inverse=True)
            total = np.zeros((len(unique), SIZE), np.float32)
            np.add.at(total, inverse, slopes)
            total[unique == ROWS] = 0
            seen[id(model.words)][unique] += total ** 2
            model.words[unique] -= 0.05 * total / np.sqrt(seen[id(model.words)][unique])
    return model


def best_cut(scores: np.ndarray, hits: np.ndarray, texts: np.ndarray) -> float:
    """The log-odds that separate the labels best: the middle of the gap after which the F1 measure
    is largest. Each of the distinct ``scores`` has so many ``texts``, of which ``hits`` are toxic."""
    order = np.argsort(-scores, kind="stable")
    f1 = 2 * np.cumsum(hits[order]) / (np.cumsum(texts[order]) + hits.sum())
    k = int(f1.argmax())
    return float(scores[order[k]] + scores[order[min(k + 1, len(order) - 1)]]) / 2


def _judgements(labelled: DataFrame, trained: DataFrame, model: Model) -> pd.DataFrame:
    """How many labelled texts that were not trained on have each log-odds, to a step of
    1/``STEPS``, and how many of them are toxic: (lang, step, hits, texts)."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            steps = np.rint(logits(shared.value, *hashed_words(batch.column(0))) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(steps)], ["toxic", "lang", "step"])

    others = labelled.join(F.broadcast(trained), "doc_id", "left_anti").select("text", "toxic", "lang")
    return (in_arrow(others, run, "toxic int, lang string, step long").groupBy("lang", "step")
            .agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("texts")).toPandas())


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on up to ``SAMPLE`` of the labelled rows, chosen by a hash of doc_id, and set the
    thresholds by all the others.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are ignored, as are
    those without a document. Without any usable row the model scores every text alike."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = (labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE))
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts_of = docs.select("doc_id", F.col("text").cast("string").alias("text"), language.cast("string").alias("lang"))
    sample = texts_of.join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            rows, starts = hashed_words(batch.column(0))
            texts = [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows) - max(WIDTHS)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), batch.column(1), batch.column(2), batch.column(3)],
                                             ["words", "toxic", "lang", "doc_id"])

    found = in_arrow(sample.select("text", F.col("toxic").cast("int"), "lang", F.col("doc_id").cast("long")), hashed,
                     "words binary, toxic int, lang string, doc_id long").toPandas().sort_values(["doc_id", "toxic"])
    if found.empty:
        return new_model()
    texts = [np.frombuffer(x, np.int32).reshape(-1, 1 + len(BEGINNINGS)) for x in found["words"]]
    toxic, lang = found["toxic"].to_numpy().astype(np.float32), found["lang"].to_numpy()
    aside = np.arange(len(texts)) % 5 == 0
    if not 0 < toxic[aside].sum() < aside.sum() or not 0 < toxic[~aside].sum():
        aside[:] = False
    model = train([t for t, a in zip(texts, aside, strict=True) if not a], toxic[~aside])
    if aside.any():
        trained = docs.sparkSession.createDataFrame([(int(x),) for x in found["doc_id"][~aside].unique()], "doc_id long")
        judged = _judgements(texts_of.join(labels.withColumn("toxic", F.col("toxic").cast("int")), "doc_id"), trained, model)
        whole = judged.groupby("step", as_index=False)[["hits", "texts"]].sum()
        if not whole["hits"].sum():
            return model
        model.shift = -best_cut(whole["step"].to_numpy() / STEPS, whole["hits"].to_numpy(), whole["texts"].to_numpy())
        for name, own in judged.dropna(subset=["lang"]).groupby("lang"):
            if own["hits"].sum() >= ENOUGH:
                cut = best_cut(own["step"].to_numpy() / STEPS, own["hits"].to_numpy(), own["texts"].to_numpy())
                model.thresholds[name] = float(sigmoid(cut + model.shift))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every row: (doc_id, score, toxic).

    ``score`` runs from 0 to 1 and depends on the text alone; a null text counts as empty.
    ``toxic`` compares it with the threshold of the row's ``lang``, 0.5 where that has none or the
    column is missing."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            found, toxic = _judged(shared.value, batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(toxic)],
                                             ["doc_id", "score", "toxic"])

    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), language.alias("lang")), run,
                    "doc_id long, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows that ``score`` does not call toxic, with all their columns. Rows are judged
    and kept where they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in slices(batches):
            yield batch.filter(pa.array(~_judged(shared.value, batch)[1]))

    return in_arrow(docs, run, docs.schema)


def _judged(model: Model, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    names = batch.schema.names
    scores = sigmoid(logits(model, *hashed_words(batch.column(names.index("text")))))
    cuts = [model.thresholds.get(x, 0.5) for x in batch.column(names.index("lang")).to_pylist()] if "lang" in names else 0.5
    return scores, scores >= np.array(cuts)
