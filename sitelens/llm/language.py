"""Language identification with a bidirectional gated recurrent network over UTF-8 bytes.

The network reads windows of ``WINDOW`` bytes in both directions, two bytes a step, and gives every
position a probability for each language; a document's probability is the mean over all its bytes, so
whole texts count. It is
trained in numpy by backpropagation through time on one window from each of a bounded sample of labelled
documents. Scoring runs where the texts are read: only the weights (a few kB) are sent to the tasks.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, first_by_hash, learns_from, release_memory, utf8_views

WINDOW = 96
UNKNOWN = "und"


def _pairs(windows: np.ndarray) -> np.ndarray:
    """Steps (time, windows) of two bytes each, as first * 256 + second."""
    return np.ascontiguousarray(windows[:, ::2].T).astype(np.intp) * 256 + windows[:, 1::2].T


@dataclass
class Reader:
    """Gated recurrent unit over pairs of bytes in one direction.

    The first axis of its weights is update gate, reset gate, candidate.
    """

    table: np.ndarray  # (3, 2, 256, units): input by first and by second byte
    inner: np.ndarray  # (3, units, units): input by state

    def by_pair(self) -> np.ndarray:
        """(3, 65536, units): input by pair of bytes."""
        return (self.table[:, 0, :, None] + self.table[:, 1, None]).reshape(3, 65536, -1)

    def run(self, steps: np.ndarray, table: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, windows, units) after each row of ``steps``; ``keep`` collects what backpropagation needs."""
        states = np.empty((*steps.shape, self.inner.shape[1]), np.float32)
        state = np.zeros_like(states[0])
        for codes, out in zip(steps, states, strict=True):
            update, reset, candidate = (t.take(codes, axis=0) for t in table)
            own = state @ self.inner[2]
            for k, gate in enumerate((update, reset)):
                gate += state @ self.inner[k]
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            candidate += reset * own
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((codes, state, own, update, reset, candidate))
            np.subtract(state, candidate, out=out)
            out *= update
            out += candidate
            state = out
        return states

    def gradients(self, keep: list, from_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of table and inner, given those of the states."""
        table, inner = np.zeros_like(self.table), np.zeros_like(self.inner)
        carried = np.zeros_like(from_states[0])
        slope = lambda gate: gate * (1 - gate) * 2
        for (codes, before, own, update, reset, candidate), direct in zip(reversed(keep), from_states[::-1], strict=True):
            state = carried + direct
            last = state * (1 - update) * (1 - candidate**2)
            raw = [state * (before - candidate) * slope(update), last * own * slope(reset), last]
            back = [raw[0], raw[1], last * reset]
            carried = state * update
            for k in range(3):
                carried += back[k] @ self.inner[k].T
                inner[k] += before.T @ back[k]
                np.add.at(table[k, 0], codes >> 8, raw[k])
                np.add.at(table[k, 1], codes & 255, raw[k])
        return table, inner


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray  # (languages, 2 * units + 1)

    def chances(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """(languages, time, windows): the languages' probabilities at every step."""
        u = ahead.shape[-1]
        scores = ahead.reshape(-1, u) @ self.output[:, :u].T
        scores += behind.reshape(-1, u) @ self.output[:, u:-1].T
        scores = np.ascontiguousarray(scores.T)
        scores += self.output[:, -1:]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, *ahead.shape[:2])

    @functools.cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        return self.forward.by_pair(), self.backward.by_pair()

    def window_chances(self, windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """(languages, windows): each language's probability summed over the first ``lengths`` bytes."""
        steps = _pairs(windows)
        found = self.chances(self.forward.run(steps, self.tables[0]), self.backward.run(steps[::-1], self.tables[1])[::-1])
        return np.einsum("ctb,tb->cb", found, np.clip(lengths - np.arange(0, WINDOW, 2)[:, None], 0, 2).astype(np.float32))

    def document_chances(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(texts, languages): mean probability over the bytes of each text; zero for empty ones."""
        sizes = np.diff(bounds)
        count = -(-sizes // WINDOW)
        row = np.repeat(np.arange(len(sizes)), count)
        offset = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        length = np.minimum(sizes[row] - offset, WINDOW)
        padded = np.append(data, np.zeros(WINDOW, np.uint8))
        total = np.zeros((len(sizes), len(self.languages)))
        for a in range(0, len(row), 1024):
            part = slice(a, a + 1024)
            windows = padded[(bounds[row[part]] + offset[part])[:, None] + np.arange(WINDOW)]
            windows[np.arange(WINDOW) >= length[part, None]] = 0
            np.add.at(total, row[part], self.window_chances(windows, length[part]).T)
        return total / np.maximum(sizes, 1)[:, None]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], units: int = 8, rounds: int = 240, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Fits the network to label every byte of each window (rows of ``windows``, padded with 0) by Adam."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(
        languages, Reader(draw(3, 2, 256, units), draw(3, units, units)), Reader(draw(3, 2, 256, units), draw(3, units, units)),
        draw(len(languages), 2 * units + 1),
    )
    weights = [model.forward.table, model.forward.inner, model.backward.table, model.backward.inner, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    # Each language is drawn equally often.
    chance = 1 / np.bincount(labels, minlength=len(languages))[labels]
    chance /= chance.sum()
    for step in range(1, rounds + 1):
        chosen = rng.choice(len(labels), batch, p=chance)
        steps = _pairs(windows[chosen])
        kept: tuple[list, list] = ([], [])
        ahead, behind = model.forward.run(steps, model.forward.by_pair(), kept[0]), model.backward.run(steps[::-1], model.backward.by_pair(), kept[1])[::-1]
        error = model.chances(ahead, behind)
        error[labels[chosen], :, np.arange(batch)] -= 1
        error *= (steps > 0) / np.float32(max(1, (steps > 0).sum()))
        states = np.concatenate([ahead, behind, np.ones_like(ahead[..., :1])], axis=2)
        to_output = error.reshape(len(languages), -1) @ states.reshape(-1, states.shape[-1])
        to_states = (error.reshape(len(languages), -1).T @ model.output).reshape(states.shape)
        gradients = [
            *model.forward.gradients(kept[0], to_states[..., :units]),
            *model.backward.gradients(kept[1], to_states[::-1, :, units:-1]), to_output,
        ]
        rate = 0.03 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, sample: int = 6000) -> LanguageModel | None:
    """Trains on ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    At most ``sample`` documents are used, those with the smallest hash of doc_id, and one window of each.
    None if nothing is labelled.
    """
    at = F.pmod(F.xxhash64("doc_id", F.lit("window")), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    pieces = labelled.where("lang is not null and length(text) > 0").select("doc_id", "lang", F.substring("text", at, F.lit(WINDOW)).alias("piece"))
    rows = first_by_hash(pieces, sample, "piece", "lang").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for window, r in zip(windows, rows, strict=True):
        piece = np.frombuffer(r.piece.encode()[:WINDOW], np.uint8)
        window[: len(piece)] = piece
    return train(windows, np.array([languages.index(r.lang) for r in rows]), languages)


def has_letters(text: str) -> F.Column:
    """Whether the text in this column has a letter; false if it is null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language, in place of any such columns.

    Texts that are null or have no letter get the language ``und`` and a score of 0, as do all if there is
    no model. All other columns and rows are kept as they are.
    """
    docs = docs.drop("lang_pred", "score")

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        try:
            for series in texts:
                parts = [model.document_chances(data, bounds) for _, _, data, bounds in utf8_views(pa.array(series, pa.string()))]
                chances = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
                yield pd.DataFrame({"lang": np.array(model.languages, object)[chances.argmax(axis=1)], "score": chances.max(axis=1).clip(0, 1)})
        finally:
            release_memory()

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        found = unknown
    else:
        network = F.pandas_udf(predict, "lang string, score double")
        found = F.when(has_letters("text"), network("text")).otherwise(unknown)
    kept = docs.columns
    return docs.withColumn("found in text", found).select(*[F.col(f"`{c}`") for c in kept], F.col("found in text.lang").alias("lang_pred"), F.col("found in text.score").alias("score"))


def least_score(known: DataFrame, model: LanguageModel) -> float:
    """Score below which a text is in none of the languages of ``model``.

    It lies halfway between pure chance and what all but two in a thousand of the documents ``known`` reach.
    These have a language, and the model must not have been trained on them. Fewer than 500 do not show how
    low a sound text can score; the result is then 0.
    """
    scores = predict_languages(known.where("lang is not null").where(has_letters("text")), model)
    n, low = scores.agg(F.count("*"), F.percentile_approx("score", 0.002)).first()
    return (low + 1 / len(model.languages)) / 2 if n >= 500 else 0.0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(learns_from(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
