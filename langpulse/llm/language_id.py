"""Name the language of texts with a bidirectional recurrent network over bytes.

Two gated recurrent layers read each window of a text from both ends and label
every byte with language probabilities; a document gets the mean over all its
letters' bytes. The network is written and trained in numpy, by
backpropagation through time, and is a few kilobytes when sent to the tasks
that label the whole corpus. Its first weights come from some labelled texts
of each language. ``learn_from_all`` goes on from there: all labelled texts are
read in parallel, each task learns from the windows that it can't name surely
yet, and the mean of what the tasks have learned is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langpulse.llm.text_arrays import slices, text_buffers
from langpulse.sources.tables import read_table

UNKNOWN = "und"
HIDDEN, WINDOW = 8, 64
#: Labelled texts that the first weights come from, per language, and the part of each that is used.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 1500
STEPS, BATCH, RATE = 300, 192, 0.012
#: Windows whose bytes have this mean probability of their language have nothing more to teach.
SURE = 0.9
#: Windows in a step over all texts, those of noise in it, and its rate.
FULL_BATCH, NOISE_BATCH, FULL_RATE = 768, 192, 0.001
#: Weights are added up as whole numbers of this size, so that the order of the tasks doesn't matter.
GRAIN = 2.0**-20


@dataclass
class Layer:
    """A gated recurrent layer. The first axis of its weights: update gate, reset gate, candidate."""

    byte: np.ndarray  # 3 x 256 x H: what each byte adds
    state: np.ndarray  # 3 x H x H

    @staticmethod
    def new(rng: np.random.Generator, hidden: int) -> Layer:
        return Layer(rng.normal(0, 0.3, (3, 256, hidden)).astype(np.float32),
                     rng.normal(0, hidden**-0.5, (3, hidden, hidden)).astype(np.float32))

    def run(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States (time x batch x H) before, between and after the bytes of ``x`` (time x batch).

        With ``keep``, also what ``back`` needs.
        """
        hidden, half = self.state.shape[2], np.float32(0.5)
        states = np.zeros((len(x) + 1, x.shape[1], hidden), np.float32)
        kept = []
        for t, now in enumerate(x):
            old = states[t]
            inner = old @ self.state
            added = self.byte.take(now, axis=1)
            # A sigmoid by way of tanh, which numpy computes faster.
            gates = inner[:2]
            gates += added[:2]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            new = gates[1] * inner[2]
            new += added[2]
            np.tanh(new, out=new)
            step = np.subtract(new, old, out=states[t + 1])
            step *= gates[0]
            step += old
            if keep:
                kept.append((gates[0], gates[1], new, inner[2]))
        return states, kept

    def back(self, x: np.ndarray, states: np.ndarray, kept: list, grads: np.ndarray) -> Layer:
        """Gradients of the weights, given those of the states after each byte."""
        d_state, d_added = np.zeros_like(self.state), np.empty((3, *states[1:].shape), np.float32)
        carry = np.zeros_like(states[0])
        for t in reversed(range(len(x))):
            update, reset, new, recalled = kept[t]
            old, g = states[t], carry + grads[t]
            d_new = g * update * (1 - new * new)
            d_added[:, t] = (g * (new - old) * update * (1 - update), d_new * recalled * reset * (1 - reset), d_new)
            d_inner = d_added[:, t].copy()
            d_inner[2] *= reset
            d_state += old.T @ d_inner
            carry = g * (1 - update) + (d_inner @ self.state.transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(x, axis=None, kind="stable")
        values, first = np.unique(x.ravel()[order], return_index=True)
        d_byte = np.zeros_like(self.byte)
        d_byte[:, values] = np.add.reduceat(d_added.reshape(3, x.size, -1)[:, order], first, axis=1)
        return Layer(d_byte, d_state)


@dataclass
class LanguageNetwork:
    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray  # languages x 2H + 1, the last column for the bias

    def _joined(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Language probabilities (languages x all bytes) from the states of both layers."""
        hidden = ahead.shape[2]
        scores = self.output[:, :hidden] @ ahead.reshape(-1, hidden).T
        scores += self.output[:, hidden:-1] @ behind.reshape(-1, hidden).T
        scores += self.output[:, -1:]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def label(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities (languages x time x batch) of every byte of ``x`` (time x batch)."""
        behind = np.ascontiguousarray(self.backward.run(x[::-1])[0][:0:-1])
        return self._joined(self.forward.run(x)[0][1:], behind).reshape(-1, *x.shape)

    def step(self, x: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over all bytes, in the order of ``weights``."""
        hidden = self.forward.state.shape[2]
        ahead, kept_ahead = self.forward.run(x, keep=True)
        behind, kept_behind = self.backward.run(x[::-1], keep=True)
        joined = np.concatenate([ahead[1:], behind[:0:-1], np.ones((*x.shape, 1), np.float32)], axis=2)
        error = self._joined(joined[:, :, :hidden], joined[:, :, hidden:-1])
        error.reshape(-1, *x.shape)[languages, :, np.arange(x.shape[1])] -= 1
        error /= x.size
        d_output = error @ joined.reshape(x.size, -1)
        d_joined = (error.T @ self.output).reshape(joined.shape)
        a = self.forward.back(x, ahead, kept_ahead, d_joined[:, :, :hidden])
        b = self.backward.back(x[::-1], behind, kept_behind, d_joined[::-1, :, hidden:-1])
        return [a.byte, a.state, b.byte, b.state, d_output]

    def weights(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.output]


class Descent:
    """Steps of Adam down the gradients of a network."""

    def __init__(self, net: LanguageNetwork):
        self.net, self.steps = net, 0
        self.mean, self.spread = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))

    def step(self, x: np.ndarray, languages: np.ndarray, rate: float) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.net.weights(), self.net.step(x, languages), self.mean, self.spread, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)


def train(texts: list[str], languages: list[str], seed: int = 5) -> LanguageNetwork:
    """Fit a network to texts and their languages with Adam, drawing languages equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    if not names:
        raise ValueError("no labelled text to learn from")
    net = LanguageNetwork(names, Layer.new(rng, HIDDEN), Layer.new(rng, HIDDEN),
                          np.zeros((len(names), 2 * HIDDEN + 1), np.float32))
    data = [np.concatenate([np.frombuffer(t.encode() + b"\n", np.uint8) for t, n in zip(texts, languages, strict=True)
                            if n == name] + [np.full(WINDOW, 32, np.uint8)]) for name in names]
    descent = Descent(net)
    for step in range(1, STEPS + 1):
        which = rng.integers(0, len(names), BATCH)
        at = [int(rng.integers(0, len(data[k]) - WINDOW + 1)) for k in which]
        x = np.stack([data[k][a:a + WINDOW] for k, a in zip(which, at, strict=True)], axis=1)
        descent.step(x, which, RATE * min(1.0, 2 - 2 * step / (STEPS + 1)))
    return net


def windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of the texts, some at a time: bytes, which of them are in the text (time x batch), and whose they are."""
    data, at = text_buffers(texts)
    n_windows = -(-np.diff(at) // WINDOW)
    owner = np.repeat(np.arange(len(texts)), n_windows)
    begins = at[owner] + (np.arange(len(owner)) - (np.cumsum(n_windows) - n_windows)[owner]) * WINDOW
    for first in range(0, len(owner), 2048):
        some = slice(first, first + 2048)
        place = begins[some] + np.arange(WINDOW)[:, None]
        inside = place < at[owner[some] + 1]
        yield np.where(inside, data[np.minimum(place, len(data) - 1)], 32).astype(np.uint8), inside, owner[some]


def learn_from_all(net: LanguageNetwork, docs: DataFrame, noise: list[str] | None = None) -> LanguageNetwork:
    """The network after all labelled texts of ``docs`` (text, lang), each read to its end.

    Every task goes on from the given weights. Their mean counts each task by
    the windows it has read. Texts of ``noise`` are repeated in every step, as
    the documents don't hold their label.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, n = deepcopy(net), np.random.default_rng(7), 0
        descent, hard = Descent(own), []
        known = np.concatenate([x for x, _, _ in windows(pa.array(noise))], axis=1) if noise else None
        for part in slices(batches, limit=500_000):
            label = pa.compute.index_in(part.column("lang"), pa.array(own.languages)).to_numpy()
            for x, inside, owner in windows(part.column("text")):
                n += x.shape[1]
                right = own.label(x)[label[owner], :, np.arange(x.shape[1])].T
                unsure = np.flatnonzero((right * inside).sum(axis=0) < SURE * inside.sum(axis=0))
                hard += [(x[:, some], label[owner[some]]) for some in np.array_split(unsure, -(-len(unsure) // FULL_BATCH) or 1)]
                while sum(len(y) for _, y in hard) >= FULL_BATCH:
                    x, y = np.concatenate([x for x, _ in hard], axis=1), np.concatenate([y for _, y in hard])
                    hard = [(x[:, FULL_BATCH:], y[FULL_BATCH:])]
                    x, y = x[:, :FULL_BATCH], y[:FULL_BATCH]
                    if noise:
                        x = np.concatenate([x, known[:, rng.integers(0, known.shape[1], NOISE_BATCH)]], axis=1)
                        y = np.append(y, np.full(NOISE_BATCH, own.languages.index(UNKNOWN)))
                    descent.step(x, y, FULL_RATE)
        weights = np.concatenate([w.ravel() for w in own.weights()])
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([np.rint(weights / GRAIN).astype(np.int64)])], ["n", "weights"])

    labelled = docs.filter(F.col("lang").isin(net.languages) & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    learned = labelled.mapInArrow(run, "n long, weights array<long>").filter("n > 0").select("n", F.posexplode("weights"))
    means = learned.groupBy("pos").agg((F.sum(F.col("n") * F.col("col")) / F.sum("n")).alias("mean")).orderBy("pos").toArrow()
    found, at = deepcopy(net), 0
    if means.num_rows:
        flat = means.column("mean").to_numpy() * GRAIN
        for w in found.weights():
            w[:] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
    return found


def training_sample(docs: DataFrame, per_language: int = SAMPLE_TEXTS) -> tuple[list[str], list[str]]:
    """About ``per_language`` texts of each language of ``docs`` (doc_id, text, lang), chosen by a hash of doc_id."""
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    rows = docs.filter(draw < wanted[F.col("lang")]).select(
        "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"), "lang").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def language_of(net: LanguageNetwork):
    """A column function: the language (lang_pred) of a text and its score, from the whole text."""
    is_letter = np.zeros(256, bool)
    is_letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def pooled(texts: pa.Array) -> np.ndarray:
        """The summed probabilities of each text's letters."""
        total = np.zeros((len(texts), len(net.languages)))
        for x, inside, owner in windows(texts):
            np.add.at(total, owner, np.einsum("ltb,tb->bl", net.label(x), (inside & is_letter[x]).astype(np.float32)))
        return total

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [pooled(part.column("text")) for part in slices(iter([batch]), limit=500_000)]
        total = np.concatenate(found) if found else np.zeros((0, len(net.languages)))
        letters = total.sum(axis=1)
        names = [net.languages[k] if n else UNKNOWN for k, n in zip(total.argmax(axis=1), letters, strict=True)]
        score = np.minimum(total.max(axis=1) / np.where(letters, letters, 1), 1.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return lambda text: identify(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(docs: DataFrame, net: LanguageNetwork | None) -> DataFrame:
    """doc_id, lang_pred, score for every row of ``docs`` (doc_id, text); only the text is read.

    The whole text is labelled, in windows. ``score`` is the document's mean
    probability of its language. A text that is null or has no letter gets
    ``und`` and score 0, and so does every text where there is no network because
    no text had a label. Repeated rows get the same answer; an empty table gives no rows.
    """
    if net is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", language_of(net)(F.col("text")).alias("found")).select("doc_id", "found.*")


def held_out():
    """A third of the documents, by checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a network trained on the others' labels."""
    docs = read_table(spark, tables_dir, "documents")
    texts, languages = training_sample(docs.filter(~held_out()))
    net = train(texts, languages) if texts else None
    return identify_languages(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
