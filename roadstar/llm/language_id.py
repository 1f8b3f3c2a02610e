"""Language of whole texts by a bidirectional recurrent network over bytes.

The network reads words byte by byte from both ends with gated recurrent
units and gives every byte a probability for each language.  A document's
probabilities are the means over all bytes of its words.  A word's labels
depend on the word alone, so each distinct word of a block of texts is run
once and counted as often as it occurs.

Training is backpropagation through time in numpy on the driver, over a
bounded sample: about ``documents_per_language`` labelled documents and at
most ``words_per_document`` different words of each, drawn from whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm import textblocks as tb
from roadstar.llm.native_words import letter_words
from roadstar.llm.tables import read_table

UNKNOWN = "und"
PIECE_BYTES = 24
"""Longer words are read in pieces of this many bytes."""


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class ByteTagger:
    """Weights: byte inputs and recurrences for either direction, then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], units: int, rng: np.random.Generator) -> ByteTagger:
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)
        weights = {f"{kind}_{way}": draw(rows, 3 * units) for way in ("forth", "back") for kind, rows in (("in", 256), ("loop", units))}
        for way in ("forth", "back"):
            weights[f"in_{way}"] *= 8
        return cls(languages, weights | {"out": draw(2 * units, len(languages)), "bias": np.zeros(len(languages), np.float32)})

    def _read(self, data: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``data`` has one word per row, all of one length."""
        inputs, loop = self.weights[f"in_{way}"], self.weights[f"loop_{way}"]
        units = len(loop)
        state = np.zeros((len(data), units), np.float32)
        states = np.empty((data.shape[1], len(data), units), np.float32)
        for t in range(data.shape[1]) if way == "forth" else range(data.shape[1] - 1, -1, -1):
            x, own = inputs[data[:, t]], state @ loop
            gates = _sigmoid(x[:, : 2 * units] + own[:, : 2 * units])
            keep, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(x[:, 2 * units :] + reset * own[:, 2 * units :])
            if trace is not None:
                trace.append((t, state, own[:, 2 * units :], keep, reset, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte: (bytes, words, languages)."""
        both = np.concatenate([self._read(data, "forth"), self._read(data, "back")], axis=2)
        return _softmax(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all bytes."""
        traces: dict[str, list] = {"forth": [], "back": []}
        both = np.concatenate([self._read(data, way, traces[way]) for way in traces], axis=2)
        error = _softmax(both @ self.weights["out"] + self.weights["bias"])
        error[:, np.arange(len(labels)), labels] -= 1
        error /= data.size
        out = {"out": np.einsum("tbi,tbo->io", both, error), "bias": error.sum(axis=(0, 1))}
        flow = error @ self.weights["out"].T
        units = flow.shape[2] // 2
        for way, part in (("forth", flow[:, :, :units]), ("back", flow[:, :, units:])):
            loop = self.weights[f"loop_{way}"]
            inputs, loops = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(loop)
            later = np.zeros((len(data), units), np.float32)
            for t, state, own, keep, reset, new in reversed(traces[way]):
                d = part[t] + later
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep = d * (state - new) * keep * (1 - keep)
                d_reset = d_new * own * reset * (1 - reset)
                back = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                np.add.at(inputs, data[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
                loops += state.T @ back
                later = d * keep + back @ loop.T
            out |= {f"in_{way}": inputs, f"loop_{way}": loops}
        return out


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE_BYTES] for i in range(0, len(word), PIECE_BYTES)]


def train(samples: list[tuple[str, str]], units: int = 12, steps: int = 2500, batch: int = 256, seed: int = 1) -> ByteTagger:
    """Fit the network to (word, language) pairs with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    by_length: dict[int, list] = {}
    for word, language in samples:
        for piece in _pieces(word.encode()):
            by_length.setdefault(len(piece), []).append((piece, languages.index(language)))
    sets = [(np.frombuffer(b"".join(p for p, _ in rows), np.uint8).reshape(len(rows), n), np.array([k for _, k in rows])) for n, rows in sorted(by_length.items())]
    share = np.array([data.size for data, _ in sets], float)
    model = ByteTagger.new(languages, units, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        data, labels = sets[rng.choice(len(sets), p=share / share.sum())]
        rows = rng.integers(len(data), size=batch)
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in model.gradients(data[rows], labels[rows]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def training_words(labelled: DataFrame, documents_per_language: int, words_per_document: int) -> list[tuple[str, str]]:
    """A bounded sample of (word, language), spread over languages and whole texts."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, documents_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * (1 << 20))
    words = F.filter(F.array_distinct(letter_words(F.col("text"))), lambda w: ~w.rlike("^[0-9]+$"))
    some = F.slice(F.sort_array(F.transform(words, lambda w: F.struct(F.xxhash64(w, "doc_id").alias("order"), F.substring(w, 1, 200).alias("word")))), 1, words_per_document)
    return sorted((r.word, r.lang) for r in drawn.select("lang", F.explode(some).alias("w")).select("lang", "w.word").collect())


def _word_labels(model: ByteTagger, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each word's byte labels."""
    out = np.zeros((len(starts), len(model.languages)), np.float64)
    word = np.arange(len(starts))
    while len(word):
        sizes = np.minimum(ends[word] - starts[word], PIECE_BYTES)
        for size in np.unique(sizes):
            rows = word[sizes == size]
            for part in np.array_split(rows, -(-len(rows) // 4096)):
                out[part] += model.label(data[starts[part][:, None] + np.arange(size)]).sum(axis=0)
        starts = starts.copy()
        starts[word] += sizes
        word = word[starts[word] < ends[word]]
    return out


def identify_languages(documents: DataFrame, model: ByteTagger | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id), lang_pred and score for every document.

    ``score`` is the language's pooled probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from (``model`` is None).
    """

    keep = keep or ["doc_id"]
    schema = documents.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def label(block: tb.Block) -> tuple[list[str], np.ndarray]:
        found = tb.words(block, tb.PUNCTUATION)
        data = tb.lowered(block.data)
        digits = np.append(0, np.cumsum((data >= 48) & (data < 58)))
        use = digits[found.ends] - digits[found.starts] < found.ends - found.starts
        text = found.text_of[use]
        _, first, which = np.unique(found.hashes[use], return_index=True, return_inverse=True)
        starts, ends = found.starts[use], found.ends[use]
        sums = _word_labels(model, data, starts[first], ends[first])
        total = np.stack([np.bincount(text, weights=column[which], minlength=block.n_texts) for column in sums.T], axis=1)
        mass = total.sum(axis=1)
        best, score = total.argmax(axis=1), np.zeros(block.n_texts)
        np.divide(total.max(axis=1), mass, out=score, where=mass > 0)
        ascii_letters = np.append(0, np.cumsum((data >= 97) & (data < 123)))[block.offsets]
        known = mass > 0
        for i in np.flatnonzero(known & (np.diff(ascii_letters) == 0)):
            known[i] = any(c.isalpha() for c in block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode())
        return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, np.minimum(score, 1.0), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(len(keep))):
                names, scores = label(block) if model else ([UNKNOWN] * block.n_texts, np.zeros(block.n_texts))
                own = [batch.column(i).slice(block.first_row, block.n_texts) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names, pa.string()), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def fit_language_model(labelled: DataFrame, documents_per_language: int = 200, words_per_document: int = 100, steps: int = 2500) -> ByteTagger | None:
    """Train on documents with a non-null ``lang``; None if there are none."""
    samples = training_words(labelled, documents_per_language, words_per_document)
    return train(samples, steps=steps) if samples else None


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
