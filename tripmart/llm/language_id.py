"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's UTF-8 bytes in both directions and gives every byte
position a probability for each language. A document pools them: every word adds
the mean log-probability of its positions, and the sums are normalised. State starts afresh at each word, so a word gets the
same answer wherever it stands, and each distinct word is read only once per
worker however often it occurs. Training is plain backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.documents import id_and_text
from tripmart.llm.sampling import labelled_sample

UNKNOWN = "und"

# Longer words are read in stretches of this many bytes.
STRETCH = 24

# Training documents of each language, words in a training step, steps, width of the state.
PER_LANGUAGE = 1500
BATCH, STEPS, WIDTH = 256, 1500, 16

# Distinct words whose probabilities a worker remembers.
MEMORY = 500_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def byte_words(text: str) -> list[bytes]:
    """Lower-cased words as UTF-8."""
    return text.lower().encode("utf-8", "replace").split()


@dataclass
class Reader:
    """One direction of the network; gates are ordered update, reset, candidate."""

    embed: np.ndarray  # 256 x 3 width: what each byte adds to the gates
    recur: np.ndarray  # width x 3 width

    @classmethod
    def new(cls, width: int, random: np.random.Generator) -> "Reader":
        return cls(
            random.normal(0, 0.3, (256, 3 * width)).astype(np.float32),
            random.normal(0, width**-0.5, (width, 3 * width)).astype(np.float32),
        )

    def run(self, codes: np.ndarray, keep: bool = False):
        """States after each byte, as steps x words x width; with ``keep`` also what learning needs."""
        width = len(self.recur)
        state = np.zeros((codes.shape[1], width), dtype=np.float32)
        states, trace = np.empty((*codes.shape, width), dtype=np.float32), []
        for t, column in enumerate(codes):
            seen, fed = self.embed[column], state @ self.recur
            gates = sigmoid(seen[:, : 2 * width] + fed[:, : 2 * width])
            update, reset = gates[:, :width], gates[:, width:]
            candidate = np.tanh(seen[:, 2 * width :] + reset * fed[:, 2 * width :])
            if keep:
                trace.append((state, update, reset, candidate, fed[:, 2 * width :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return (states, trace) if keep else states

    def learn(self, codes: np.ndarray, trace: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``embed`` and ``recur`` from the errors at every state."""
        embed, recur = np.zeros_like(self.embed), np.zeros_like(self.recur)
        back = np.zeros_like(errors[0])
        for t in range(len(codes) - 1, -1, -1):
            before, update, reset, candidate, fed = trace[t]
            error = errors[t] + back
            to_candidate = error * (1 - update) * (1 - candidate**2)
            to_update = error * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * fed * reset * (1 - reset)
            seen = np.concatenate([to_update, to_reset, to_candidate], axis=1)
            state = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
            np.add.at(embed, codes[t], seen)
            recur += before.T @ state
            back = error * update + state @ self.recur.T
        return embed, recur


@dataclass
class LanguageModel:
    """The trained network and the languages it tells apart."""

    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray  # 2 width x languages
    bias: np.ndarray
    known: dict[bytes, int] = field(default_factory=dict)  # words read so far and their rows
    rows: np.ndarray | None = None

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities at every position of equally long words: steps x words x languages."""
        states = np.concatenate([self.forward.run(codes), self.backward.run(codes[::-1])[::-1]], axis=2)
        return softmax(states @ self.out + self.bias)

    def evidence(self, words: Sequence[bytes]) -> np.ndarray:
        """For each word the mean of its positions' log-probabilities."""
        total = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for row, word in enumerate(words):
            for at in range(0, len(word), STRETCH):
                part = word[at : at + STRETCH]
                by_length.setdefault(len(part), []).append((row, part))
        for length, parts in by_length.items():
            for at in range(0, len(parts), 4096):
                rows, some = zip(*parts[at : at + 4096])
                codes = np.frombuffer(b"".join(some), dtype=np.uint8).reshape(-1, length).T
                logs = np.log(self.positions(codes) + 1e-6).sum(axis=0)
                for label in range(len(self.languages)):
                    total[:, label] += np.bincount(rows, logs[:, label], len(words))
        return total / np.array([len(word) for word in words], dtype=np.float32)[:, None]

    def document(self, texts: Sequence[str]) -> np.ndarray:
        """Language probabilities of each text; zeros for a text without letters."""
        lists = [byte_words(text) if any(map(str.isalpha, text)) else [] for text in texts]
        new = {word for words in lists for word in words if word not in self.known}
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = {word for words in lists for word in words}
        if new:
            new = list(new)
            found = self.evidence(new)
            self.rows = np.concatenate([self.rows[: len(self.known)], found]) if self.known else found
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        result = np.zeros((len(texts), len(self.languages)))
        for row, words in enumerate(lists):
            if words:
                at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                result[row] = softmax(self.rows[at].sum(axis=0, dtype=float))
        return result


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: Sequence[str], languages: Sequence[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Trains the network on words drawn from the texts, each language as often as the others."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    model = LanguageModel(
        names,
        Reader.new(WIDTH, random),
        Reader.new(WIDTH, random),
        random.normal(0, 0.3, (2 * WIDTH, len(names))).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    pools: dict[int, dict[int, list[bytes]]] = {}  # word length, language, words
    for text, language in zip(texts, languages):
        for word in byte_words(text):
            word = word[:STRETCH]
            pools.setdefault(len(word), {}).setdefault(names.index(language), []).append(word)
    if not pools:
        return model
    lengths = np.array(sorted(pools))
    weights = np.array([sum(map(len, pools[n].values())) for n in lengths], dtype=float)
    parameters = [model.forward.embed, model.forward.recur, model.backward.embed, model.backward.recur, model.out, model.bias]
    slopes, speeds = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        pool = pools[int(random.choice(lengths, p=weights / weights.sum()))]
        truth = random.choice(list(pool), BATCH)
        words = [pool[label][random.integers(len(pool[label]))] for label in truth]
        codes = np.frombuffer(b"".join(words), dtype=np.uint8).reshape(BATCH, -1).T
        ahead, ahead_trace = model.forward.run(codes, keep=True)
        behind, behind_trace = model.backward.run(codes[::-1], keep=True)
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        error = softmax(states @ model.out + model.bias)
        error[:, np.arange(BATCH), truth] -= 1
        error /= error.shape[0] * BATCH
        back = error @ model.out.T
        gradients = [
            *model.forward.learn(codes, ahead_trace, back[:, :, :WIDTH]),
            *model.backward.learn(codes[::-1], behind_trace, back[::-1, :, WIDTH:]),
            np.einsum("tbi,tbj->ij", states, error),
            error.sum(axis=(0, 1)),
        ]
        for p, g, slope, speed in zip(parameters, gradients, slopes, speeds):
            slope += 0.1 * (g - slope)
            speed += 0.01 * (g**2 - speed)
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            p -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Trains on a sample of ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label``: the language)."""
    sample = labelled_sample(docs, labels, per_language)
    return fit(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text.

    ``score`` is the pooled probability of the predicted language. A text that is
    null or has no letters is ``und`` with a score of 0, and so is every text if no
    language was learnt.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                if network.languages:
                    chances = network.document(part.column("text").to_pylist())
                else:
                    chances = np.zeros((part.num_rows, 1))
                best = np.where(chances.any(axis=1), chances.argmax(axis=1), len(names) - 1)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(chances.max(axis=1), pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")
