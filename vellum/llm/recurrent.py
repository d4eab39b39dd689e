"""A small gated recurrent language model in NumPy.

The state after the words so far predicts the next word in two steps: its
class, then the word within the class. The most frequent words fill the first
classes by frequency. All others share the remaining classes by their last
letters; within those, word frequencies decide, so that any word has a chance.
Streams of documents run side by side; a document's first word sees a zero
state. Training goes back through windows of ``BACK_STEPS`` words and carries
the state on to the next window.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np

STATE = 8
WORDS_PER_CLASS = 32
HEAD_CLASSES = 32
TAIL_CLASSES = 32
HEAD = WORDS_PER_CLASS * HEAD_CLASSES
BACK_STEPS = 16
STREAMS = 1024
RATE = 0.05
SHAPES = {
    "inputs": (HEAD + TAIL_CLASSES, 3 * STATE),
    "state": (STATE, 3 * STATE),
    "classes": (STATE, HEAD_CLASSES + TAIL_CLASSES),
    "class_bias": (HEAD_CLASSES + TAIL_CLASSES,),
    "words": (HEAD_CLASSES, STATE, WORDS_PER_CLASS),
    "word_bias": (HEAD_CLASSES, WORDS_PER_CLASS),
}
Weights = dict[str, np.ndarray]


def tail_class(word: bytes) -> int:
    """The class, from 0, of a word outside the head: by its last two letters."""
    return zlib.crc32(word[-8:].decode(errors="ignore")[-2:].encode()) % TAIL_CLASSES


def initial(head: np.ndarray, tail: np.ndarray) -> Weights:
    """Weights that predict word frequencies and ignore the state: ``head`` counts by rank, ``tail`` by class."""
    draw = np.random.default_rng(0)
    w = {name: (draw.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in SHAPES.items()}
    counts = np.zeros(HEAD)
    counts[: len(head)] = head
    counts = counts.reshape(HEAD_CLASSES, WORDS_PER_CLASS) + 1e-6
    w["word_bias"] = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    mass = np.concatenate([counts.sum(axis=1), tail + 1.0])
    w["class_bias"] = np.log(mass / mass.sum()).astype(np.float32)
    return w


def flatten(w: Weights) -> np.ndarray:
    return np.concatenate([w[name].ravel() for name in SHAPES])


def unflatten(flat: np.ndarray) -> Weights:
    cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for part, (name, shape) in zip(np.split(flat, cuts), SHAPES.items())}


def read(w: Weights, ids: np.ndarray, going_on: np.ndarray, h: np.ndarray, tape: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States that each of (steps x streams) words is predicted from, and the last state."""
    states = np.empty((*ids.shape, STATE), np.float32)
    two = 2 * STATE
    for t in range(len(ids)):
        h = h * going_on[t, :, None]
        states[t] = h
        a, b = w["inputs"][ids[t]], h @ w["state"]
        gates = 1 / (1 + np.exp(-(a[:, :two] + b[:, :two])))
        new = np.tanh(a[:, two:] + gates[:, STATE:] * b[:, two:])
        if tape is not None:
            tape.append((gates, new, b[:, two:]))
        h = new + gates[:, :STATE] * (h - new)
    return states, h


def _choose(logits: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log(chance) of the chosen column in each row, and the rows' sums of powers, which replace ``logits``."""
    own = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    return own - np.log(total), total


def _slopes(powers: np.ndarray, total: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    powers *= (1 / total)[:, None]
    powers[rows, chosen] -= 1
    return powers


def predict(w: Weights, states: np.ndarray, ids: np.ndarray, slopes: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """log(chance) of each word given its state; for tail words, of their class.

    With ``slopes``, the loss gradients are added there and that of the states is returned.
    """
    rows = np.arange(len(ids))
    group = np.where(ids < HEAD, ids // WORDS_PER_CLASS, ids - HEAD + HEAD_CLASSES)
    chance = states @ w["classes"] + w["class_bias"]
    out, total = _choose(chance, rows, group)
    back = None
    if slopes is not None:
        chance = _slopes(chance, total, rows, group)
        slopes["classes"] += states.T @ chance
        slopes["class_bias"] += chance.sum(axis=0)
        back = chance @ w["classes"].T
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(HEAD_CLASSES + 1))
    for c in range(HEAD_CLASSES):
        some = order[cuts[c] : cuts[c + 1]]
        if len(some):
            at, place = np.arange(len(some)), ids[some] % WORDS_PER_CLASS
            own = states[some]
            chance = own @ w["words"][c] + w["word_bias"][c]
            logs, total = _choose(chance, at, place)
            out[some] += logs
            if slopes is not None:
                chance = _slopes(chance, total, at, place)
                slopes["words"][c] += own.T @ chance
                slopes["word_bias"][c] += chance.sum(axis=0)
                back[some] += chance @ w["words"][c].T
    return out, back


def slopes_of(w: Weights, ids: np.ndarray, going_on: np.ndarray, h: np.ndarray) -> tuple[Weights, np.ndarray]:
    """How the loss over (steps x streams) words changes with each weight, going back to the first step, and the last state."""
    tape: list = []
    before, last = read(w, ids, going_on, h, tape)
    slopes = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
    back = predict(w, before.reshape(-1, STATE), ids.ravel(), slopes)[1].reshape(before.shape)
    inner, after, two = np.empty((*ids.shape, 3 * STATE), np.float32), np.zeros(h.shape, np.float32), 2 * STATE
    for t in reversed(range(len(ids))):
        gates, new, mixed = tape[t]
        hold = gates[:, :STATE]
        to_new = after * (1 - hold) * (1 - new * new)
        both = np.concatenate([after * (before[t] - new), to_new * mixed], axis=1) * gates * (1 - gates)
        inner[t, :, :two], inner[t, :, two:] = both, to_new
        to_state = np.concatenate([both, to_new * gates[:, STATE:]], axis=1)
        slopes["state"] += before[t].T @ to_state
        after = (after * hold + to_state @ w["state"].T + back[t]) * going_on[t, :, None]
    order = np.argsort(ids.ravel(), kind="stable")
    words, first = np.unique(ids.ravel()[order], return_index=True)
    slopes["inputs"][words] = np.add.reduceat(inner.reshape(-1, 3 * STATE)[order], first, axis=0)
    return slopes, last


def learn(w: Weights, ids: np.ndarray, starts: np.ndarray, memory: Weights) -> None:
    """One pass over documents laid end to end; ``starts`` marks first words. Changes ``w`` and the step sizes' ``memory``."""
    # A short text has fewer streams instead of fewer updates.
    streams = max(1, min(STREAMS, len(ids) // (64 * BACK_STEPS)))
    steps = len(ids) // streams
    if not steps:
        return
    rest = ids[steps * streams :], starts[steps * streams :]
    ids, going_on = (x[: steps * streams].reshape(streams, steps).T for x in (ids, (~starts).astype(np.float32)))
    h = np.zeros((streams, STATE), np.float32)
    for at in range(0, steps, BACK_STEPS):
        part = ids[at : at + BACK_STEPS]
        slopes, h = slopes_of(w, part, going_on[at : at + BACK_STEPS], h)
        for name, slope in slopes.items():
            slope /= np.sqrt(part.size)
            memory[name] += slope * slope
            w[name] -= RATE * slope / np.sqrt(memory[name] + 1e-2)
    learn(w, *rest, memory)  # what didn't fill a last row of streams


def score(w: Weights, documents: list[np.ndarray], streams: int = STREAMS) -> np.ndarray:
    """Natural log of each document's chance (tail words: of their classes), the state carried from first word to last."""
    if not documents:
        return np.zeros(0)
    total, longest = sum(map(len, documents)), max(map(len, documents))
    streams = max(1, min(streams, total // longest))
    lanes, queue = [[] for _ in range(streams)], [(0, k) for k in range(streams)]
    for doc in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
        size, lane = heapq.heappop(queue)
        lanes[lane].append((doc, size))
        heapq.heappush(queue, (size + len(documents[doc]), lane))
    steps = max(size for size, _ in queue)
    ids, going_on = np.zeros((steps, streams), np.int32), np.ones((steps, streams), np.float32)
    for lane, docs in enumerate(lanes):
        for doc, at in docs:
            ids[at : at + len(documents[doc]), lane] = documents[doc]
            going_on[at, lane] = 0
    logs, h = np.empty((steps, streams)), np.zeros((streams, STATE), np.float32)
    for at in range(0, steps, BACK_STEPS):
        states, h = read(w, ids[at : at + BACK_STEPS], going_on[at : at + BACK_STEPS], h)
        logs[at : at + BACK_STEPS] = predict(w, states.reshape(-1, STATE), ids[at : at + BACK_STEPS].ravel())[0].reshape(-1, streams)
    found = np.empty(len(documents))
    for lane, docs in enumerate(lanes):
        for doc, at in docs:
            found[doc] = logs[at : at + len(documents[doc]), lane].sum()
    return found
