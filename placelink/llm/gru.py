"""A small gated recurrent language model in numpy, with a class-factored output.

The model reads one symbol per token and predicts the class of the next one,
then, for frequent words, the word within its class. Documents run side by side
in lanes. A lane's state passes from one window to the next and starts anew with
every document, so a text is scored whole however long it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 32
#: Rows whose probabilities are computed together, so that they stay in the processor's cache.
BLOCK = 1024


@dataclass(frozen=True)
class Shape:
    """Sizes: head classes of ``words`` words each, then ``tails`` classes of rare words."""

    heads: int = 64
    words: int = 64
    tails: int = 32
    embedding: int = 16
    hidden: int = 24

    @property
    def frequent(self) -> int:
        return self.heads * self.words

    @property
    def symbols(self) -> int:
        return self.frequent + self.tails

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.frequent, symbols // self.words, symbols - self.frequent + self.heads)


Weights = dict[str, np.ndarray]


def start_weights(shape: Shape, counts: np.ndarray, seed: int = 0) -> Weights:
    """Random weights whose output starts as the relative frequency of the symbols."""
    rng, hidden = np.random.default_rng(seed), shape.hidden

    def draw(*size: int) -> np.ndarray:
        return rng.normal(0, 0.1, size).astype(np.float32)

    logs = np.log(counts + 0.5).astype(np.float32)
    classes = np.bincount(shape.class_of(np.arange(shape.symbols)), counts + 0.5)
    return {"embed": draw(shape.symbols, shape.embedding), "into": draw(shape.embedding, 3 * hidden),
            "bias": np.zeros(3 * hidden, np.float32), "back": draw(hidden, 3 * hidden),
            "class": draw(hidden, len(classes)) * 0, "class_bias": np.log(classes).astype(np.float32),
            "word": draw(shape.heads, hidden, shape.words) * 0,
            "word_bias": logs[:shape.frequent].reshape(shape.heads, shape.words)}


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, number of the text) by step and lane; -1 where a lane has ended. Long texts are dealt first."""
    total = sum(map(len, texts))
    count = int(max(1, min(most, len(texts), total // max(1, max(map(len, texts), default=1)) + 1)))
    loads = [(0, k) for k in range(count)]
    held: list[list[int]] = [[] for _ in loads]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        load, k = heapq.heappop(loads)
        held[k].append(i)
        heapq.heappush(loads, (load + len(texts[i]), k))
    steps = max(load for load, _ in loads)
    symbols, owner = np.zeros((steps, count), np.int32), np.full((steps, count), -1, np.int32)
    for k, own in enumerate(held):
        if own:
            joined = np.concatenate([texts[i] for i in own])
            symbols[:len(joined), k] = joined
            owner[:len(joined), k] = np.repeat(own, [len(texts[i]) for i in own])
    return symbols, owner


def stretches(texts: list[np.ndarray], longest: int) -> Iterator[np.ndarray]:
    """Texts in parts of at most ``longest`` new symbols, so that a long text can be learned in several lanes at once.

    A later part begins with the last symbols before it, as their complements: they are read again to get into the text.
    """
    for text in texts:
        yield text[:longest]
        for a in range(longest, len(text), longest):
            yield np.concatenate([~text[max(0, a - WINDOW):a], text[a:a + longest]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-values)); ``values`` are used up."""
    np.negative(values, out=values)
    np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _log_odds(logits: np.ndarray, chosen: np.ndarray, bounded: bool, slope: bool) -> tuple[np.ndarray, np.ndarray]:
    """(log probability of the chosen column of each row, the row's sum of exponentials); ``logits`` are used up.

    With ``slope`` they become the gradient of the loss times that sum. Only ``bounded`` ones need no shift before exp.
    """
    flat, at = logits.reshape(-1), chosen + np.arange(len(logits)) * logits.shape[1]
    if not bounded:
        logits -= logits.max(1, keepdims=True)
    picked = flat[at]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    if slope:
        flat[at] -= total
    return picked - np.log(total), total


def _bounded(weights: np.ndarray) -> bool:
    """Whether no logit can leave the range of exp, as states lie between -1 and 1."""
    return bool(np.abs(weights).sum(-2).max() < 80)


class GatedModel:
    def __init__(self, shape: Shape, weights: Weights):
        self.shape, self.weights = shape, weights

    def windows(self, symbols: np.ndarray, owner: np.ndarray, end: int):
        """(slice, inputs, whether a text opens) of each window; a text's first input is the end symbol."""
        before = np.vstack([np.full((1, owner.shape[1]), -2, np.int32), owner[:-1]])
        opens = owner != before
        inputs = np.where(opens, end, np.vstack([symbols[:1], symbols[:-1]]))
        for start in range(0, len(symbols), WINDOW):
            part = slice(start, start + WINDOW)
            yield part, inputs[part], opens[part]

    def run(self, inputs: np.ndarray, opens: np.ndarray, state: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Hidden states of a window; the last one is the state for the next window.

        Inside, lanes come last: each gate is then one block of memory.
        """
        w, hidden = self.weights, self.shape.hidden
        steps, width = inputs.shape
        embedded = w["embed"][inputs]
        seen = w["into"].T @ embedded.transpose(0, 2, 1)
        seen += w["bias"][:, None]
        states = np.empty((steps, width, hidden), seen.dtype)
        state, back_weights = np.ascontiguousarray(state.T), np.ascontiguousarray(w["back"].T)
        if keep is not None:
            keep |= {k: np.empty((steps, hidden, width), seen.dtype) for k in ("before", "new", "back")}
        for t, gates in enumerate(seen):
            if opens[t].any():
                state = state * ~opens[t]
            back = back_weights @ state
            gates[:2 * hidden] += back[:2 * hidden]
            _sigmoid(gates[:2 * hidden])
            new = gates[hidden:2 * hidden] * back[2 * hidden:]
            new += gates[2 * hidden:]
            np.tanh(new, out=new)
            if keep is not None:
                keep["before"][t], keep["new"][t], keep["back"][t] = state, new, back[2 * hidden:]
            state = state - new
            state *= gates[:hidden]
            state += new
            states[t] = state.T
        if keep is not None:
            keep |= {"update": seen[:, :hidden], "reset": seen[:, hidden:2 * hidden], "embedded": embedded}
        return states

    def predict(self, states: np.ndarray, symbols: np.ndarray, gradients: Weights | None = None):
        """Natural log probability of each symbol; with ``gradients`` also the gradient of the loss by state."""
        w, shape, hidden, slope = self.weights, self.shape, self.shape.hidden, gradients is not None
        # by class, so that the words of one class are next to each other
        classes = shape.class_of(symbols).astype(np.int16)
        order = np.argsort(classes, kind="stable")
        classes, within = classes[order].astype(np.int64), symbols[order] % shape.words
        bounds = np.searchsorted(classes, np.arange(shape.heads + 1)).tolist()
        # the biases are the weights of one more state that is always 1
        outer = np.vstack([w["class"], w["class_bias"]])
        inner = np.concatenate([w["word"], w["word_bias"][:, None]], 1)
        own = np.ones((len(symbols), hidden + 1), np.result_type(states, outer))
        own[:, :hidden] = states[order]
        found, down = np.empty(len(symbols), own.dtype), np.empty((len(symbols) if slope else 0, hidden), own.dtype)
        by_outer, by_inner = np.zeros_like(outer), np.zeros_like(inner)
        small = _bounded(outer), _bounded(inner)
        space = np.empty(BLOCK * max(outer.shape[1], shape.words), own.dtype)
        first = 0
        for a in range(0, len(symbols), BLOCK):
            b = min(a + BLOCK, len(symbols))
            logits = np.matmul(own[a:b], outer, out=space[:(b - a) * outer.shape[1]].reshape(b - a, -1))
            found[a:b], total = _log_odds(logits, classes[a:b], small[0], slope)
            if slope:
                share = 1 / total[:, None]
                by_outer += (own[a:b] * share).T @ logits
                np.multiply(logits @ w["class"].T, share, out=down[a:b])
            b = min(b, bounds[-1])
            if a >= b:
                continue
            logits = space[:(b - a) * shape.words].reshape(b - a, -1)
            while bounds[first + 1] <= a:
                first += 1
            parts, c = [], first
            while c < shape.heads and bounds[c] < b:
                i, j = max(a, bounds[c]), min(b, bounds[c + 1])
                if i < j:
                    parts.append((c, i, j))
                    np.matmul(own[i:j], inner[c], out=logits[i - a:j - a])
                c += 1
            more, total = _log_odds(logits, within[a:b], small[1], slope)
            found[a:b] += more
            if slope:
                share = 1 / total[:, None]
                scaled, passed = own[a:b] * share, np.empty((b - a, hidden), own.dtype)
                for c, i, j in parts:
                    by_inner[c] += scaled[i - a:j - a].T @ logits[i - a:j - a]
                    np.matmul(logits[i - a:j - a], w["word"][c].T, out=passed[i - a:j - a])
                passed *= share
                down[a:b] += passed
        chances = np.empty_like(found)
        chances[order] = found
        if not slope:
            return chances, None
        gradients |= {"class": by_outer[:-1], "class_bias": by_outer[-1], "word": by_inner[:, :-1], "word_bias": by_inner[:, -1]}
        by_state = np.empty_like(down)
        by_state[order] = down
        return chances, by_state

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log probability that the symbols of each text have."""
        total = np.zeros(len(texts))
        if not texts:
            return total
        symbols, owner = lanes(texts, 512)
        state = np.zeros((symbols.shape[1], self.shape.hidden), np.float32)
        for part, inputs, opens in self.windows(symbols, owner, end):
            states = self.run(inputs, opens, state)
            # the state before a step predicts its symbol: inputs are one symbol behind
            state, live = states[-1], owner[part] >= 0
            found, _ = self.predict(states[live], symbols[part][live])
            total += np.bincount(owner[part][live], found, len(texts))
        return total

    def train(self, texts: list[np.ndarray], end: int, rate: float, width: int = 192) -> float:
        """One pass of truncated backpropagation with Adam steps; returns the mean loss."""
        longest = max(WINDOW, sum(map(len, texts)) // width)
        symbols, owner = lanes(list(stretches(texts, longest)), width)
        new = (owner >= 0) & (symbols >= 0)
        symbols = np.where(symbols < 0, ~symbols, symbols)
        state = np.zeros((symbols.shape[1], self.shape.hidden), np.float32)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses, step = [], 0
        for part, inputs, opens in self.windows(symbols, owner, end):
            loss, gradients, state = self.gradients(inputs, opens, symbols[part], new[part], state)
            losses.append(loss)
            step += 1
            count, scale = np.float32(max(1, new[part].sum())), np.float32(rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step))
            for k, g in gradients.items():
                # both means are kept without their factors 0.1 and 0.01, whose roots cancel out
                g = np.clip(g, -count, count)
                g *= 1 / count
                first[k] *= 0.9
                first[k] += g
                g *= g
                second[k] *= 0.99
                second[k] += g
                np.sqrt(second[k], out=g)
                g += np.float32(1e-5)
                np.divide(first[k], g, out=g)
                g *= scale
                self.weights[k] -= g
        return float(np.mean(losses)) if losses else 0.0

    def gradients(self, inputs: np.ndarray, opens: np.ndarray, symbols: np.ndarray, live: np.ndarray,
                  state: np.ndarray) -> tuple[float, Weights, np.ndarray]:
        """(mean loss, gradients of the summed loss, next state) of one window; the past is not changed."""
        w, hidden = self.weights, self.shape.hidden
        kept: Weights = {}
        states = self.run(inputs, opens, state, kept)
        out: Weights = {}
        found, down = self.predict(states[live], symbols[live], out)
        by_state = np.zeros_like(states)
        by_state[live] = down
        by_state = np.ascontiguousarray(by_state.transpose(0, 2, 1))
        before, update, reset, new = (kept[k] for k in ("before", "update", "reset", "new"))
        # how the loss by a state passes on to what each gate saw
        to_new = (1 - update) * (1 - new * new)
        to_update = (before - new) * update * (1 - update)
        to_reset = kept["back"] * reset * (1 - reset)
        seen_by = np.empty((len(inputs), 3 * hidden, inputs.shape[1]), states.dtype)
        back_by, by_back = np.zeros_like(w["back"].T), np.empty_like(seen_by[0])
        carried = np.zeros_like(by_state[0])
        for t in range(len(inputs) - 1, -1, -1):
            total, by_seen = by_state[t], seen_by[t]
            total += carried
            np.multiply(total, to_update[t], out=by_seen[:hidden])
            by_new = np.multiply(total, to_new[t], out=by_seen[2 * hidden:])
            np.multiply(by_new, to_reset[t], out=by_seen[hidden:2 * hidden])
            by_back[:2 * hidden] = by_seen[:2 * hidden]
            np.multiply(by_new, reset[t], out=by_back[2 * hidden:])
            back_by += by_back @ before[t].T
            carried = w["back"] @ by_back
            total *= update[t]
            carried += total
            if opens[t].any():
                carried *= ~opens[t]
        out["back"], out["bias"] = back_by.T, seen_by.sum(2).sum(0)
        out["into"] = (seen_by @ kept["embedded"]).sum(0).T
        out["embed"] = np.zeros_like(w["embed"])
        seen = inputs.ravel()
        order = np.argsort(seen.astype(np.int16 if len(w["embed"]) < 1 << 15 else seen.dtype), kind="stable")
        own = seen[order]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        by_embedded = (seen_by.transpose(0, 2, 1) @ w["into"].T).reshape(len(seen), -1)
        out["embed"][own[firsts]] = np.add.reduceat(by_embedded[order], firsts)
        return -float(found.sum() / max(1, len(found))), out, states[-1]
