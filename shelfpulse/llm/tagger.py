"""A bidirectional LSTM over characters with CRF transitions, in numpy.

Windows of characters are tagged with the kinds of personal data: for each
kind one tag for a span's first character and one for the rest.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)
WINDOW = 64
SYMBOLS, OTHER, PAD = 130, 128, 129  # ASCII characters, any other character, beyond the text


@dataclass
class Tagger:
    """Weights by name: for each direction the input, recurrent and output
    weights, then the tag bias and the transition scores."""
    weights: dict[str, np.ndarray]


def symbols(text: str) -> np.ndarray:
    """The symbol of every code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < OTHER, points, OTHER).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(x: np.ndarray, w_in: np.ndarray, w_back: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, batch, units) of one direction, and what its
    gradient needs."""
    units = w_back.shape[0]
    h = c = np.zeros((x.shape[0], units), np.float32)
    states, kept = [], []
    for t in range(x.shape[1]):
        z = w_in[x[:, t]] + h @ w_back
        gates, new = _sigmoid(z[:, :3 * units]), np.tanh(z[:, 3 * units:])
        i, f, o = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        before, c = c, f * c + i * new
        out = np.tanh(c)
        kept.append((h, before, i, f, o, new, out))
        h = o * out
        states.append(h)
    return np.stack(states), kept


def _run_gradient(x: np.ndarray, w_in: np.ndarray, w_back: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_in, d_back = np.zeros_like(w_in), np.zeros_like(w_back)
    dh = dc = np.zeros_like(d_states[0])
    for t in range(len(kept) - 1, -1, -1):
        h, before, i, f, o, new, out = kept[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - out * out)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new * new)], axis=1)
        np.add.at(d_in, x[:, t], dz)
        d_back += h.T @ dz
        dh, dc = dz @ w_back.T, dc * f
    return d_in, d_back


def _scores(tagger: Tagger, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    w = tagger.weights
    ahead, kept_ahead = _run(x, w["in_ahead"], w["back_ahead"])
    behind, kept_behind = _run(x[:, ::-1], w["in_behind"], w["back_behind"])
    scores = ahead @ w["out_ahead"] + behind[::-1] @ w["out_behind"] + w["bias"]
    return scores, (ahead, behind, kept_ahead, kept_behind)


def decode(tagger: Tagger, x: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence (Viterbi) of each window of symbols."""
    steps = tagger.weights["steps"]
    found = []
    for at in range(0, len(x), 1024):
        scores, _ = _scores(tagger, x[at:at + 1024])
        best, came = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + steps
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[t]
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(np.take_along_axis(back, tags[-1][:, None], 1)[:, 0])
        found.append(np.stack(tags[::-1], axis=1))
    return np.concatenate(found) if found else np.zeros((0, x.shape[1]), int)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def gradients(tagger: Tagger, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log-likelihood of tagged windows, and its gradients."""
    w, (batch, length) = tagger.weights, x.shape
    scores, (ahead, behind, kept_ahead, kept_behind) = _scores(tagger, x)
    steps, rows = w["steps"], np.arange(batch)
    forward, backward = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, length):
        forward.append(_log_sum(forward[-1][:, :, None] + steps, 1) + scores[t])
        backward.append(_log_sum(steps + (scores[length - t] + backward[-1])[:, None, :], 2))
    backward = backward[::-1]
    total = _log_sum(forward[-1], 1)
    d_scores = np.exp(np.stack(forward) + np.stack(backward) - total[:, None])
    d_steps = np.zeros_like(steps)
    gold = scores[0][rows, tags[:, 0]].copy()
    for t in range(length):
        d_scores[t, rows, tags[:, t]] -= 1
        if t:
            joint = forward[t - 1][:, :, None] + steps + (scores[t] + backward[t])[:, None, :] - total[:, None, None]
            d_steps += np.exp(joint).sum(axis=0)
            np.add.at(d_steps, (tags[:, t - 1], tags[:, t]), -1)
            gold += steps[tags[:, t - 1], tags[:, t]] + scores[t][rows, tags[:, t]]
    d_scores /= batch
    in_ahead, back_ahead = _run_gradient(x, w["in_ahead"], w["back_ahead"], kept_ahead, d_scores @ w["out_ahead"].T)
    in_behind, back_behind = _run_gradient(x[:, ::-1], w["in_behind"], w["back_behind"], kept_behind, (d_scores @ w["out_behind"].T)[::-1])
    return float((total - gold).mean()), {
        "in_ahead": in_ahead, "back_ahead": back_ahead, "in_behind": in_behind, "back_behind": back_behind,
        "out_ahead": np.einsum("tbu,tbk->uk", ahead, d_scores), "out_behind": np.einsum("tbu,tbk->uk", behind[::-1], d_scores),
        "bias": d_scores.sum(axis=(0, 1)), "steps": d_steps / batch}


def new_tagger(units: int = 16, seed: int = 0) -> Tagger:
    draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, 0.2, shape).astype(np.float32)
    return Tagger({"in_ahead": draw(SYMBOLS, 4 * units), "back_ahead": draw(units, 4 * units), "out_ahead": draw(units, TAGS),
                   "in_behind": draw(SYMBOLS, 4 * units) * -1, "back_behind": draw(units, 4 * units) * -1, "out_behind": draw(units, TAGS) * -1,
                   "bias": np.zeros(TAGS, np.float32), "steps": np.zeros((TAGS, TAGS), np.float32)})


def _filler(rng: random.Random) -> str:
    """A word, or a number that is no personal data."""
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    if rng.random() < 0.75:
        word = "".join(rng.choices("etaoinshrdlucmfwypvbgkqjxzéüñ", k=rng.randint(1, 12)))
        return rng.choice([word, word, word.capitalize(), word + rng.choice(".,;:")])
    return rng.choice([
        digits(rng.randint(1, 6)), f"{digits(2)}.{digits(2)}", f"${digits(1)},{digits(3)}.{digits(2)}", f"20{digits(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
        f"{digits(1)}.{digits(1)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", f"1{digits(1)}:{digits(2)}", f"key={digits(3)}{''.join(rng.choices('abcdef0123456789', k=14))}",
        f"{''.join(rng.choices(string.ascii_uppercase, k=2))}-{digits(4)}", f"@{''.join(rng.choices(string.ascii_lowercase, k=6))}"])


def _personal(rng: random.Random) -> tuple[str, str]:
    """A made-up piece of personal data in one of its usual spellings."""
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    letters = lambda a, b: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(a, b)))
    kind = rng.choice(KINDS)
    if kind == "email":
        user = letters(2, 9) + rng.choice(["", "." + digits(2), "_" + letters(2, 6), "." + letters(2, 8)])
        return kind, user + rng.choice(["@", "@", " @ "]) + letters(3, 8) + rng.choice(["", digits(1)]) + rng.choice([".example", ""]) + rng.choice([".com", ".org", ".de", ".net"])
    if kind == "ip":
        return kind, rng.choice([".", ".", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        return kind, rng.choice(["", "", " ", "-", "."]).join(digits(4) for _ in range(4))
    area, three, four = digits(3), digits(3), digits(4)
    return kind, rng.choice([f"+{digits(1)} ({area}) {three}-{four}", f"({area}) {three}-{four}", f"{area}-{three}-{four}",
                             f"+{digits(2)} {digits(2)} {digits(7)}", f"+{digits(1)}-{area}-{three}-{four}", f"{area}.{three}.{four}"])


def labelled_windows(count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generated training windows: made-up personal data between made-up words,
    cut at any place, with the tags of its spans."""
    rng = random.Random(seed)
    x, tags = np.full((count, WINDOW), PAD, np.uint8), np.zeros((count, WINDOW), int)
    for i in range(count):
        text, own = "", []
        while len(text) < 2 * WINDOW:
            if rng.random() < 0.2:
                kind, piece = _personal(rng)
                first = 1 + 2 * KINDS.index(kind)
                own += [first] + [first + 1] * (len(piece) - 1) + [0]
            else:
                piece = _filler(rng)
                own += [0] * (len(piece) + 1)
            text += piece + " "
        at = rng.randint(0, WINDOW)
        end = WINDOW if rng.random() < 0.9 else rng.randint(WINDOW // 2, WINDOW)
        x[i, :end] = symbols(text[at:at + end])
        tags[i, :end] = own[at:at + end]
    return x, tags


def train(x: np.ndarray, tags: np.ndarray, epochs: int = 3, rate: float = 0.01, seed: int = 0) -> Tagger:
    """Fit a tagger to labelled windows with Adam."""
    tagger, step = new_tagger(seed=seed), 0
    first = {k: np.zeros_like(w) for k, w in tagger.weights.items()}
    second = {k: np.zeros_like(w) for k, w in tagger.weights.items()}
    for epoch in range(epochs):
        order = np.random.default_rng([seed, epoch]).permutation(len(x))
        for at in range(0, len(order), 64):
            _, found = gradients(tagger, x[order[at:at + 64]], tags[order[at:at + 64]])
            step += 1
            for k, g in found.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                slow = rate * (0.3 if epoch == epochs - 1 else 1)
                tagger.weights[k] -= (slow * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """The tagger trained on generated windows, once for each process."""
    return train(*labelled_windows(10_000))
