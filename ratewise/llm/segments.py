"""A semi-Markov conditional random field over segments of short strings."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np

KINDS = ("email", "ip", "card", "phone")
# A written-out sign is one token, with its brackets.
TOKEN = re.compile(r"\s*[(\[]\s*(?:at|dot)\s*[)\]]\s*|[0-9]+|[^\W\d_]+|\s+|.", re.S | re.I)
LONGEST = 16
AT = re.compile(r"\s*[(\[]\s*at\s*[)\]]\s*|\s+@\s+|@", re.I)
DOT = re.compile(r"\s*[(\[]\s*dot\s*[)\]]\s*|\.", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """What a whole candidate span looks like, with the characters next to it."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    sizes = [len(g) for g in groups]
    count, at, dots = len(digits), AT.findall(span), DOT.split(span)
    letters = any(c.isalpha() for c in span)
    edge = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    more = (start > 0 and text[start - 1] in "0123456789.+-@") or (end < len(text) - 1 and text[end] in ".-@" and text[end + 1].isalnum())
    return np.array([
        1, edge, more, not span[-1:].isalnum(), not (span[:1].isalnum() or span[:1] in "+("), letters,
        len(at) == 1, len(at) == 1 and len(DOT.split(AT.split(span)[-1])) > 1, len(at) > 1, any(c in " \t" for c in span) and len(at) == 1 and not re.search(r"[(\[@]", span),
        not letters and len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups) and len(dots) == 4,
        not letters and 14 <= count <= 19 and luhn(digits), not letters and 14 <= count <= 19 and not luhn(digits),
        not letters and count < 10, not letters and 10 <= count <= 13,
        not letters and sizes[-2:] == [3, 4], not letters and sizes[-3:] == [3, 3, 4], not letters and span[:1] == "+",
        not letters and "(" in span and ")" in span, len(groups) == 1, len(span) / 40], float)


@dataclass
class SegmentModel:
    """Weights by feature and kind, and the most tokens of a span; a token outside all spans scores 0."""

    weights: np.ndarray
    longest: int = LONGEST

    def segments(self, text: str) -> tuple[list[int], list[tuple[int, int, np.ndarray]]]:
        """Token borders, and every candidate span between two of them with its features."""
        borders = [0, *(m.end() for m in TOKEN.finditer(text))]
        return borders, [(i, j, span_features(text, borders[i], borders[j])) for i in range(len(borders) - 1)
                         for j in range(i + 1, min(len(borders), i + self.longest + 1))
                         if not text[borders[i]].isspace() and not text[borders[j] - 1].isspace()]

    def decode(self, text: str, most: int = 4) -> list[tuple[str, int, int]]:
        """The best set of at most ``most`` spans, boundaries and kinds chosen together."""
        borders, found = self.segments(text)
        if not found:
            return []
        scores = np.array([f for *_, f in found]) @ self.weights
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j, _), kind, score in zip(found, scores.argmax(axis=1), scores.max(axis=1)):
            if score > 0:
                ending.setdefault(j, []).append((i, float(score), int(kind)))
        best = [[(0.0, None)] + [(-math.inf, None)] * most]
        for j in range(1, len(borders)):
            row = [(best[j - 1][n][0], ("skip", j - 1, n, 0)) for n in range(most + 1)]
            for i, score, kind in ending.get(j, ()):
                for n in range(1, most + 1):
                    if best[i][n - 1][0] + score > row[n][0]:
                        row[n] = (best[i][n - 1][0] + score, ("span", i, n - 1, kind))
            best.append(row)
        j, n, spans = len(borders) - 1, max(range(most + 1), key=lambda n: best[-1][n][0]), []
        while j:
            step, i, before, kind = best[j][n][1]
            if step == "span":
                spans.append((KINDS[kind], borders[i], borders[j]))
            j, n = i, before
        return spans[::-1]


def fit_segments(examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 60, rate: float = 0.5,
                 ridge: float = 0.002) -> SegmentModel:
    """Weights that make the given spans likely among all ways to cut the examples.

    Gradient ascent on the conditional likelihood; a forward and a backward
    pass over the borders give the expected number of uses of each candidate.
    """
    # No example to find may be longer than all candidates: it would count as clean text.
    longest = max((len(TOKEN.findall(text[s:e])) for text, spans in examples for _, s, e in spans), default=0)
    model = SegmentModel(np.zeros((len(span_features("", 0, 0)), len(KINDS))), max(LONGEST, longest))
    prepared = []
    for text, spans in examples:
        borders, found = model.segments(text)
        place = {b: k for k, b in enumerate(borders)}
        wanted = {(place[s], place[e]): KINDS.index(kind) for kind, s, e in spans}
        if found:
            used = np.zeros((len(found), len(KINDS)))
            for row, (i, j, _) in enumerate(found):
                if (i, j) in wanted:
                    used[row, wanted[i, j]] = 1
            prepared.append((len(borders), [(i, j) for i, j, _ in found], np.array([f for *_, f in found]), used))
    scale = np.zeros_like(model.weights)
    for _ in range(rounds):
        slope = -ridge * len(prepared) * model.weights
        for size, ends, features, used in prepared:
            scores = np.clip(features @ model.weights, -30, 30)
            each = np.exp(scores)
            total = each.sum(axis=1)
            forward, backward = np.zeros(size), np.zeros(size)
            forward[0] = backward[-1] = 1
            into: list[list[int]] = [[] for _ in range(size)]
            out: list[list[int]] = [[] for _ in range(size)]
            for row, (i, j) in enumerate(ends):
                into[j].append(row)
                out[i].append(row)
            for j in range(1, size):
                forward[j] = forward[j - 1] + sum(forward[ends[r][0]] * total[r] for r in into[j])
            for i in range(size - 2, -1, -1):
                backward[i] = backward[i + 1] + sum(backward[ends[r][1]] * total[r] for r in out[i])
            i, j = np.array(ends).T
            chance = (forward[i] * backward[j] / forward[-1])[:, None] * each
            slope += features.T @ (used - chance)
        slope /= max(1, len(prepared))
        scale += slope ** 2
        model.weights += rate * slope / np.sqrt(scale + 1e-8)
    return model
