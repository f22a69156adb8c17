"""Probabilistic automata learned from example strings by state merging."""

from __future__ import annotations

import math
from collections import Counter
from typing import Iterable

UNSEEN = 1e-4
SUPPORT = 3


def symbol(char: str) -> str:
    """The class of a character that matters to a credential's format; signs stand for themselves."""
    if char.isdigit():
        return "0"
    if char.isalpha():
        return "A" if char.isupper() else "a" if char <= "f" else "z"
    return char


class Automaton:
    """A probabilistic automaton: how often each state was passed, left by each symbol, or the last one."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05):
        """Build the prefix tree of the examples' symbols, then merge states whose continuations don't differ.

        Two states stay apart if, for them or any pair of states that the same symbols lead to, the share of an
        ending or of a symbol differs by more than chance allows (Hoeffding's bound at ``confidence``).
        """
        self.passed, self.ended, self.next = [0], [0], [{}]
        self.spread = math.sqrt(0.5 * math.log(2 / confidence))
        for text in examples:
            state = 0
            self.passed[0] += 1
            for char in map(symbol, text):
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                state = self.next[state][char]
                self.passed[state] += 1
            self.ended[state] += 1
        self.left = [Counter({s: self.passed[k] for s, k in edges.items()}) for edges in self.next]
        self._merge_states()

    def _merge_states(self) -> None:
        kept = [0]
        while fringe := [(self.passed[t], -t, s, char) for s in kept for char, t in self.next[s].items() if t not in kept]:
            _, state, source, char = max(fringe)
            same = next((k for k in kept if self._alike(k, -state)), None)
            if same is None:
                kept.append(-state)
            else:
                self.next[source][char] = same
                self._fold(same, -state)

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            if any(abs(self.left[a][s] / n - self.left[b][s] / m) > bound for s in {*self.left[a], *self.left[b]}):
                return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            self.left[a].update(self.left[b])
            for char, t in self.next[b].items():
                if char in self.next[a]:
                    pairs.append((self.next[a][char], t))
                else:
                    self.next[a][char] = t

    def bits(self, text: str) -> float:
        """Log2 of the probability that the automaton writes this text.

        A symbol that fewer than ``SUPPORT`` examples had there has the probability ``UNSEEN``, so single examples aren't
        remembered; reading goes on after the usual symbol.
        """
        state, total = 0, 0.0
        for char in map(symbol, text):
            seen = self.left[state][char]
            total += math.log2(max(UNSEEN, seen / self.passed[state] if seen >= SUPPORT else 0))
            if seen < SUPPORT and self.next[state]:
                char = self.left[state].most_common(1)[0][0]
            state = self.next[state].get(char, state)
        return total + math.log2(max(UNSEEN, self.ended[state] / self.passed[state]))
