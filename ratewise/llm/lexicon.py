"""A lexicon trie searched by a Levenshtein automaton."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\W_]+")
# Digits that stand for letters.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g"}
QUOTES = re.compile("[\"«»“”„‟‹›]")


class LexiconAutomaton:
    """Finds the lexicon entry that a word begins with or misspells by one edit.

    A position is a trie node with the edits spent so far and, while two
    letters are swapped, the letter still due.  The set of positions after some
    letters is one state of the automaton; states and steps are worked out when
    a word first needs them and kept.  The first letter must be right, or a digit
    that looks like it, and only
    entries of ``fuzzy_length`` letters or more may be misspelled: one edit
    turns short words into other words.
    """

    def __init__(self, entries: list[str], fuzzy_length: int = 5):
        self.entries, self.fuzzy_length = entries, fuzzy_length
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for number, entry in enumerate(entries):
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = number
        self.numbers: dict[frozenset, int] = {frozenset(): -1}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.exact: list[int] = []
        self.start = self.number({(0, 0, "")})

    def number(self, positions: set) -> int:
        """The state's number, after entry letters that the word leaves out are skipped."""
        skipped = {(child, 1, "") for node, edits, due in positions if not edits and not due and node
                   for child in self.children[node].values()}
        state = frozenset(positions | skipped)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.exact.append(min((self.ends[n] for n, edits, _ in state if not edits and n in self.ends), default=-1))
        return self.numbers[state]

    def step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self.states[state]:
            children = self.children[node]
            if due:
                if due == letter:
                    after.add((node, edits, ""))
                continue
            if letter in children:
                after.add((children[letter], edits, ""))
            if not node:
                after |= {(children[other], 1, "") for other in LOOK_ALIKES.get(letter, "") if other in children}
            if not edits and node:
                after.add((node, 1, ""))
                for other, child in children.items():
                    after.add((child, 1, ""))
                    if other != letter and letter in self.children[child]:
                        after.add((self.children[child][letter], 1, other))
        self.steps[state][letter] = found = self.number(after) if after else -1
        return found

    def find(self, word: str) -> tuple[int, int] | None:
        """Number of the entry and edits, 0 where the word begins with it, or None."""
        state, steps, exact = self.start, self.steps, self.exact
        for letter in word:
            following = steps[state].get(letter)
            state = self.step(state, letter) if following is None else following
            if state < 0:
                return None
            if exact[state] >= 0:
                return exact[state], 0
        close = [self.ends[n] for n, _, due in self.states[state]
                 if not due and n in self.ends and len(self.entries[self.ends[n]]) >= self.fuzzy_length]
        return (min(close), 1) if close else None


class KnownWords(dict):
    """What the automaton finds for each word, kept for words seen lately."""

    def __init__(self, automaton: LexiconAutomaton, limit: int = 250_000):
        super().__init__()
        self.automaton, self.limit = automaton, limit

    def __missing__(self, word: str) -> tuple[int, int] | None:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = self.automaton.find(word)
        return found

    def hits(self, text: str, window: int = 80) -> set[tuple[int, int, bool]]:
        """Distinct ``entry, edits, quoted`` of a lower-case text.

        A hit is quoted if a quotation mark stands within ``window`` characters
        on both of its sides.
        """
        words = {w for w in set(WORD.findall(text)) if self[w]}
        if not words:
            return set()
        return {(*self[m[0]], bool(QUOTES.search(text, max(0, m.start() - window), m.start())
                                   and QUOTES.search(text, m.end(), m.end() + window)))
                for m in WORD.finditer(text) if m[0] in words}
