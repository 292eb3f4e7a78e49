"""Restoring disguised words: a noisy-channel search over the letters each sign may stand for."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that digits and signs stand for in disguised words.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xDF, 0x100)))
SIZE = len(LETTERS) + 1  # 0 stands for whatever is no letter
COMMON = 5000
# What the channel charges, in nats.
SWAPPED, SEPARATOR, LOST, REPEATED, JOINED = 1.0, 1.0, 8.0, 3.0, 2.0
# Stand-ins that are more often punctuation at the end or the start of a word.
CLOSING, OPENING, OPENED = "!|", "(", 2.0


def letter_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, letter in enumerate(LETTERS, 1):
        table[ord(letter)] = i
    return table


class LetterModel(NamedTuple):
    """What the texts say about their letters and their shortest words."""

    log_probability: np.ndarray
    """Of each letter after two others, flattened."""
    short_words: frozenset[str]
    """Words of up to three letters that make up at least one in ``COMMON`` of all words."""


def letter_model(docs: DataFrame) -> LetterModel:
    """Count letters and short words in all texts.

    At most two counts per letter triple leave each task and reach the driver: of its occurrences, and of
    the word it makes (a shorter word has zeros in front).
    """
    table = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(SIZE**3, np.int64), np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                text = "\n\n".join(t or "" for t in batch["text"].slice(start, 64).to_pylist())
                x = table[np.frombuffer(f"\n\n{text}\n".lower().encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((x[:-2] * SIZE + x[1:-1]) * SIZE + x[2:], minlength=SIZE**3)
                gaps = np.flatnonzero(x == 0)
                length = np.diff(gaps) - 1
                words[0] += np.count_nonzero(length)
                end, length = (v[(length > 0) & (length < 4)] for v in (gaps[1:], length))
                code = x[end - 1] + SIZE * x[end - 2] * (length > 1) + SIZE**2 * x[end - 3] * (length > 2)
                words += np.bincount(code, minlength=SIZE**3)
        used = np.flatnonzero(total + words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(v) for v in (used, total[used], words[used])], ["triple", "n", "words"])

    counts, words = np.full(SIZE**3, 0.1), np.zeros(SIZE**3, np.int64)
    for triple, n, n_words in docs.select("text").mapInArrow(count, "triple bigint, n bigint, words bigint").groupBy(
            "triple").agg(F.sum("n"), F.sum("words")).collect():
        counts[triple] += n
        words[triple] = n_words
    counts = counts.reshape(SIZE, SIZE, SIZE)
    common = np.flatnonzero(words * COMMON >= max(words[0], 1))
    signs = ["", *LETTERS]
    return LetterModel(
        np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32).ravel(),
        frozenset(signs[c // SIZE**2] + signs[c // SIZE % SIZE] + signs[c % SIZE] for c in common.tolist() if c))


class Restorer:
    """Finds the likeliest letters behind a disguised word under a letter model."""

    def __init__(self, log_probability: np.ndarray):
        self.cost = (-log_probability).tolist()
        self.number = {letter: i for i, letter in enumerate(LETTERS, 1)}

    def __call__(self, text: str) -> str:
        """Viterbi search: signs become letters or vanish, repeated letters may fold into one, spaces end a word or vanish.

        ``text`` is in lower case: a word, or pieces of words with single spaces between them.  With a letter
        that the model doesn't know, as of another script, it stays as it is.
        """
        if any(sign.isalpha() and sign not in self.number for sign in text):
            return text
        size, charge = SIZE, self.cost
        # Each path is its cost and its letters, last one first: (letter, (letter before, ...)).
        paths = {(0, 0): (0.0, ("", None))}
        at_end, ends = True, []
        for sign in reversed(text):
            at_end = sign == " " or at_end and sign in CLOSING
            ends.append(at_end)
        before = " "
        for sign, at_end in zip(text, reversed(ends)):
            plain = sign in self.number
            letters = sign if plain else STAND_INS.get(sign, "")
            swapped = 0.0 if plain else SWAPPED
            lost = LOST if letters else SEPARATOR
            if at_end:
                lost = SEPARATOR
            elif sign in OPENING and before == " ":
                lost = OPENED
            before = sign
            found: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, read) in paths.items():
                last = read[0]
                steps = []
                for letter in letters:
                    n = self.number[letter]
                    steps.append(((b, n), cost + swapped + charge[(a * size + b) * size + n], (letter, read)))
                if sign == " ":
                    if last in ("", " "):
                        steps.append(((a, b), cost, read))
                    else:
                        steps.append(((b, 0), cost + charge[(a * size + b) * size], (" ", read)))
                        steps.append(((a, b), cost + JOINED, read))
                elif not plain:
                    steps.append(((a, b), cost + lost, read))
                if last and last in letters:
                    steps.append(((a, b), cost + REPEATED + swapped, read))
                for state, total, result in steps:
                    if state not in found or total < found[state][0]:
                        found[state] = total, result
            paths = found
        read = min((cost + charge[(a * size + b) * size], i, read)
                   for i, ((a, b), (cost, read)) in enumerate(paths.items()))[2]
        restored = []
        while read:
            restored.append(read[0])
            read = read[1]
        return "".join(reversed(restored)).strip()
