"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: capitals, full-width letters, look-alikes of other
alphabets and digits that stand for letters become the plain small letter, and
characters that show nothing go. The lexicon holds word
beginnings with weights learned from labelled texts. One automaton finds all
entries in a text, and entries inside an exception phrase do not count. The sum
of weights is divided by the text's length and turned into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.shared import labelled_sample

#: Letters that look like a plain one, and digits and signs written for letters.
_SMALL = "аеорсухікԁɡոԛѕαοερντυмтвн013457@", "aeopcyxikdgnqsaoepvtumtbhoieasta"
_CAPITAL = "АВЕЅІЈКМНОРСТУХΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abesijkmhopctyxabezhikmnoptyx"
#: Full-width forms of the characters from ! to ~.
_WIDE = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
#: Characters that separate words, and those that show nothing.
_SPLIT = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~\t\n\v\f\r\u2028\u2029"
_UNSEEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"


def _folding() -> dict[int, str]:
    plain = dict(zip(*_SMALL))
    plain |= {c.upper(): to for c, to in plain.items() if len(c.upper()) == 1} | dict(zip(*_CAPITAL)) | dict.fromkeys(_SPLIT, " ")
    return str.maketrans({wide: plain.get(c, c) for wide, c in _WIDE.items()} | plain | dict.fromkeys(_UNSEEN, ""))


_FOLDED = _folding()

#: Harmless phrases that hold a word which is insulting elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "class clown award", "stupid mistake on my part")


def fold(text: str) -> str:
    """Lower-case words between single or more blanks, with look-alikes replaced."""
    return f" {text.translate(_FOLDED).lower()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and the line from length-normalised sum to log-odds."""

    weights: dict[str, float]
    slope: float
    intercept: float
    exceptions: Sequence[str] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {fold(phrase).strip()} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def density(automaton: ahocorasick.Automaton, text: str) -> float:
    """Weight of the entries in a text outside exception phrases, for its length.

    Of entries that begin the same word only the heaviest counts.
    """
    folded = fold(text)
    weights: dict[int, float] = {}
    excused: set[int] = set()
    for end, (length, weight) in automaton.iter(folded):
        at = end - length + 1
        if weight is None:
            excused.update(range(at, end))
        elif weight > weights.get(at, 0.0):
            weights[at] = weight
    if not weights:
        return 0.0
    total = sum(w for at, w in weights.items() if at not in excused)
    return total / (1.0 + len(folded) / 4000.0)


def learn(texts: Sequence[tuple[str, int]], min_docs: int = 4, min_share: float = 0.01, odds: float = 8.0, shortest: int = 4, longest: int = 12) -> Lexicon:
    """A lexicon from ``(text, label)`` rows; without both labels every score is the labels' mean.

    Entries are word beginnings of ``shortest`` to ``longest`` letters that at
    least ``min_docs`` and ``min_share`` of the toxic texts hold and that are
    ``odds`` times likelier in toxic texts. Each is lengthened as long as nearly
    as many toxic texts hold it (``worthless``, not ``wort``); one whose shorter
    beginning weighs as much is left out.
    """
    counts, totals = (Counter(), Counter()), Counter(label for _, label in texts)
    for text, label in texts:
        words = set(fold(text).split())
        counts[label].update({w[:n] for w in words for n in range(shortest, min(longest, len(w)) + 1)})
    mean = (totals[1] + 0.5) / (len(texts) + 1.0)
    prior = float(np.log(mean / (1 - mean)))
    weights: dict[str, float] = {}
    enough = max(min_docs, min_share * totals[1])
    held = {entry: n for entry, n in counts[1].items() if n >= enough}
    longer = {entry[:-1] for entry, n in held.items() if n >= 0.95 * held.get(entry[:-1], n + n)}
    for entry, n in sorted(held.items(), key=lambda x: (len(x[0]), x[0])):
        ratio = (n / max(totals[1], 1)) / ((counts[0][entry] + 0.5) / max(totals[0], 1))
        weight = float(np.log(ratio))
        if entry not in longer and ratio >= odds and weight > max((weights.get(entry[:k], 0.0) for k in range(shortest, len(entry))), default=0.0) + 0.1:
            weights[entry] = weight
    if not weights or not totals[0]:
        return Lexicon({}, 0.0, prior)
    automaton = Lexicon(weights, 0, 0).automaton()
    x = np.log1p([density(automaton, text) for text, _ in texts])
    y = np.array([label for _, label in texts], float)
    slope, intercept = 1.0, prior
    for _ in range(25):  # Newton steps of a ridge-penalised logistic regression on one variable
        p = 1 / (1 + np.exp(-(slope * x + intercept)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((y - p) * x).sum() - 0.1 * slope, (y - p).sum()])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.linalg.solve(hessian, gradient)
        slope, intercept = slope + float(np.clip(step[0], -2, 2)), intercept + float(np.clip(step[1], -2, 2))
    return Lexicon(weights, slope, intercept)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; null texts score as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton() if lexicon.weights else None
        for batch in batches:
            x = [density(automaton, t) if t and automaton else 0.0 for t in batch.column(1).to_pylist()]
            p = 1 / (1 + np.exp(-(lexicon.slope * np.log1p(x) + lexicon.intercept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def learn_from_tables(docs: DataFrame, labels: DataFrame, rows: int = 6_000, max_chars: int = 50_000) -> Lexicon:
    """The lexicon learned from at most ``rows`` labelled texts outside the held-out fifth."""
    return learn(labelled_sample(docs, labels, "toxic", rows, max_chars))
