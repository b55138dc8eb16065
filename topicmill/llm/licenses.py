"""Licence scans: exact matching of templates with optional and replaceable parts.

A template is plain wording with two kinds of markup: ``<<optional>> ...
<</optional>>`` encloses words that may be missing, and ``<<var N>>`` stands for
up to N words of any kind. Each template is compiled into an automaton over
words. A text holds a licence when some run of its words takes the automaton
from start to end: all mandatory wording must be there, exactly and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.license_texts import LICENCES, NOTICES

#: Phrases whose presence names a licence family.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

TEMPLATES = LICENCES | NOTICES

_WORD = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
#: Typographic quotation marks in UTF-8, which count as punctuation in templates.
_QUOTES = re.compile(rb"\xe2\x80[\x98\x99\x9c\x9d]")


class TemplateAutomaton:
    """States are positions in the template; a state set is followed word by word.

    ``words[s]`` leads from state s to s + 1 by one given word, or by any word
    where it is None; ``jumps[s]`` are states reached from s without a word.
    """

    def __init__(self, markup: str):
        self.words: list[bytes | None] = []
        self.jumps: dict[int, set[int]] = {}
        opened: list[int] = []
        for part in re.split(r"(<<[^>]*>>)", markup):
            at = len(self.words)
            if part == "<<optional>>":
                opened.append(at)
            elif part == "<</optional>>":
                self.jumps.setdefault(opened.pop(), set()).add(at)
            elif part.startswith("<<var"):
                for k in range(n := int(part[5:-2])):
                    self.jumps.setdefault(at + k, set()).add(at + n)
                    self.words.append(None)
            else:
                self.words += part.encode().lower().translate(_WORD).split()
        fixed = next((i for i, w in enumerate(self.words) if w is None or i in self.jumps), len(self.words))
        if not fixed:
            raise ValueError("a template must begin with mandatory wording")
        #: The mandatory wording at the start, by which texts are searched.
        self.head = b" " + b" ".join(self.words[:fixed]) + b" "

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.jumps.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def accepts_at(self, words: list[bytes], at: int) -> bool:
        """Whether the template's wording starts at word ``at``."""
        states, end = self._closed({0}), len(self.words)
        while states and end not in states and at < len(words):
            states = self._closed({s + 1 for s in states if s < end and self.words[s] in (None, words[at])})
            at += 1
        return end in states


def _places(text: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` stands in ``text``, both with single blanks around words."""
    found, at, word, counted = [], text.find(phrase), 0, 0
    while at >= 0:
        word, counted = word + text.count(b" ", counted, at), at
        found.append(word)
        at = text.find(phrase, at + 1)
    return found


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence findings for every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. Words are runs of ASCII letters and digits (in lower case)
    and characters beyond ASCII. ``n_base`` counts the places of ``phrases``;
    first and last word are where the first and last of them start, null
    without any. ``labels`` adds the labels of matched ``templates``. The score
    is 1 where a template matches, 0.5 where only a phrase does, and 0
    otherwise. Null and empty texts have no words and no labels.
    """
    base = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(TemplateAutomaton(markup), label) for label, markup in templates.items()]
        for batch in batches:
            rows = []
            for raw in batch.column(1).to_pylist():
                words = (raw or b"").lower().translate(_WORD).split()
                n_words, text = len(words), b" " + b" ".join(words) + b" "
                found = [(at, label) for phrase, label in base for at in _places(text, phrase)]
                own = {label for _, label in found}
                if _QUOTES.search(text):
                    words = _QUOTES.sub(b" ", text).split()
                    text = b" " + b" ".join(words) + b" "
                more = {label for automaton, label in automata if any(automaton.accepts_at(words, at) for at in _places(text, automaton.head))}
                places = [at for at, _ in found]
                score = 1.0 if more else 0.5 if own else 0.0
                rows.append((n_words, len(found), min(places, default=None), max(places, default=None), ",".join(sorted(own)), ",".join(sorted(own | more)), score))
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, schema)
