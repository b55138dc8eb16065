"""Tokenizers and stop-word removal over a ``text`` column.

Three tokenizers exist because three were in use:

* ``whitespace`` -- the training tokenizer: lower case, split at ASCII white
  space, punctuation kept. Every model records it and prediction reuses it.
* ``single_space`` -- the legacy predictor's split at single spaces with case
  kept; only for reproducing old outputs.
* ``words`` -- the file demo's lower-case runs of two or more letters,
  numbers or underscores.

All are JVM-side column expressions; rows are never shipped to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.stopwords import ENGLISH_STOP_WORDS
from topicmill.functions.text import single_space_tokens, whitespace_tokens, word_tokens

TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "single_space": single_space_tokens,
    "words": word_tokens,
}



def tokenize(docs: DataFrame, tokenizer: str = "whitespace", text_col: str = "text",
             out_col: str = "tokens") -> DataFrame:
    """Replace ``text_col`` with an array column ``out_col`` of tokens."""
    try:
        fn = TOKENIZERS[tokenizer]
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; choose one of {sorted(TOKENIZERS)}") from None
    cols = [c for c in docs.columns if c != text_col]
    return docs.select(*cols, fn(text_col).alias(out_col))


def tokenize_whitespace(docs: DataFrame) -> DataFrame:
    return tokenize(docs, "whitespace")


def tokenize_space(docs: DataFrame) -> DataFrame:
    return tokenize(docs, "single_space")


def tokenize_words(docs: DataFrame) -> DataFrame:
    return tokenize(docs, "words")


def stop_list(extra: DataFrame | Iterable[str] | None = None, include_default: bool = True) -> list[str]:
    """The stop list: the default English words plus ``extra``.

    ``extra`` is a DataFrame with a ``word`` column (as read by
    ``read_stopwords``) or an iterable of words, of any length.
    """
    words: list[str] = list(ENGLISH_STOP_WORDS) if include_default else []
    if extra is None:
        return words
    if isinstance(extra, DataFrame):
        rows = extra.select("word").distinct().collect()
        extra_words = sorted(r["word"] for r in rows if r["word"] is not None)
    else:
        extra_words = [w for w in extra if w is not None]
    seen = set(words)
    for w in extra_words:
        if w not in seen:
            seen.add(w)
            words.append(w)
    return words


def remove_stopwords(tokens: DataFrame, stop_words: list[str] | None = None, col: str = "tokens") -> DataFrame:
    """Drop tokens whose lower case equals the lower case of a stop word.

    Order and repeats of the remaining tokens are kept; a row left with no
    tokens keeps an empty list. Uses Spark's ``StopWordsRemover`` (a hash-set
    lookup per token) with a locale whose case mapping is the root one.
    """
    words = list(ENGLISH_STOP_WORDS) if stop_words is None else list(stop_words)
    out = "__kept_tokens"
    remover = StopWordsRemover(inputCol=col, outputCol=out, stopWords=words, caseSensitive=False, locale="en_US")
    others = [c for c in tokens.columns if c != col]
    return remover.transform(tokens).select(*others, F.col(out).alias(col))


def without_stopwords(terms: DataFrame, stop_words: list[str]) -> DataFrame:
    """The rows of ``terms(term, ...)`` that :func:`remove_stopwords` would keep: one look at each term, not at each token."""
    kept = remove_stopwords(terms.withColumn("__term", F.array("term")), stop_words, col="__term")
    return kept.where(F.size("__term") > 0).drop("__term")
