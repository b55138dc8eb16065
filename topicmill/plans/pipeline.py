"""Preparation of a corpus for training: documents to term counts.

``prepare`` reads the documents twice. The first pass counts each term and so finds the
vocabulary; the second looks every token up in it and groups the counts by document. No step thus
holds or moves a row for each word of each document. The grouped counts are written once
to the session's checkpoint folder, and all else that training needs is read from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import lowered
from topicmill.operators.bags import term_totals, token_bags
from topicmill.operators.parsing import parse_documents
from topicmill.operators.tokens import remove_stopwords, stop_list, tokenize, without_stopwords
from topicmill.operators.vocabulary import dense_ids, doc_term_counts, most_frequent
from topicmill.session import checkpoint_table, spread


@dataclass
class Prepared:
    """A prepared corpus.

    ``docs``: parsed rows with ``doc_id`` (lines sharing an id are separate
    rows). ``tokens``: ``(doc_id, tokens)`` after stop-word removal, per row of
    ``docs``. ``doc_terms``: ``(doc_id, term, n)``, with one ``(doc_id, null, 0)``
    row for a document left without tokens. ``vocab``: ``(term_id,
    term, term_count, doc_count)``. ``bags``: ``(doc_id, terms, n)``, one row for every
    document, with empty lists where it has no term of the vocabulary. ``counts``: the same as ``(doc_id, term_id, n)``.
    """

    docs: DataFrame
    tokens: DataFrame
    doc_terms: DataFrame
    vocab: DataFrame
    bags: DataFrame
    counts: DataFrame
    vocab_size: int
    stop_words: list[str]
    tokenizer: str

    def n_docs(self) -> int:
        """Distinct documents, including those left without any token."""
        return self.bags.count()

    def known(self) -> DataFrame:
        """The rows of ``bags`` with a term of the vocabulary, which are what a model is trained on."""
        return self.bags.where(F.size("terms") > 0)


def documents_from_lines(lines: DataFrame, on_bad_id: str = "quarantine") -> DataFrame:
    """Corpus lines ``(path, line_no, value, ...)`` to parsed document rows."""
    return parse_documents(lines, on_bad_id=on_bad_id)


def documents_from_table(table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A table of ``(id, text)`` rows as documents; null text is empty."""
    return spread(table).select(F.col(id_col).cast("bigint").alias("doc_id"),
                                F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def training_tokens(docs: DataFrame, stop_words: list[str] | None, tokenizer: str = "whitespace") -> DataFrame:
    """``(doc_id, tokens)`` with stop words removed (when a list is given)."""
    toks = tokenize(docs.select("doc_id", "text"), tokenizer)
    if stop_words is not None:
        toks = remove_stopwords(toks, stop_words)
    return toks


def prepare(docs: DataFrame, size: int | None = 10000, extra_stop_words: DataFrame | list[str] | None = None,
            tokenizer: str = "whitespace", use_stop_words: bool = True, alphabetical: bool = False) -> Prepared:
    """Tokenise, remove stop words, choose the vocabulary and count terms.

    ``size`` caps the vocabulary (``None`` or -1 keeps every term);
    ``alphabetical`` numbers every term in code-point order instead.
    """
    words = stop_list(extra_stop_words) if use_stop_words else None
    every = tokenize(docs.select("doc_id", "text"), tokenizer)
    # The tasks that count split white-space tokens themselves.
    texts = docs.select("doc_id", lowered("text").alias("tokens")) if tokenizer == "whitespace" else every
    stats = term_totals(texts)
    if words is not None:
        stats = without_stopwords(stats, words)
    terms = dense_ids(stats, [F.col("term").asc()]) if alphabetical else most_frequent(stats, size)
    terms = terms.select("term_id", "term", "term_count").persist(StorageLevel.MEMORY_AND_DISK)
    v = terms.count()
    bags = checkpoint_table(token_bags(texts, terms, v))
    in_docs = bags.select(F.explode("terms").alias("term_id")).groupBy("term_id").agg(F.count(F.lit(1)).alias("doc_count"))
    vocab = terms.join(in_docs, "term_id").select("term_id", "term", "term_count", "doc_count").persist(StorageLevel.MEMORY_AND_DISK)
    counts = bags.select("doc_id", F.explode(F.arrays_zip("terms", "n")).alias("x"))
    toks = every if words is None else remove_stopwords(every, words)
    return Prepared(docs=docs, tokens=toks, doc_terms=doc_term_counts(toks, keep_empty=True), vocab=vocab, bags=bags,
                    counts=counts.select("doc_id", F.col("x.terms").alias("term_id"), F.col("x.n").cast("bigint").alias("n")),
                    vocab_size=v, stop_words=list(words or []), tokenizer=tokenizer)
