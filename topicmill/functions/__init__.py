"""Column expressions and small numeric helpers shared by the operators."""

from topicmill.functions.special import digamma, digamma_sql, with_digamma
from topicmill.functions.stopwords import ENGLISH_STOP_WORDS
from topicmill.functions.text import (
    day_of_path,
    doc_id_of,
    has_id_and_text,
    line_head,
    line_text,
    single_space_tokens,
    source_of_path,
    stopword_pieces,
    whitespace_tokens,
    word_tokens,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "day_of_path",
    "digamma",
    "digamma_sql",
    "doc_id_of",
    "has_id_and_text",
    "line_head",
    "line_text",
    "single_space_tokens",
    "source_of_path",
    "stopword_pieces",
    "whitespace_tokens",
    "with_digamma",
    "word_tokens",
]
