"""Every query with reference SQL returns exactly what the SQL states."""

import os

import pytest

from tests.helpers import duck, rows
from topicmill.plans import corpus, reference_sql, scoring


@pytest.mark.parametrize("name,query,sql", [
    ("filter_corpus_lines", corpus.filter_corpus_lines, reference_sql.KEPT_CORPUS_LINES),
    ("parse_corpus_lines", corpus.parse_corpus_lines, reference_sql.PARSED_CORPUS_LINES),
    ("quarantine_bad_lines", corpus.quarantine_bad_lines, reference_sql.QUARANTINED_CORPUS_LINES),
    ("repeated_doc_ids", corpus.repeated_doc_ids, reference_sql.REPEATED_DOC_IDS),
    ("preprocess_lines", corpus.preprocess_lines, reference_sql.TERM_COUNTS),
    ("out_of_vocabulary", scoring.out_of_vocabulary, reference_sql.OUT_OF_VOCABULARY),
])
def test_odd_tables_match_reference_sql(spark, data_root, name, query, sql):
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    con = duck(odd)
    expected = con.execute(sql).fetchall()
    assert rows(query(spark, odd).collect()) == rows(expected)
