"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a complete query over the Parquet tables registered as views
under their own names (``corpus_lines``, ``stopword_lines``, ``score_lines``,
``text_files``, ``vocab_lines``, ``model_vocab``, ``topic_terms``,
``model_params``, ``documents``). The tests run these in DuckDB and compare
the results with the Spark jobs. They restate the rules independently: the
line grammar, the tokenizers, the vocabulary ranking and the EM updates
(unrolled, one materialised CTE per update).
"""

from __future__ import annotations

import sys
import unicodedata

from topicmill.functions.stopwords import ENGLISH_STOP_WORDS


def _digit_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_FROM, _TO = _digit_table()
_WS = r"[ \t\n\x0B\f\r]+"
_STOP_VALUES = ", ".join("('" + w.replace("'", "''") + "')" for w in ENGLISH_STOP_WORDS)


def _parsed(table: str) -> str:
    """CTEs ``lines``, ``split`` and ``parsed`` for a line table."""
    return f"""
lines AS (SELECT path, line_no, value, coalesce(value, '') AS v FROM {table}),
split AS (
  SELECT path, line_no, value, v,
         regexp_matches(v, '(?s)[ \\t].*[^ \\t]') AS kept,
         regexp_extract(v, '^([^ \\t]*)', 1) AS head
  FROM lines),
classified AS (
  SELECT *,
         translate(regexp_replace(head, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '{_FROM}', '{_TO}') AS digits
  FROM split),
ided AS (
  SELECT *,
         CASE WHEN kept AND regexp_matches(digits, '^[+-]?[0-9]+$') THEN TRY_CAST(digits AS BIGINT) END AS doc_id,
         substr(v, length(head) + 2) AS text
  FROM classified),
parsed AS (SELECT path, line_no, doc_id, text FROM ided WHERE doc_id IS NOT NULL)"""


_STOPS = f"""
extra_words AS (
  SELECT DISTINCT w AS word FROM (
    SELECT unnest(list_filter(string_split_regex(regexp_replace(coalesce(value, ''), '^[\\x00-\\x20]*\\|', ''),
                                                 '{_WS}'), lambda x: x <> '')) AS w
    FROM stopword_lines)),
stops AS (
  SELECT list(DISTINCT lower(word)) AS sl FROM (
    SELECT word FROM (VALUES {_STOP_VALUES}) AS d(word) UNION ALL SELECT word FROM extra_words))"""

_TOKENS = f"""
toks AS (SELECT path, line_no, doc_id,
                list_filter(string_split_regex(lower(text), '{_WS}'), lambda x: x <> '') AS tokens FROM parsed),
clean AS (SELECT path, line_no, doc_id, list_filter(tokens, lambda t: NOT list_contains(stops.sl, lower(t))) AS tokens
          FROM toks, stops)"""


def _vocabulary(size: int) -> str:
    return f"""
doc_terms AS (SELECT doc_id, term, count(*) AS n FROM (SELECT doc_id, unnest(tokens) AS term FROM clean)
              GROUP BY doc_id, term),
stats AS (SELECT term, CAST(sum(n) AS BIGINT) AS term_count, count(*) AS doc_count FROM doc_terms GROUP BY term),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id, term,
                 term_count, doc_count
          FROM stats QUALIFY row_number() OVER (ORDER BY term_count DESC, term) <= {size}),
counts AS (SELECT d.doc_id, v.term_id, CAST(d.n AS BIGINT) AS n FROM doc_terms d JOIN vocab v USING (term))"""


KEPT_CORPUS_LINES = f"""WITH {_parsed('corpus_lines').strip()}
SELECT path, line_no, value FROM split WHERE kept"""

PARSED_CORPUS_LINES = f"""WITH {_parsed('corpus_lines').strip()}
SELECT path, line_no, doc_id, text FROM parsed"""

QUARANTINED_CORPUS_LINES = f"""WITH {_parsed('corpus_lines').strip()}
SELECT path, line_no, value, CASE WHEN NOT kept THEN 'too_few_fields' ELSE 'bad_id' END AS reason
FROM ided WHERE doc_id IS NULL"""

LINE_QUALITY_BY_SOURCE = f"""WITH {_parsed('corpus_lines').strip()}
SELECT split_part(path, '/', 2) AS source, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT kept) AS n_short,
       count(*) FILTER (WHERE kept AND doc_id IS NULL) AS n_bad_id,
       count(*) FILTER (WHERE doc_id IS NOT NULL) AS n_parsed,
       count(DISTINCT v) AS n_distinct_values
FROM ided GROUP BY 1"""

REPEATED_DOC_IDS = f"""WITH {_parsed('corpus_lines').strip()}
SELECT doc_id, count(*) AS n_lines, count(DISTINCT text) AS n_texts, count(DISTINCT path) AS n_files
FROM parsed GROUP BY doc_id HAVING count(*) >= 2"""

EXTRA_STOP_WORDS = f"""WITH {_STOPS.strip()}
SELECT word FROM extra_words"""

WHITESPACE_TOKENS = f"""WITH {_parsed('corpus_lines').strip()},
toks AS (SELECT path, line_no, doc_id,
                list_filter(string_split_regex(lower(text), '{_WS}'), lambda x: x <> '') AS tokens FROM parsed)
SELECT path, line_no, doc_id, tokens FROM toks"""

TOKENS_WITHOUT_STOP_WORDS = f"""WITH {_parsed('corpus_lines').strip()}, {_STOPS.strip()}, {_TOKENS.strip()}
SELECT path, line_no, doc_id, tokens FROM clean"""

VOCABULARY_BY_FREQUENCY = f"""WITH {_parsed('corpus_lines').strip()}, {_STOPS.strip()}, {_TOKENS.strip()},
{_vocabulary(10000).strip()}
SELECT term_id, term, term_count, doc_count FROM vocab"""

TERM_COUNTS = f"""WITH {_parsed('corpus_lines').strip()}, {_STOPS.strip()}, {_TOKENS.strip()},
{_vocabulary(10000).strip()}
SELECT doc_id, term_id, n FROM counts"""

CORPUS_SUMMARY = f"""WITH {_parsed('corpus_lines').strip()}, {_STOPS.strip()}, {_TOKENS.strip()},
{_vocabulary(10000).strip()}
SELECT (SELECT count(DISTINCT doc_id) FROM parsed) AS n_docs, (SELECT count(*) FROM vocab) AS n_terms,
       (SELECT count(*) FROM counts) AS n_pairs, (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM counts) AS n_tokens"""

TOP_TERMS_PER_SOURCE = f"""WITH {_parsed('corpus_lines').strip()}, {_STOPS.strip()}, {_TOKENS.strip()},
per_source AS (SELECT split_part(path, '/', 2) AS source, term, count(*) AS n
               FROM (SELECT path, unnest(tokens) AS term FROM clean) GROUP BY 1, 2)
SELECT source, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT source, term, n, row_number() OVER (PARTITION BY source ORDER BY n DESC, term) AS rank FROM per_source)
WHERE rank <= 20"""

SINGLE_SPACE_TOKENS = f"""WITH {_parsed('score_lines').strip()}
SELECT path, line_no, doc_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS tokens FROM parsed"""

LEGACY_VOCABULARY = """WITH pieces AS (
  SELECT path, line_no, string_split(rtrim(coalesce(value, ''), ' '), ' ') AS p FROM vocab_lines),
entries AS (SELECT path, line_no, p[1] AS term, p[2] AS idx FROM pieces WHERE len(p) >= 2),
latest AS (SELECT term, idx FROM entries QUALIFY row_number() OVER (PARTITION BY term ORDER BY path DESC, line_no DESC) = 1)
SELECT term, TRY_CAST(idx AS INTEGER) AS term_id FROM latest
WHERE regexp_matches(idx, '^[0-9]+$') AND TRY_CAST(idx AS INTEGER) IS NOT NULL"""

LEGACY_VOCABULARY_MISMATCHES = f"""WITH legacy AS ({LEGACY_VOCABULARY})
SELECT coalesce(m.term, l.term) AS term, m.term_id, l.term_id AS legacy_id
FROM model_vocab m FULL OUTER JOIN legacy l ON m.term = l.term
WHERE m.term_id IS NULL OR l.term_id IS NULL OR m.term_id <> l.term_id"""

_SCORE_TOKENS = f"""{_parsed('score_lines').strip()},
toks AS (SELECT doc_id, unnest(list_filter(string_split_regex(lower(text), '{_WS}'), lambda x: x <> '')) AS term
         FROM parsed)"""

SCORE_TERM_COUNTS = f"""WITH {_SCORE_TOKENS}
SELECT doc_id, v.term_id, count(*) AS n FROM toks JOIN model_vocab v USING (term) GROUP BY doc_id, v.term_id"""

OUT_OF_VOCABULARY = f"""WITH {_parsed('score_lines').strip()},
toks AS (SELECT doc_id, list_filter(string_split_regex(lower(text), '{_WS}'), lambda x: x <> '') AS tokens
         FROM parsed),
flat AS (SELECT doc_id, unnest(tokens) AS term FROM toks),
docs AS (SELECT DISTINCT doc_id FROM parsed)
SELECT d.doc_id, count(f.term) AS n_tokens, count(f.term) FILTER (WHERE v.term IS NULL) AS n_oov
FROM docs d LEFT JOIN flat f USING (doc_id) LEFT JOIN model_vocab v ON f.term = v.term
GROUP BY d.doc_id"""

UNKNOWN_TERMS = f"""WITH {_SCORE_TOKENS},
stops AS (SELECT list(lower(w)) AS sl FROM (SELECT unnest(stop_words) AS w FROM model_params))
SELECT term, count(*) AS n_tokens, count(DISTINCT doc_id) AS n_docs
FROM toks, stops
WHERE term NOT IN (SELECT term FROM model_vocab) AND NOT list_contains(stops.sl, lower(term))
GROUP BY term"""

TOPIC_TERM_MATRIX = """WITH long AS (
  SELECT t.term_id, CAST(g.i - 1 AS INTEGER) AS topic, t.weights[g.i] AS weight
  FROM topic_terms t, generate_series(1, len(t.weights)) AS g(i)),
totals AS (SELECT topic, sum(weight) AS total FROM long GROUP BY topic)
SELECT l.topic, l.term_id, v.term, l.weight, l.weight / s.total AS prob
FROM long l JOIN totals s USING (topic) LEFT JOIN model_vocab v USING (term_id)"""


def _described(n: int) -> str:
    return f"""WITH matrix AS ({TOPIC_TERM_MATRIX})
SELECT topic, CAST(rank AS INTEGER) AS rank, term_id, term, prob AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY prob DESC, term_id) AS rank FROM matrix)
WHERE rank <= {n}"""


MODEL_TOPIC_DESCRIPTION = _described(10)

MODEL_TOPIC_LABELS = f"""WITH described AS ({_described(20)})
SELECT topic, 'Topic #' || CAST(topic AS VARCHAR) || ': ' || string_agg(term, ' ' ORDER BY rank) AS label
FROM described GROUP BY topic"""

MODEL_TOPIC_WORDS = f"""WITH described AS ({_described(10)})
SELECT topic, term, weight FROM described"""

TERM_DOMINANT_TOPIC = """WITH long AS (
  SELECT t.term_id, CAST(g.i - 1 AS INTEGER) AS topic, t.weights[g.i] AS w, list_sum(t.weights) AS total
  FROM topic_terms t, generate_series(1, len(t.weights)) AS g(i)),
best AS (SELECT term_id, topic, w / total AS share FROM long
         QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY w DESC, topic) = 1)
SELECT b.term_id, v.term, b.topic, b.share FROM best b LEFT JOIN model_vocab v USING (term_id)"""

MODEL_ROWS = """SELECT v.term_id, v.term, v.term_count, t.weights, p.k, p.alpha
FROM model_vocab v JOIN topic_terms t USING (term_id), model_params p"""

VOCABULARY_LINES = """SELECT term_id, term || ' ' || CAST(term_id AS VARCHAR) AS line FROM model_vocab"""

_WORDS = r"""files_tokens AS (SELECT path, regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}') AS tokens
                 FROM text_files)"""

WORD_TOKENS = f"""WITH {_WORDS}
SELECT path, tokens FROM files_tokens"""

VOCABULARY_ALPHABETICAL = f"""WITH {_WORDS},
doc_terms AS (SELECT path, term, count(*) AS n FROM (SELECT path, unnest(tokens) AS term FROM files_tokens)
              GROUP BY path, term)
SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term,
       CAST(sum(n) AS BIGINT) AS term_count, count(*) AS doc_count
FROM doc_terms GROUP BY term"""

TFIDF_WEIGHTS = f"""WITH {_WORDS},
stops AS (SELECT list(word) AS sl FROM (VALUES {_STOP_VALUES}) AS d(word)),
clean AS (SELECT path, list_filter(tokens, lambda t: NOT list_contains(stops.sl, lower(t))) AS tokens
          FROM files_tokens, stops),
doc_terms AS (SELECT path, term, count(*) AS n FROM (SELECT path, unnest(tokens) AS term FROM clean)
              GROUP BY path, term),
n_files AS (SELECT count(*) AS n FROM text_files),
stats AS (SELECT term, sum(n) AS total, count(*) AS df FROM doc_terms GROUP BY term),
kept AS (SELECT s.term, s.df FROM stats s, n_files f WHERE s.df >= 2 AND s.df <= 0.95 * f.n
         ORDER BY s.total DESC, s.term LIMIT 1000),
raw AS (SELECT d.path, d.term, d.n * (ln((1 + f.n) / (1 + k.df)) + 1) AS raw
        FROM doc_terms d JOIN kept k USING (term), n_files f)
SELECT path, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY path)) AS weight FROM raw"""


def em_sql(counts_cte: str, n_docs_sql: str, k: int, alpha: float, eta: float, updates: int, seed: int,
           finish: str) -> str:
    """EM unrolled: the hash start, then ``updates`` updates, each one a
    materialised CTE of N_dk and N_wk. ``counts_cte`` defines ``counts(doc_id,
    term_id, n)``; ``finish`` is the final SELECT over ``doc{updates}`` and
    ``term{updates}`` (and ``ll{i}``, the log-likelihood of state i)."""
    d = [f"d{i}" for i in range(k)]
    w = [f"w{i}" for i in range(k)]
    hashes = ", ".join(
        f"CAST(('0x' || substr(md5('{seed}:' || CAST(doc_id AS VARCHAR) || ':' || CAST(term_id AS VARCHAR) || ':{i}'), 1, 8))"
        f" AS BIGINT) + 1.0 AS h{i}" for i in range(k))
    htot = " + ".join(f"h{i}" for i in range(k))
    parts = [counts_cte.strip(),
             f"vsize AS (SELECT count(DISTINCT term_id) AS v FROM counts)",
             f"start AS MATERIALIZED (SELECT doc_id, term_id, n, {hashes} FROM counts)",
             "doc0 AS MATERIALIZED (SELECT doc_id, " + ", ".join(f"sum(n * h{i} / ({htot})) AS d{i}" for i in range(k))
             + " FROM start GROUP BY doc_id)",
             "term0 AS MATERIALIZED (SELECT term_id, " + ", ".join(f"sum(n * h{i} / ({htot})) AS w{i}" for i in range(k))
             + " FROM start GROUP BY term_id)"]
    for u in range(updates + 1):
        prev = u
        tot = ", ".join(f"sum(w{i}) AS t{i}" for i in range(k))
        parts.append(f"tot{prev} AS MATERIALIZED (SELECT {tot} FROM term{prev})")
        r = ", ".join(f"(t.w{i} + {eta - 1.0!r}) / (s.t{i} + vs.v * {eta - 1.0!r}) * (dd.d{i} + {alpha - 1.0!r}) AS r{i}"
                      for i in range(k))
        length = " + ".join(f"dd.{x}" for x in d)
        parts.append(
            f"pairs{prev} AS MATERIALIZED (SELECT c.doc_id, c.term_id, c.n, {length} AS len, {r} "
            f"FROM counts c JOIN doc{prev} dd USING (doc_id) JOIN term{prev} t USING (term_id), tot{prev} s, vsize vs)")
        rs = " + ".join(f"r{i}" for i in range(k))
        parts.append(f"ll{prev} AS (SELECT sum(n * (ln({rs}) - ln(len + {k * (alpha - 1.0)!r}))) AS ll FROM pairs{prev})")
        if u < updates:
            nxt = u + 1
            parts.append(f"doc{nxt} AS MATERIALIZED (SELECT doc_id, "
                         + ", ".join(f"sum(n * r{i} / ({rs})) AS d{i}" for i in range(k))
                         + f" FROM pairs{prev} GROUP BY doc_id)")
            parts.append(f"term{nxt} AS MATERIALIZED (SELECT term_id, "
                         + ", ".join(f"sum(n * r{i} / ({rs})) AS w{i}" for i in range(k))
                         + f" FROM pairs{prev} GROUP BY term_id)")
    parts.append(f"ndocs AS (SELECT ({n_docs_sql}) AS n)")
    del w
    return "WITH " + ",\n".join(parts) + "\n" + finish


def _corpus_em(finish: str) -> str:
    counts_cte = (_parsed('corpus_lines').strip() + ", " + _STOPS.strip() + ", " + _TOKENS.strip() + ",\n"
                  + _vocabulary(10000).strip())
    return em_sql(counts_cte, "SELECT count(DISTINCT doc_id) FROM parsed", 10, 5.0, 1.1, 10, 0, finish)


_K10 = range(10)
_DOC_WEIGHTS = "[" + ", ".join(f"d{i} / ({' + '.join(f'd{j}' for j in _K10)})" for i in _K10) + "]"

EM_TOPIC_TERMS = _corpus_em(
    "SELECT CAST(term_id AS INTEGER) AS term_id, CAST(g.i - 1 AS INTEGER) AS topic, "
    "[" + ", ".join(f"w{i}" for i in _K10) + "][g.i] AS weight FROM term10, generate_series(1, 10) AS g(i)")

EM_DOC_TOPICS = _corpus_em(f"SELECT doc_id, {_DOC_WEIGHTS} AS weights FROM doc10")

EM_AVG_LOG_LIKELIHOOD = _corpus_em("SELECT ll / ndocs.n AS avg_log_likelihood FROM ll10, ndocs")

EM_LOG_LIKELIHOOD_TRACE = _corpus_em(
    "SELECT iteration, ll / ndocs.n AS avg_log_likelihood FROM ("
    + " UNION ALL ".join(f"SELECT CAST({i} AS INTEGER) AS iteration, ll FROM ll{i}" for i in range(11))
    + "), ndocs")

_LONG_DOCS = (f"SELECT doc_id, CAST(g.i - 1 AS INTEGER) AS topic, {_DOC_WEIGHTS}[g.i] AS weight "
              "FROM doc10, generate_series(1, 10) AS g(i)")

EM_TOP_TOPICS = _corpus_em(
    "SELECT doc_id, CAST(1 AS INTEGER) AS rank, topic, weight FROM (" + _LONG_DOCS + ") "
    "QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, topic) = 1")

EM_TOP_DOCUMENTS = _corpus_em(
    "SELECT topic, CAST(rank AS INTEGER) AS rank, doc_id, weight FROM (SELECT *, row_number() OVER "
    "(PARTITION BY topic ORDER BY weight DESC, doc_id) AS rank FROM (" + _LONG_DOCS + ")) WHERE rank <= 10")


def _documents_em(finish: str) -> str:
    counts_cte = f"""
docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
stops AS (SELECT list(word) AS sl FROM (VALUES {_STOP_VALUES}) AS d(word)),
clean AS (SELECT doc_id, list_filter(list_filter(string_split_regex(lower(text), '{_WS}'), lambda x: x <> ''),
                                     lambda t: NOT list_contains(stops.sl, lower(t))) AS tokens FROM docs, stops),
{_vocabulary(10000).strip()}"""
    return em_sql(counts_cte, "SELECT count(DISTINCT doc_id) FROM docs", 4, 5.0, 1.1, 3, 0, finish)


ENTRY_DOCUMENT_TOPICS = _documents_em(
    "SELECT topic, CAST(rank AS INTEGER) AS rank, term, weight FROM ("
    " SELECT l.topic, v.term, l.weight, row_number() OVER (PARTITION BY l.topic ORDER BY l.weight DESC, l.term_id) AS rank"
    " FROM (SELECT term_id, CAST(g.i - 1 AS INTEGER) AS topic, [w0, w1, w2, w3][g.i] / [s.t0, s.t1, s.t2, s.t3][g.i] AS weight"
    "       FROM term3, tot3 s, generate_series(1, 4) AS g(i)) l JOIN vocab v USING (term_id)) WHERE rank <= 10")
