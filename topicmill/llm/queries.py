"""Training-data queries over the shared tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    centroid_clusters, decontaminate, importance_sampling, language_model, licenses, line_rules, packing, phrase_dedup, pseudonyms,
    quality_neighbours, simhash_dedup, toxicity, url_filter,
)
from topicmill.llm.shared import held_out
from topicmill.session import read_table

#: Path rules of the URL filter: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words by which reviewed hosts were marked as unwanted; they label the URLs that the trees learn from.
UNWANTED_HOST_WORDS = ("casino", "bets", "pills", "spam", "ads", "adult")
#: Key of the pseudonyms where the session sets no ``topicmill.pseudonym.key``.
PSEUDONYM_KEY = "example key"


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("topicmill.pseudonym.key", PSEUDONYM_KEY)


def tokenizer_path() -> str:
    """The word-end BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _predicted(scored: DataFrame, from_score: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= from_score).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on the labelled ones."""
    docs = read_table(spark, tables, "documents")
    lexicon = toxicity.learn_from_tables(docs, read_table(spark, tables, "labels"))
    return _predicted(toxicity.score_toxicity(docs, lexicon), 0.5)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words without passages of 20 words that stand earlier."""
    return phrase_dedup.remove_repeated_passages(read_table(spark, tables, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the trained trees."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    host, _ = url_filter.url_parts(F.col("url"))
    labelled = pages.select("url", host.rlike("|".join(UNWANTED_HOST_WORDS)).cast("int").alias("label"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train_url_classifier(labelled)).select("page_id", "host", "path", "rule", "verdict", "unwanted")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edit distance."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, voted by its nearest labelled neighbours."""
    docs = read_table(spark, tables, "documents")
    model = quality_neighbours.learn_from_tables(docs, read_table(spark, tables, "labels"))
    return _predicted(quality_neighbours.score_quality(docs, model), 0.3)


def document_line_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every document, whether it passes the quality rules, and its text without common lines."""
    judged = line_rules.judge_lines(read_table(spark, tables, "documents"), host="source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words", "clean_text")


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(read_table(spark, tables, "documents"), pseudonym_key(spark))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenised document stands in sequences of 4,096 tokens."""
    return packing.pack(packing.tokenized_pieces(read_table(spark, tables, "documents"), tokenizer_path()))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return licenses.scan_licenses(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.simhash_components(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely a language model finds every document, learned from six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.learn(docs.where(~apart))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_like_the_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents drawn towards the words of the benchmark, with every document's weight."""
    return importance_sampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, 40 in all, and how tight it is."""
    return centroid_clusters.cluster(read_table(spark, tables, "embeddings"))
