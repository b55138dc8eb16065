"""topicmill: topic modelling of large text collections on Apache Spark.

Reads documents from tables or text files, tokenises them, removes stop words,
builds vocabularies and term counts, trains latent Dirichlet allocation by
expectation-maximisation or online variational Bayes, reports topics and
document mixtures, and scores new documents with a saved model. Every step
takes and returns DataFrames.
"""

__version__ = "0.1.0"
