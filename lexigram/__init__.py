"""lexigram: n-gram corpus analytics on Spark.

The package turns raw n-gram corpus shards (or plain text) into typed n-gram
records, counts them, builds an interpolated trigram language model that ranks
the likely next words of every two-word context, and computes per-decade
bigram statistics for collocation analysis.  Everything is expressed as
DataFrame transformations so that Catalyst plans, prunes and distributes the
work.

Layout:

- ``sources``    readers and writers: corpus shard tables, SequenceFiles, text
                 count tables, ranked model files.
- ``functions``  column expressions: record parsing, tokenising, scoring.
- ``operators``  DataFrame -> DataFrame building blocks (counts, joins, model,
                 decade statistics, evaluation, sketches).
- ``plans``      end-to-end jobs that read a folder of tables and return a
                 DataFrame; each is one Spark plan or a short chain of them.
- ``streaming``  Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
