"""mailsift: spam / ham e-mail classification and clustering on Apache Spark.

Layers:

* ``sources``   - declared-schema readers for the mail tables and the raw message feed.
* ``functions`` - column expressions (tokenizer, stop words, vector algebra, metric ratios).
* ``operators`` - DataFrame -> DataFrame building blocks (labels, embeddings, TF-IDF,
  incremental linear learners, PCA, mini-batch k-means, metrics, sketches).
* ``plans``     - the named jobs, each a function ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs over the message feed with exactly-once sinks.
"""

__version__ = "0.1.0"
