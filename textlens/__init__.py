"""textlens: corpus analytics on Apache Spark.

Load literary corpora from folders and ZIP archives, crawl results and a
country-statistics feed as DataFrames; clean and tokenize text; count and rank
words and characters; find frequent nouns through a lexicon join; class words
by length; guess a corpus's language from its letter frequencies; and find the
extreme records of a nested JSON feed.

Sub-packages:

* ``sources``   - table scans with declared schemas, folder and archive
  documents, the fetch log, web pages and the JSON feed.
* ``functions`` - column expressions for text (tokenizers, cleaning) and
  Arrow-batched HTML extraction.
* ``operators`` - reusable DataFrame operators: term counts, top-k and full
  ranking, lexicon noun rules, language profiles, sketches, classifiers.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
