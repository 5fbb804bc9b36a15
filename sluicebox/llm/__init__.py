"""Operators for preparing a text corpus for language model training.

Operators take DataFrames and column names; ``queries`` applies them to a directory of tables.
All operators follow three conventions:

* Null text is treated as an empty string, and empty input produces an empty result.
* Extra input columns may have any name. Reports omit them, and filters pass them through.
* Reused intermediate results are materialized under ``spark.checkpoint.dir``, and all randomness
  comes from seeded hashes, so task retries are deterministic.

No other part of the library imports this package.
"""
