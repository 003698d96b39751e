"""cumulus: PySpark analytics for page-view logs, catalogues, text, graphs and metrics.

Every job is a plain function over DataFrames.  Query functions in
``cumulus.plans`` take ``(spark, base_dir)``, read the Parquet tables found in
``base_dir`` and return a lazy DataFrame; the building blocks they compose
live in ``cumulus.functions`` (column expressions), ``cumulus.operators``
(reusable DataFrame operators), ``cumulus.sources`` (readers and writers) and
``cumulus.streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
