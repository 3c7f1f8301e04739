"""peerstats: Spark-native cleaning and peer benchmarking for self-reported stipend data.

The package turns messy survey and stipend-report text into numbers and
categories, trims and deduplicates, summarises by cohort and compares one
institution with the distribution of its peers.  Every step is a lazy
DataFrame transformation that Catalyst plans and executors run.

Layout:
    functions  Column -> Column rules (amount parsers, keyword categories, labels)
    operators  DataFrame -> DataFrame building blocks (quantiles, density, versions, ...)
    sources    Parquet and CSV readers and writers
    plans      The report's analyses, one function per output table
    streaming  Incremental versions of the merge and cleaning jobs
    jobs       One (spark, source_dir) entry point per report table
"""

__version__ = "0.1.0"
