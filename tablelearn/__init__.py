"""tablelearn: supervised learning on tables, expressed as Spark jobs.

The package reads raw delimited lines and Parquet tables, cleans and
encodes categorical columns, makes reproducible train/test splits, trains
MLlib classifiers and regressors, scores tables, saves fitted pipelines,
and reports accuracy, log loss, regression error and correlations.

Layout:
    functions/  column expressions (cleaning, validity, split buckets, vectors)
    sources/    readers, writers and model persistence
    operators/  DataFrame-to-DataFrame building blocks (encode, split, learn, measure)
    plans/      whole jobs over the data tables, one function per job
    streaming/  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
