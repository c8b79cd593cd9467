"""batchlens: batch text and record analytics on Spark DataFrames.

The library turns raw line tables (one row per physical line of a delivered
file) into typed tables and analyses them: bigram statistics, inverted
indexes, anagram groups, web-log traffic, medal tables, movie-rating
rankings, vehicle service forecasts, activity-event and forum-dump ingestion.

Layout:
    sources/    reading line tables, text folders, JSON and XML; writing results
    functions/  column expressions (strict parsing, code tables, text keys)
    operators/  DataFrame -> DataFrame transformations per domain
    plans/      named queries of (spark, tables_dir) and their DuckDB checks
    streaming/  Structured Streaming versions of the log and rating jobs
"""

__version__ = "0.1.0"
