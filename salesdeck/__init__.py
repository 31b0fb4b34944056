"""salesdeck: retail analytics on Spark DataFrames.

The package turns landed retail data (order headers and lines, the product
catalogue, branches, customers, review and tweet change logs, the order feed,
a flat sales extract and fetched web pages) into warehouse marts, serving
tables, dashboard reports and forecasts.

Layout:
    sources    readers and writers at the edges (lake, feed, files, tables)
    functions  column expressions (calendar, text, number parsing, dates)
    operators  DataFrame -> DataFrame building blocks (decode, dedupe,
               sentiment, profiling, modelling, extraction, forecast)
    plans      the jobs: each takes (spark, root) where root is the folder of
               input tables, and returns the job's result DataFrame
    streaming  Structured Streaming jobs over the order feed
"""

__version__ = "0.1.0"
