"""clickpulse: clickstream and ad-click analytics on Spark DataFrames.

The package turns raw e-commerce action logs, ad-click logs, ad-click topics,
text-line feeds and JSON profiles into rankings, funnels, regional breakdowns and
running or windowed counts.  Every operator is a function from DataFrames to a
DataFrame, so the same logic runs in batch jobs and inside Structured Streaming.

Layout:
    functions/  column expressions shared by the operators (splitting, parsing,
                formatting, user-defined SQL functions)
    sources/    readers and writers: raw logs, topics, JSON, text, JDBC, catalog
    operators/  the analytics themselves (categories, sessions, pages, products,
                ads, keywords, words, profiles)
    streaming/  stream jobs and idempotent sinks
    plans/      end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
