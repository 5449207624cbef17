"""offerlake: a Spark-native analytics engine for IT job offers.

Offers arrive as nested JSON dumps, saved HTML pages and free-text link notes.
The package normalizes them into one typed offer table, keeps the newest
version of every offer, and answers filtered questions about locations,
experience levels, working modes, salaries, monthly volume and technologies.

Layout:
    sources/    readers and writers of the raw tables and the versioned offer table
    functions/  column expressions shared by the operators (dates, salaries, URLs, text)
    operators/  DataFrame -> DataFrame steps (normalize, validate, merge, filter, report)
    plans/      end-to-end jobs that wire sources, operators and sinks together
    streaming/  Structured Streaming versions of the loaders
"""

__version__ = "0.1.0"
