"""qalens: question answering and table analytics over sales data, as Spark jobs.

The library turns raw sales exports, uploaded CSV sheets, PDF stock listings
and document-collection exports into typed tables, chunk indexes and answers.
Every operator is a plain function from DataFrames (or a folder of tables) to
a DataFrame, so a whole question log is answered by one distributed job.
"""

__version__ = "0.1.0"
