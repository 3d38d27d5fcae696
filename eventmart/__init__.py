"""eventmart: a Spark-native pipeline that turns music-app event streams into a star schema.

Messages from four event topics are parsed into raw and bronze tables, refined
into silver dimensions (a type-2 user history, locations, songs, artists and an
hourly calendar) and resolved into a gold fact table and a wide view.  Around
that core sit behaviour analytics, data-quality reports, sketches and graph
jobs.  Every job is a DataFrame plan; batch and Structured Streaming share the
same column functions.
"""

__version__ = "0.1.0"
