"""termweave: term statistics, inverted indexes and TF-IDF as Spark DataFrame jobs."""

__version__ = "0.1.0"
