"""Sources and sinks: corpus listings, stored index and TF-IDF text folders."""
