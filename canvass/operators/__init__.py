"""DataFrame -> DataFrame operators: cleaning, profiling, statistics, reshaping and reports."""
