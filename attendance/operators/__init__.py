"""DataFrame-to-DataFrame operators: cleansing, marts, profiling, checks, analyses."""
