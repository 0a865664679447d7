"""Query plans built from the operators: the star-schema models, the quality
suite, serving datasets, lineage tables, batch runs and the jobs that wire
them to stored tables."""
