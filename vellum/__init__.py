"""vellum: PySpark jobs for labelled tables, file feeds and page graphs."""
