"""Reports and jobs over the data set tables.

Each module holds DataFrame functions (tables in, report out), ``run_*`` functions
that read the tables from a data set folder and return the report, and, where the
result can be stated in plain SQL, an independent SQL text used by the tests.
"""
