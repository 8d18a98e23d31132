"""millrace: Spark jobs for a creator-statistics crawl and a warehouse workload.

The package turns raw crawl records, API bodies, comment markup, catalog sales,
workload logs and metric samples into clean tables and reports.  Every job is a
DataFrame plan: Catalyst and AQE choose the physical strategy, and nothing is
pulled through the Spark driver.

Layout:
    functions/   Column expressions (JSON status, markup cleaning, text rules)
    operators/   reusable DataFrame operators (latest per key, interval sweep, ...)
    sources/     readers: files, JDBC, external tables, dataset registration
    sinks/       writers: snapshots, partitioned appends, CTAS, keyed merge
    streaming/   Structured Streaming jobs with checkpointed exactly-once sinks
    plans/       the reports and jobs over the data set tables
"""

__version__ = "0.1.0"
