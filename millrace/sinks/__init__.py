"""Writers: snapshots, partitioned appends, CSV and JSON-line exports, tables."""
