"""Change log jobs: table scope, DDL, change records, batching and replication lag."""
