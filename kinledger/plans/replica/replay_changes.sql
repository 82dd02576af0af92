-- uses: stream_replica_upserts
SELECT * EXCLUDE (is_deleted) FROM stream_replica_upserts WHERE NOT is_deleted
