-- uses: clusters_by_threshold
SELECT unique_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, link_count
FROM clusters_by_threshold
WHERE threshold_pct = 90
