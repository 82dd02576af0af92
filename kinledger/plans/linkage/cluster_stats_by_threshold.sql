-- uses: clusters_by_threshold
WITH clusters AS (
    SELECT threshold_pct, count(*) AS size, sum(link_count) // 2 AS links
    FROM clusters_by_threshold
    GROUP BY threshold_pct, cluster_id
)
SELECT threshold_pct, coalesce(sum(links), 0)::BIGINT AS link_count, count(size) AS cluster_count,
    count(*) FILTER (size > 1) AS multi_record_clusters, coalesce(max(size), 0) AS largest_cluster
FROM unnest([95, 90, 80]) AS thresholds (threshold_pct)
LEFT JOIN clusters USING (threshold_pct)
GROUP BY threshold_pct
