-- uses: nodes, given_clusters
SELECT location, hdi, coalesce(g.cluster, -1) AS cluster, g.cluster IS NOT NULL AS is_assigned
FROM nodes LEFT JOIN given_clusters g USING (location)
