-- uses: clustered_nodes
SELECT * FROM clustered_nodes
