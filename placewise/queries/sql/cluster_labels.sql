-- uses: cluster_wordings
SELECT cluster, n_members, label FROM cluster_wordings WHERE width = 9
