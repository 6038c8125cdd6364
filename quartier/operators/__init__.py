"""DataFrame operators: snapshots, features, k-means, silhouettes and reports."""
