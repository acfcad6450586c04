"""DataFrame -> DataFrame operators of the shop and feature-table jobs."""
