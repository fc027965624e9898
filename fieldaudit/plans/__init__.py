"""Survey-specific pipelines that turn prepared tables into features, scores and reviews."""
