SELECT * FROM step_paths
