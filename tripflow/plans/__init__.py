"""The jobs: each ``run_*`` function takes a session and a data folder and returns a DataFrame."""
