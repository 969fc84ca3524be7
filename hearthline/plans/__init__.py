"""Batch jobs: six preparation stages, the pipeline that runs them, and table maintenance.

Every stage takes the same data folder. It reads the datasets published there by upstream stages, or a plain
``input_csv`` instead, and publishes its outputs and reports to fixed paths. Datasets are written as Parquet for
the next stage and as CSV with a header row that uses the feed's column names.
"""
