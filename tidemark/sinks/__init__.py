"""Output tables on Parquet: history, latest state, metrics, section tables."""
