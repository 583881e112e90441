"""Statistical and ML models fitted to the readings pool and the fetch log."""
