"""Statistical models fitted to the mart and the source sheets."""
