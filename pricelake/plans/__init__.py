"""Domain jobs: collection, raw documents, silver cleaning, gold marts, reports, checks."""
