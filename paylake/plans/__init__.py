"""Whole stages composed from operators: ETL, publishing, end-to-end and incremental runs."""
