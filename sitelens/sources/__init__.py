"""Readers and writers: Parquet tables, CSV sheets, XER exports, REST responses, collections, SQL."""
