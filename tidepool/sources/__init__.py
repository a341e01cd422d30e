"""Readers: tables, text files and streams, Kafka records and generated rows."""
