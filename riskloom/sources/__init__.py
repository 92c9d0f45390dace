"""Readers and writers: raw inputs, layer tables, stored tables, the warehouse and JDBC."""
