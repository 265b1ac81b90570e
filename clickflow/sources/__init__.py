"""Readers for tables, files, message buses, sockets and JDBC tables."""
