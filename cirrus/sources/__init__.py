"""Readers for landed responses, snapshot tables and archived JSON documents."""
