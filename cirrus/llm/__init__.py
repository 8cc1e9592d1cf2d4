"""Operators that prepare text for training language models: deduplication, quality
rules, token counts, licence scans, web archives, decontamination, URL filters, source
mixing and chat formatting."""
