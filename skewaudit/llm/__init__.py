"""Preparation of training text for language models: language identification, duplicate
removal, benchmark decontamination, secret scanning, quality scoring, sharding, packing
and token files. Every operator takes and returns DataFrames."""
