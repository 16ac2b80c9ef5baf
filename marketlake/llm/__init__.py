"""Operators that turn a raw document corpus into training data.

Near, exact, passage and line deduplication, document fingerprints, toxicity
scores, personal-data spans, web archives, source mixing and sequence packing.
Each module holds the operator and the job that applies it to a landing root.
"""
