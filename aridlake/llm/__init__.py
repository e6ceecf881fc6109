"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:
quality rules, exact, line and near-duplicate removal, licence scans, language
identification, source mixing, chat formatting, token counts and packing.
``jobs`` applies them to a folder of tables.
"""
