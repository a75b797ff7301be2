"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (doc_id, text, lang,
source, n_chars): removal of exact, near and line-level copies, quality,
language and toxicity verdicts, language-model scores, source mixing,
sequence packing and token-file scans. :mod:`callscope.llm.queries` applies
them to a folder of tables.
"""
