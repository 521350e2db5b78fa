"""Preparing text corpora for language models: quality rules, near-duplicate
joins, tokenizing, mixing, nearest neighbours, web archives, chat logs and
language-model scores. ``starmill.llm.queries`` applies them to whole tables."""
