"""Operators for preparing language-model training data: chat formatting, near-duplicate
search, tokenization, vector search, language identification, quality rules, language-model
scoring, token counts, toxicity scoring and source mixing."""
