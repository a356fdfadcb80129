"""Text corpus preprocessing for language model training.

Text is extracted from pages (`site_templates`), then classified (`language`, `quality`), deduplicated
(`digest_index`, `near_duplicates`, `substrings`), cleaned (`secrets`, `winnowing`), tokenised
(`sentence_pieces`, `tokens`) and packed (`packing`). `max_sketches` provides keyword search;
`impact_search` and `hard_negatives` search over embeddings.

This subpackage is optional: nothing else in the library imports it.
"""
