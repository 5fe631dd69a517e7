"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``source`` and any other columns): passage, exact and near deduplication,
token counts, quality and toxicity, sharding, source mixing and packing.
``queries`` applies them to the ``documents`` table of a data folder."""
