"""Schemas of the corpus tables."""

from __future__ import annotations

from shelfmart.schemas import Table

DOCUMENTS = Table(
    "documents",
    "One row per text of the corpus",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table(
    "labels", "Judgements of some documents", {"doc_id": "bigint", "toxic": "int"}
)
PAGES = Table(
    "pages", "Raw web pages", {"page_id": "bigint", "url": "string", "html": "string"}
)
EMBEDDINGS = Table(
    "embeddings",
    "One vector per row",
    {"vec_id": "bigint", "embedding": "array<float>"},
)
