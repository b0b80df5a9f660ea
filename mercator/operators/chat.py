"""Batch language-model answers over a prompt column.

Models are loaded once per Python worker and reused for every
Arrow batch that worker sees (a module-level cache keyed by the loader), so
a multi-gigabyte model is not reloaded per task.  Inference runs in
``mapInPandas``: rows stream through in batches, nothing is gathered on the
driver.

A chat model is any object with ``complete(messages, max_tokens) -> str``
(``messages`` a list of ``{"role", "content"}`` dicts), returned by a
zero-argument loader the caller supplies, for example one wrapping a local
GGUF runtime.  :class:`ListingChatModel` is a small deterministic model that
answers from the place data in the prompt; it needs no model files.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_CACHE: dict = {}


def loader_key(loader: Callable[[], object]) -> str:
    """Names a loader by its content; called where the job is planned, as a worker gets a new copy with every task."""
    return getattr(loader, "cache_key", None) or hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()


def cached(key: str, loader: Callable[[], object]) -> object:
    """The loader's object, built at most once per Python worker; an earlier loader's object goes first."""
    if key not in _CACHE:
        _CACHE.clear()
        _CACHE[key] = loader()
    return _CACHE[key]


class ListingChatModel:
    """Answers a recommendation prompt by listing the places it names, in order."""

    def complete(self, messages: list[dict], max_tokens: int = 2048) -> str:
        user = next((m["content"] for m in messages if m.get("role") == "user"), "") or ""
        head, _, data = user.partition(" \n ")
        try:
            doc = json.loads(data)
            names = [doc["name"][k] for k in sorted(doc.get("name", {}), key=int)]
        except (ValueError, KeyError, TypeError):
            names = []
        if not names:
            return "I could not find any restaurants to recommend."
        lines = [f"{i + 1}. {n}" for i, n in enumerate(names)]
        words = (head.rstrip(".") + ":\n" + "\n".join(lines)).split(" ")
        return " ".join(words[:max_tokens])


def listing_model() -> ListingChatModel:
    return ListingChatModel()


listing_model.cache_key = "listing-chat-model"


def _to_dicts(messages) -> list[dict]:
    return [{"role": m["role"], "content": m["content"]} for m in messages]


def chat_complete(df: DataFrame, messages: str = "messages", answer: str = "answer",
                  loader: Callable[[], object] = listing_model, max_tokens: int = 2048) -> DataFrame:
    """Adds ``answer``: the model's first-choice text per row; null where messages are null."""
    key = loader_key(loader)
    schema = T.StructType(df.schema.fields + [T.StructField(answer, T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = cached(key, loader)
        for pdf in batches:
            pdf[answer] = [
                None if m is None else model.complete(_to_dicts(m), max_tokens) for m in pdf[messages]
            ]
            yield pdf

    return df.mapInPandas(run, schema)

