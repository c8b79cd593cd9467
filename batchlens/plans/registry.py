"""All named queries of the library, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchlens.plans import activity, corpus, fleet, forum, movies, streams, weblogs, words

_MODULES = [corpus, words, weblogs, fleet, movies, activity, forum, streams]
_HELPERS = {"corpus", "numbered", "word_list", "medal_lines", "access_lines", "events", "valid_vehicles",
            "valid_usage", "valid_ratings", "valid_movies", "valid_viewers", "ingest_checked"}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public ``(spark, tables_dir)`` functions of the query modules (job runners excluded)."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if (fn.__module__ == mod.__name__ and not name.startswith(("_", "run_"))
                    and name not in _HELPERS):
                found[name] = fn
    return found
