"""Helpers that speed up query plan construction. Every expression node requires JVM calls."""

import json
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

Built = TypeVar("Built")


def built_once(rule: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder when all arguments are hashable, such as column names."""
    cached_rule = lru_cache(maxsize=256)(rule)

    @wraps(rule)
    def wrapper(*args: Any, **kwargs: Any) -> Built:
        is_cacheable = all(
            isinstance(arg, Hashable) for arg in (*args, *kwargs.values())
        )
        return (cached_rule if is_cacheable else rule)(*args, **kwargs)

    return wrapper


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an arbitrarily nested array or map literal.

    The value is sent to the JVM as a single JSON string and constant-folded by the optimizer.
    """
    return from_json(lit(json.dumps(value)), data_type)
