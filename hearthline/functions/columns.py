"""Helpers for referencing and combining columns."""

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, sha2, to_json, unhex

ColumnOrName = Column | str


def built_once(func: Callable) -> Callable:
    """Memoise an expression builder for calls with hashable arguments, such as column names and constants.

    Every operator in an expression costs several JVM calls, so building a large expression takes longer than
    running a small query. Caching is safe because expressions are immutable and not bound to a DataFrame or session.
    """
    cached_func = lru_cache(maxsize=256)(func)

    @wraps(func)
    def wrapper(*args, **kwargs):
        is_cacheable = all(
            isinstance(argument, Hashable) for argument in (*args, *kwargs.values())
        )
        return (cached_func if is_cacheable else func)(*args, **kwargs)

    return wrapper


@built_once
def column(name: ColumnOrName) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source header."""
    return col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def flag(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that a missing value never flags or drops a row."""
    return coalesce(condition, lit(False))


def any_flag(flags: Iterable[ColumnOrName]) -> Column:
    """Return the logical OR of ``flags``."""
    return reduce(operator.or_, map(column, flags))


def content_digest(names: Iterable[str]) -> Column:
    """Return a null-safe 32-byte SHA-256 hash of the columns ``names``, in which null matches only null."""
    values_json = to_json(array(*map(column, names)))
    return unhex(sha2(values_json, 256))
