"""Preparing one extract for comparison: null filling, column selection, suffixes, storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reconcile.columns import NULL_TOKEN


def as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def qcol(name: str):
    """A column reference that is safe for names holding dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A text value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_name(df: DataFrame, name: str) -> str:
    """The column of `df` named `name`, ignoring case, as Spark's analyzer binds it."""
    exact = [c for c in df.columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in df.columns if c.lower() == name.lower()]
    if len(folded) == 1:
        return folded[0]
    if not folded:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    raise ValueError(f"column {name!r} is ambiguous among {folded}")


def fill_nulls(df: DataFrame, token: str = NULL_TOKEN, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null by `token` in every string column (or in `columns`), keeping column order.

    Non-string columns are left alone, as `DataFrame.fillna` does with a text value.
    """
    wanted = None if columns is None else {c.lower() for c in columns}
    exprs = []
    for field in df.schema.fields:
        c = qcol(field.name)
        if isinstance(field.dataType, StringType) and (wanted is None or field.name.lower() in wanted):
            exprs.append(F.coalesce(c, F.lit(token)).alias(field.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def select_columns(df: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keep the key columns then `columns`, in that order, binding names ignoring case."""
    names = as_list(key) + list(columns)
    return df.select(*[qcol(resolve_name(df, n)).alias(n) for n in names])


def suffix_columns(
    df: DataFrame, key: str | Sequence[str], suffix: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the key unchanged and rename each compared column `c` to `c + suffix`.

    `columns=None` means every non-key column; other columns are dropped.
    """
    keys = as_list(key)
    key_set = {k.lower() for k in keys}
    if columns is None:
        columns = [c for c in df.columns if c.lower() not in key_set]
    exprs = [qcol(resolve_name(df, k)).alias(k) for k in keys]
    exprs += [qcol(resolve_name(df, c)).alias(c + suffix) for c in columns]
    return df.select(*exprs)


def persist_input(df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
    """Mark `df` for storage on executor disk so that several reports reuse one computation."""
    return df.persist(level)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> Iterator[DataFrame]:
    """Keep `df` stored while the block runs and release the stored copy afterwards.

    Every report built inside the block reads the stored copy; the first action fills it.
    """
    stored = df.persist(level)
    try:
        yield stored
    finally:
        stored.unpersist()
