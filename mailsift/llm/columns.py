"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator
from functools import wraps
from typing import AnyStr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import ship_package

#: Stands for a missing document id; lower than every real id.
NO_ID = -(1 << 63)

WORD_GAPS = " \t\n\x0b\x0c\r"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns whose names an operator is about to write.

    Names are compared as Spark resolves them, without regard to case.
    """
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_or_lowest(column: str = "doc_id") -> Column:
    """The document id; rows without one share an id below all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def arrow_function(spark: SparkSession, function: Callable, returns: str) -> Callable[..., Column]:
    """A column function that runs ``function`` on batches of Arrow arrays."""
    ship_package(spark)

    @wraps(function)
    def run(batches: Iterator) -> Iterator[pa.Array]:
        yield from function(batches)
        give_back_memory()

    return F.arrow_udf(run, returns)


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on from stage to stage and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(arrays: tuple[pa.Array, ...], most: int = 1 << 21) -> Iterator[tuple[pa.Array, ...]]:
    """A batch in parts of about ``most`` bytes, so that working memory doesn't follow the batch."""
    rows = len(arrays[0])
    step = max(1, rows * most // max(1, sum(a.nbytes for a in arrays)))
    for at in range(0, rows, step):
        yield tuple(a.slice(at, step) for a in arrays)


def parts(text: AnyStr, gap: re.Pattern[AnyStr], size: int = 1 << 20) -> Iterator[AnyStr]:
    """A text in parts of about ``size``, cut where ``gap`` matches, so that lists of its words stay short."""
    at = 0
    while len(text) - at > size and (cut := gap.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]
