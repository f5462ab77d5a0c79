"""Passes over long arrays that carry a state from element to element.

Appending to an array copies it, so a plain fold that builds its result element by
element takes time with the square of the array's size. These work in blocks, and copy
at most one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks(items: Column) -> Column:
    """The array cut into arrays of up to BLOCK elements; an empty one gives one empty block."""
    return let(items, lambda every: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK)), lambda first: F.slice(every, first, BLOCK)))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column],
            made: Callable[[Column, Column], Column], kind: str) -> Column:
    """An array with made(state, item) for every item in order.

    The first state is ``start``; step(state, item) gives the next one. ``kind`` names the
    type of what is made.
    """
    def each(done: Column, item: Column) -> Column:
        return F.struct(step(done["state"], item).alias("state"), F.array_append(done["out"], made(done["state"], item)).alias("out"))

    def block(done: Column, part: Column) -> Column:
        begin = F.struct(done["state"].alias("state"), F.expr(f"cast(array() as array<{kind}>)").alias("out"))
        return F.aggregate(part, begin, each, lambda end: F.struct(
            end["state"].alias("state"), F.array_append(done["out"], end["out"]).alias("out")))

    begin = F.struct(start.alias("state"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
    return F.flatten(F.aggregate(blocks(items), begin, block, lambda end: end["out"]))
