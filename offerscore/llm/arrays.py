"""Array expressions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, it would otherwise be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def count_leading(
    sorted_array: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements matching ``predicate`` by binary search. The matches must form a prefix of the array."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(get(sorted_array, candidate - 1)), candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)
