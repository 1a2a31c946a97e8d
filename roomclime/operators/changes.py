"""The differences between two versions of a table, one row per figure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from roomclime.functions.labels import iso_second


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """What differs between two tables whose rows are named by ``room`` and ``key``.

    A row in only one of them is ``added`` or ``removed``, with the ``field`` ``*``. A row in both
    gives one ``changed`` row per differing column, with its old and new value as a number or as
    text. Values compare exactly, and null equals only null. ``row_key`` is the key joined by ``|``.
    """
    types = {field.name: field.dataType for field in new.schema}
    fields = [name for name in types if name not in ("room", *key)]
    was, now = col("old"), col("new")
    no_number = lit(None).cast("double")
    no_text = lit(None).cast("string")

    def entry(
        field: str, change: Column, numbers=(no_number,) * 2, texts=(no_text,) * 2
    ) -> Column:
        names = ("field", "change", "old_number", "new_number", "old_text", "new_text")
        values = (lit(field), change, *numbers, *texts)
        return struct(*[value.alias(name) for name, value in zip(names, values)])

    def difference(name: str) -> Column:
        if isinstance(types[name], NumericType):
            values = {"numbers": [side[name].cast("double") for side in (was, now)]}
        else:
            values = {
                "texts": [_as_text(side[name], types[name]) for side in (was, now)]
            }
        return when(
            ~was[name].eqNullSafe(now[name]), entry(name, lit("changed"), **values)
        )

    def versioned(rows: DataFrame, version: str) -> DataFrame:
        return rows.select("room", *key, struct(*fields).alias(version))

    whole_row = array(entry("*", when(was.isNull(), "added").otherwise("removed")))
    each_field = array_compact(array(*map(difference, fields)))
    entries = when(was.isNull() | now.isNull(), whole_row).otherwise(each_field)
    row_key = concat_ws("|", *[_as_text(col(name), types[name]) for name in key])
    return (
        versioned(old, "old")
        .join(versioned(new, "new"), ["room", *key], "full")
        .filter(~was.eqNullSafe(now))
        .select("room", row_key.alias("row_key"), inline(entries))
    )


def _as_text(value: Column, kind: DataType) -> Column:
    return (
        iso_second(value)
        if isinstance(kind, TimestampNTZType)
        else value.cast("string")
    )
