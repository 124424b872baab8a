"""Merge-on-read SQL that applies stored change sets to a table's latest full snapshot."""

from collections.abc import Sequence
from itertools import groupby
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql.types import StructType

from filmstrata.functions.names import quoted

# Change set metadata columns: the sequence number and a tombstone flag for delete-only rows.
SERIAL = "change__serial"
DELETES = "change__deletes"


class Part(NamedTuple):
    """The files produced by one completed write."""

    path: str
    file_format: str
    schema: StructType


def current_rows_sql(base: Part, changes: Sequence[Part], keys: Sequence[str]) -> str:
    """Build SQL that selects each key's rows from its latest change set, falling back to `base`.

    `keys` are SQL expressions compared with null-safe equality. With no keys, change sets are
    append-only. The last change set defines the schema; columns missing from earlier parts are
    filled with nulls.
    """
    fields = [
        field for field in changes[-1].schema if field.name not in (SERIAL, DELETES)
    ]

    def build_scan(parts: list[Part], *extra_columns: str) -> str:
        existing_columns = {name.lower() for name in parts[0].schema.names}
        column_exprs = (
            (
                quoted(field.name)
                if field.name.lower() in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in fields
        )
        pattern = f"{dirname(parts[0].path)}/{{{','.join(basename(part.path) for part in parts)}}}"
        key_exprs = (f"{key} AS _key{i}" for i, key in enumerate(keys))
        source = f"{parts[0].file_format}.{quoted(pattern)}"
        return f"SELECT {', '.join([*column_exprs, *key_exprs, *extra_columns])} FROM {source}"

    groups = groupby(changes, lambda part: (part.file_format, part.schema.names))
    union_sql = " UNION ALL ".join(
        build_scan(list(parts), SERIAL, DELETES) for _, parts in groups
    )
    ctes = f"WITH base AS ({build_scan([base])}), changed AS ({union_sql})"
    select = f"SELECT {', '.join(quoted(field.name) for field in fields)}"
    if not keys:
        return f"{ctes} {select} FROM base UNION ALL {select} FROM changed"
    key_cols = [f"_key{i}" for i in range(len(keys))]
    join_condition = " AND ".join(f"own.{name} <=> newest.{name}" for name in key_cols)
    return f"""
        {ctes},
        newest AS (SELECT {", ".join(key_cols)}, max({SERIAL}) AS _newest FROM changed GROUP BY ALL)
        {select} FROM base own ANTI JOIN newest ON {join_condition}
        UNION ALL
        {select} FROM changed own SEMI JOIN newest ON {join_condition} AND {SERIAL} = _newest
        WHERE NOT {DELETES}
    """
