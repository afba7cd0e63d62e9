"""Lookup joins and the wide table built from a join specification.

Lookups are left-joined by equality on their key.  No broadcast is forced:
Catalyst broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (a lookup's few kilobytes) and
falls back to a shuffled join beyond it, and adaptive execution re-plans
with the sizes actually seen.  A lookup that grows stays correct and only
changes strategy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, columns: Mapping[str, str] | Iterable[str]
) -> DataFrame:
    """Left equi-join adding lookup columns.

    ``columns`` maps lookup column to output name (or lists names to keep).
    A null or unknown key gives null attributes; a key listed twice in the
    lookup doubles the matching rows, as a join does.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    right = lookup.select(F.col(right_on).alias("_lookup_key"), *[F.col(k).alias(v) for k, v in mapping.items()])
    joined = df.join(right, df[left_on] == right["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def role_playing_join(
    df: DataFrame, lookup: DataFrame, right_on: str, roles: Mapping[str, tuple[str, Mapping[str, str]]]
) -> DataFrame:
    """Join one lookup once per role, e.g. a city as pickup and as drop-off.

    ``roles`` maps a role name to (ride key column, lookup column -> output
    column).
    """
    for _, (left_on, mapping) in roles.items():
        df = lookup_join(df, lookup, left_on, right_on, mapping)
    return df


@dataclass(frozen=True)
class JoinStep:
    """One record of a join specification.

    ``table`` names the base or a lookup, optionally followed by ``AS alias``;
    ``select`` is a SQL select list, ``where`` a SQL predicate applied after
    all joins, ``on`` the join condition (None for the base, aliased
    ``base``).
    """

    position: int
    table: str
    select: str
    where: str | None = None
    on: str | None = None

    @property
    def name_and_alias(self) -> tuple[str, str]:
        parts = self.table.split()
        if len(parts) == 1:
            return parts[0], parts[0]
        if len(parts) == 3 and parts[1].lower() == "as":
            return parts[0], parts[2]
        if len(parts) == 2:
            return parts[0], parts[1]
        raise ValueError(f"cannot read table reference {self.table!r}")


def split_select_list(select: str) -> list[str]:
    """Split a SQL select list on top-level commas (outside brackets and quotes)."""
    items, depth, quote, start = [], 0, None, 0
    for i, ch in enumerate(select):
        if quote:
            if ch == quote:
                quote = None
        elif ch in "'\"`":
            quote = ch
        elif ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        elif ch == "," and depth == 0:
            items.append(select[start:i].strip())
            start = i + 1
    last = select[start:].strip()
    if last:
        items.append(last)
    return items


def spec_from_rows(rows: Iterable) -> list[JoinStep]:
    """Join steps from rows of a specification table, in position order."""
    steps = [
        JoinStep(
            position=int(r["position"]),
            table=r["lookup_table"],
            select=r["select_expr"],
            where=r["where_expr"],
            on=r["on_expr"],
        )
        for r in rows
    ]
    return sorted(steps, key=lambda s: s.position)


def read_spec(spec_table: DataFrame) -> list[JoinStep]:
    """Read a join specification table.

    The specification is a handful of rows of query definition (not data),
    so it is fetched to the driver to build the plan.
    """
    return spec_from_rows(r.asDict() for r in spec_table.collect())


def wide_table(
    base: DataFrame, spec: list[JoinStep], tables: Mapping[str, DataFrame], extra_where: Iterable[str] = ()
) -> DataFrame:
    """Build a wide table: the base left-joined with every lookup of the spec.

    The first step is the base (aliased ``base``); each later step joins its
    table under its alias on its condition.  Predicates of all steps (and
    ``extra_where``) are applied after the joins, so a null-rejecting
    predicate on a lookup column also removes rows without a match.  The
    output holds the base's selection followed by each step's selection,
    in specification order.
    """
    first, *rest = spec
    df = base.alias("base")
    selections = [F.col("base.*") if item == "*" else F.expr(item) for item in split_select_list(first.select)]
    predicates: list[str | None] = [first.where]
    for step in rest:
        name, alias = step.name_and_alias
        right = tables[name].alias(alias)
        df = df.join(right, F.expr(step.on), "left")
        selections.extend(F.expr(item) for item in split_select_list(step.select))
        predicates.append(step.where)
    predicates.extend(extra_where)
    for p in predicates:
        if p is not None and p.strip():
            df = df.where(F.expr(p))
    return df.select(*selections)
