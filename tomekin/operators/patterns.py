"""Evaluate graph queries over a table of triples using joins.

Queries are data structures rather than query strings::

    GraphQuery(
        select=["?book", "?title", "?editor"],
        where=[("?book", "rdf:type", "lib:ebook"), ("?book", "dcterms:title", "?title")],
        optional=[[("?book", "lib:editor/lib:name", "?editor")]],
        condition="title LIKE '%Sea%'",
    )

A triple pattern is ``(node, path, target)``. Each endpoint is a ``?variable``, a ``prefix:name``, a ``<uri>`` or a
``"literal"``. A property path is a sequence of steps separated by ``/``; a step may list alternatives with ``|``, and
``^`` before a property inverts it. A step may end in a quantifier: ``+`` (one or more), ``*`` (zero or more) or
``?`` (zero or one).
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct

from tomekin.operators.joins import lookup_join
from tomekin.operators.prefixes import Prefixes
from tomekin.sources.rdf import Namespaces
from tomekin.sources.scratch import materialize, measure

Pattern = Sequence[str]
NamespaceResolver = Namespaces | Prefixes

# Ignore separators inside <...>.
_STEP_SEPARATOR = re.compile(r"/(?![^<]*>)")
_ALTERNATIVE_SEPARATOR = re.compile(r"\|(?![^<]*>)")


@dataclass(frozen=True)
class GraphQuery:
    """A graph query with required and optional triple patterns.

    All ``where`` patterns must match. Each ``optional`` group binds its variables only if the whole group matches.
    ``condition`` is a Spark SQL predicate that filters the matches; it refers to variables without the ``?``.
    If ``distinct`` is false, the result has one row per match, including duplicates.
    """

    select: Sequence[str]
    where: Sequence[Pattern]
    optional: Sequence[Sequence[Pattern]] = ()
    condition: str = "true"
    distinct: bool = True

    @classmethod
    def from_json(cls, text: str) -> "GraphQuery":
        """Parse a query from a JSON object whose keys are the fields of this class."""
        return cls(**json.loads(text))


def answer(
    triples: DataFrame, query: GraphQuery, namespaces: NamespaceResolver
) -> DataFrame:
    """Evaluate ``query`` and return one string column per selected variable, named after it.

    ``triples`` is scanned once per step, filtered on that step's property, so it should be materialized.
    """
    bindings = _match_all(triples, query.where, namespaces)
    required_vars = set(bindings.columns)
    for group in query.optional:
        optional_bindings = _match_all(triples, group, namespaces)
        join_keys = _common_columns(bindings, optional_bindings)
        if not join_keys or not required_vars.issuperset(join_keys):
            raise ValueError(
                f"The optional group {group} must share variables with the required patterns only."
            )
        bindings = lookup_join(
            bindings, optional_bindings, join_keys, "left", costly=True
        )
    selected_vars = [_parse_variable(term) for term in query.select]
    if not selected_vars or not set(selected_vars) <= set(bindings.columns):
        raise ValueError(
            f"Select one or more of the variables {['?' + name for name in bindings.columns]}."
        )
    values = bindings.select(
        *[col(name)["value"].alias(name) for name in bindings.columns]
    )
    selected = values.where(query.condition).select(*selected_vars)
    return selected.distinct() if query.distinct else selected


def _match_all(
    triples: DataFrame, patterns: Sequence[Pattern], namespaces: NamespaceResolver
) -> DataFrame:
    if not patterns:
        raise ValueError("A group of patterns must not be empty.")
    bindings, *pending = [_match(triples, pattern, namespaces) for pattern in patterns]
    while pending:
        index = next(
            (
                index
                for index, matches in enumerate(pending)
                if _common_columns(bindings, matches)
            ),
            None,
        )
        if index is None:
            raise ValueError(
                f"The patterns {patterns} are not all connected by variables."
            )
        matches = pending.pop(index)
        bindings = lookup_join(
            bindings, matches, _common_columns(bindings, matches), costly=True
        )
    return bindings


def _match(
    triples: DataFrame, pattern: Pattern, namespaces: NamespaceResolver
) -> DataFrame:
    node, path, target = pattern
    steps = [
        _match_step(triples, step, namespaces) for step in _STEP_SEPARATOR.split(path)
    ]
    edges = reduce(_join_steps, steps)
    variables: dict[str, str] = {}
    for column, term in (("start", node), ("end", target)):
        name = _parse_variable(term)
        if name is None:
            is_literal = len(term) > 1 and term[0] == term[-1] == '"'
            edges = edges.where(col(column)["is_literal"] == is_literal)
            value = col(column)["value"]
            edges = (
                edges.where(value == term[1:-1])
                if is_literal
                else namespaces.keep(edges, value, term)
            )
        elif variables.setdefault(name, column) != column:
            edges = edges.where(col("start") == col("end"))
    return edges.select(
        *[col(column).alias(name) for name, column in variables.items()]
    )


def _match_step(
    triples: DataFrame, step: str, namespaces: NamespaceResolver
) -> DataFrame:
    """Return ``start, end`` for one step. Values carry a literal flag, so a literal never joins to an equal URI."""
    node = _value_struct(col("node"), lit(False))
    target = _value_struct(col("target"), col("is_literal"))

    def match_property(prop: str) -> DataFrame:
        start, end = (target, node) if prop.startswith("^") else (node, target)
        matching = namespaces.keep(triples, col("predicate"), prop.removeprefix("^"))
        return matching.select(start.alias("start"), end.alias("end"))

    edges = reduce(
        DataFrame.union,
        map(match_property, _ALTERNATIVE_SEPARATOR.split(step.rstrip("+*?"))),
    )
    if step.endswith(("+", "*")):
        edges = _transitive_closure(edges)
    if step.endswith(("*", "?")):
        all_nodes = triples.select(
            explode(array(node, target)).alias("start")
        ).distinct()
        edges = edges.union(all_nodes.withColumn("end", col("start"))).distinct()
    return edges


def _transitive_closure(step: DataFrame) -> DataFrame:
    """Expand the frontier until no new pairs are found, which also guarantees termination on cycles."""
    closure = frontier = edges = materialize(step.distinct())
    while (new_pairs := measure(_join_steps(frontier, edges).subtract(closure))).rows:
        closure = closure.union(new_pairs.frame)
        frontier = new_pairs.frame
    return closure


def _join_steps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join two consecutive path steps. The join key may be heavily skewed, e.g. towards the author 'Various'."""
    return lookup_join(
        first.toDF("start", "via"), second.toDF("via", "end"), "via", costly=True
    ).drop("via")


def _value_struct(value: Column, is_literal: Column) -> Column:
    return struct(value.alias("value"), is_literal.alias("is_literal"))


def _parse_variable(term: str) -> str | None:
    return term[1:] if re.fullmatch(r"\?\w+", term) else None


def _common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in left.columns if name in right.columns]
