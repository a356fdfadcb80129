"""Lookup of the built-in analyses by name."""

import inspect
from collections.abc import Callable

from coinherit.queries import (
    deliveries,
    genome_wide,
    genotypes,
    identifiers,
    listed_snps,
    populations,
    quality,
    reports,
    samples,
    streams,
    structure,
)

_QUERY_MODULES = (
    *(deliveries, genome_wide, genotypes, identifiers, listed_snps, populations),
    *(quality, reports, samples, streams, structure),
)


def get_analyses() -> dict[str, Callable]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB query equivalent to the analysis, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(get_analyses()[name]), f"{name.upper()}_SQL", None)
