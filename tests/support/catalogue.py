"""The built-in queries and their SQL equivalents, where defined."""

import inspect

from surgery_atlas.plans.catalogue import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query_fn in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None))
}
