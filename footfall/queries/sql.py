"""DuckDB SQL reference implementations of the exact (non-approximate) queries.

Each statement is stored next to its query as ``<name>.sql`` and may use ``shared_relations.sql``.
The statements favor clarity over scalability, and the tests compare the Spark queries against them.
"""

from importlib.resources import files


def build_statements() -> dict[str, str]:
    """Map each query name to self-contained SQL over views named after the input tables."""
    package_dir = files(__package__)
    shared_sql = package_dir.joinpath("shared_relations.sql").read_text(
        encoding="utf-8"
    )
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic_dir in package_dir.iterdir()
        if topic_dir.is_dir()
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: f"{shared_sql}SELECT * FROM (\n{queries[name]})"
        for name in sorted(queries)
    }
