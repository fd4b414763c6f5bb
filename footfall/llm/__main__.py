"""The corpus queries' command line: ``python -m footfall.llm QUERY DATA_DIR [options]``."""

from footfall.cli import main
from footfall.llm import queries
from footfall.queries.registry import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
