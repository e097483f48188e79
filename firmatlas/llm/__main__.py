"""Run a corpus query over a directory of tables and write its result as Parquet."""

import argparse

from firmatlas.llm import queries
from firmatlas.queries.catalog import get_module_queries
from firmatlas.session import build_session
from firmatlas.sinks.tables import write_parquet
from firmatlas.workspace import temporary_scratch

if __name__ == "__main__":
    known = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="firmatlas.llm", description=__doc__)
    parser.add_argument("query", choices=known)
    parser.add_argument(
        "source", help="the folder that holds documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        write_parquet(known[args.query](spark, args.source), args.output)
