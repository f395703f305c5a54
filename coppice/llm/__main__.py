"""Run a built-in corpus query: `python -m coppice.llm <query> --data-dir ... --output ...`."""

import argparse

from coppice.llm import queries
from coppice.session import build_session

QUERIES = (
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.token_file_contents,
    queries.benchmark_contamination,
    queries.nearest_vectors,
    queries.packed_pieces,
    queries.main_texts,
    queries.archived_pages,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m coppice.llm", description="Run a corpus query on Spark."
    )
    parser.add_argument("query", choices=[query.__name__ for query in QUERIES])
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder to write the result to"
    )
    args = parser.parse_args()
    getattr(queries, args.query)(build_session(), args.data_dir).write.parquet(
        args.output
    )
