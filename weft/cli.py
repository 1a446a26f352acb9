"""Command line: run any job over a folder of input tables.

    python -m weft list
    python -m weft run pagerank --tables /data/crawl --out /data/out --set iterations=20
    python -m weft run search_keyword --tables /data/crawl --set keyword=snapshot --show 20

``--set name=value`` fills a job parameter; the value is converted to the
type of the parameter's default (a comma-separated list for list
parameters).  With ``--out`` the result is written there as Parquet
(``result/``) next to the job's own outputs; otherwise ``--show`` rows are
printed.  Run it with ``spark-submit`` on a cluster, or with ``python`` for a
local session.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys

from weft.plans import archives, corpus, crawl, external, graph, numbers, ranks, search
from weft.streaming import archives as stream_archives
from weft.streaming import corpus as stream_corpus
from weft.streaming import graph as stream_graph
from weft.streaming import numbers as stream_numbers
from weft.streaming import ranks as stream_ranks

JOBS = {
    f.__name__: f
    for f in [
        corpus.current_docs, corpus.delete_docs, corpus.page_snapshot, corpus.word_count,
        corpus.build_inverted_index, corpus.tokenize_docs, corpus.term_frequencies,
        corpus.document_frequency, corpus.top_terms, corpus.lookup_term, corpus.keyword_hit_count,
        corpus.table_head, corpus.stored_table_cells, corpus.doc_length_stats, corpus.approx_distinct_terms,
        corpus.approx_top_terms,
        ranks.load_doc_ranks, ranks.rank_file_totals,
        search.search_keyword, search.search_all_words, search.search_engine_setup, search.batch_keyword_search, search.search_result_pages,
        search.search_fresh_ranks, search.top_ranked_docs, search.unmapped_documents,
        search.build_search_tables, search.search_stored, search.stored_keyword_search,
        graph.load_link_graph, graph.graph_degrees, graph.graph_summary, graph.in_degree_top,
        graph.approx_distinct_link_targets, graph.pagerank, graph.pagerank_resume,
        graph.pagerank_totals, graph.pagerank_to_convergence, graph.web_graph_regions,
        numbers.load_number_series, numbers.invalid_number_lines, numbers.basic_statistics,
        numbers.min_max_statistics, numbers.partial_statistics, numbers.merged_statistics,
        numbers.approx_number_quantiles,
        archives.parse_archive_records, archives.archive_inventory, archives.archive_damage_report, archives.archive_responses,
        archives.strip_http_headers, archives.derive_doc_ids, archives.dedupe_responses,
        archives.duplicate_trec_ids, archives.recrawl_intervals, archives.extract_page_text,
        archives.resolve_links, archives.extract_outlinks, archives.page_outlink_counts,
        archives.link_target_counts, archives.crawl_pagerank, archives.crawl_graph_files, archives.load_archives,
        archives.archive_word_count, archives.archive_inverted_index,
        crawl.crawl_keyword_search, crawl.crawl_frontier, crawl.anchor_text_index,
        external.list_input_files, external.sort_query_files, external.sequence_search,
        stream_corpus.stream_word_count, stream_corpus.stream_index_maintenance,
        stream_numbers.stream_number_stats, stream_graph.stream_in_degrees,
        stream_archives.stream_response_records, stream_archives.stream_archive_ingest,
        stream_ranks.stream_doc_ranks,
    ]
}


def _convert(text: str, default, kind: str = ""):
    if "list" in kind:
        return [t for t in text.split(",") if t != ""]
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (list, tuple)) or default is None and "," in text:
        return [t for t in text.split(",") if t != ""]
    return text


def job_arguments(job, settings: list[str]) -> dict:
    """Keyword arguments of ``job`` from ``name=value`` settings."""
    params = inspect.signature(job).parameters
    kwargs = {}
    for item in settings:
        name, _, value = item.partition("=")
        if name not in params:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes {list(params)[2:]}")
        default, kind = params[name].default, str(params[name].annotation)
        kwargs[name] = _convert(value, None if default is inspect.Parameter.empty else default, kind)
    return kwargs


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="weft", description="Run weft jobs on Spark.")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", help="folder for the job's outputs and its result")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = ap.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(JOBS):
            params = list(inspect.signature(JOBS[name]).parameters.values())[2:]
            print(name, " ".join(f"{p.name}={p.default!r}" for p in params))
        return 0

    from pyspark.sql import SparkSession

    # jobs report totals and counts through their loggers
    logging.basicConfig(format="%(message)s")
    logging.getLogger("weft").setLevel(logging.INFO)
    job = JOBS[args.job]
    kwargs = job_arguments(job, args.set)
    if args.out and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = os.path.join(args.out, "job")
    spark = SparkSession.builder.appName(f"weft {args.job}").getOrCreate()
    result = job(spark, args.tables, **kwargs)
    if isinstance(result, str):
        print(result)
    elif args.out:
        result.write.mode("overwrite").parquet(os.path.join(args.out, "result"))
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
