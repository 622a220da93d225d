"""Command-line interface with one subcommand per job, plus catalog queries by name."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketsignals.functions.times import NAMED_FORMATS
from marketsignals.jobs import collect, corpus, end_to_end, prices, study, tuning
from marketsignals.jobs.reporting import JobResult
from marketsignals.operators import cards, markets, search
from marketsignals.operators.corpus import TOPICS
from marketsignals.operators.study import fit_models, build_study_model_specs
from marketsignals.operators.terms import collect_stop_words
from marketsignals.plans.catalog import QUERIES
from marketsignals.plans.inputs import load_scorers
from marketsignals.plans.study import backtest_forecast_portfolio, refresh_model_study
from marketsignals.session import build_session
from marketsignals.settings import (
    DEFAULT_STUDY,
    SHUFFLE_METHODS,
    STUDY_PERIOD,
    Period,
    StudySettings,
    TextSettings,
)
from marketsignals.sources.news_files import read_articles, read_feeds
from marketsignals.sources.tables import read_validated_parquet, read_table, write_table
from marketsignals.streaming import news as news_streams
from marketsignals.streaming import prices as price_streams
from marketsignals.streaming.runner import (
    AVAILABLE_NOW,
    FILES_PER_BATCH,
    read_landing_stream,
)

STREAMS = (
    "search-docs",
    "links",
    "corpus",
    "sentiment",
    "price-features",
    "revisions",
    "pairs",
    "predictions",
)

_PATH_ARGUMENTS = {
    "responses": "Parquet table of stored search responses",
    "queries": "Parquet table of the searches",
    "pages": "Parquet table of stored result pages",
    "api-feed": "the API feed, as a Parquet table or CSV files",
    "web-feed": "the web feed, as a Parquet table or CSV files",
    "keywords": "each symbol's keywords per topic, as a Parquet table or CSV files",
    "prices": "Parquet table of daily bars",
    "revisions": "Parquet table of later downloads of single bars",
    "news": "article table, or a corpus in CSV files",
    "word-lists": "folder with the two lexicons and the stop words",
    "polarities": "XML file of word senses with their polarity and intensity",
    "valences": "tab-separated file of tokens and their valence",
    "models": "folder of the stored models",
    "files": "folder of downloaded price files",
    "data": "folder that holds the input tables as <name>.parquet",
    "landing": "folder with one subfolder of arriving Parquet files per table",
    "store": "folder of the stored table to update",
    "output": "folder to write to",
}
_PERIOD_OPTIONS = {"type": Period.parse, "metavar": "START/END"}


def _settings(args: Namespace) -> StudySettings:
    text_settings = TextSettings(
        tuple(args.ngrams), args.max_terms, args.components, args.max_text_bytes
    )
    return StudySettings(
        args.fit,
        args.holdout,
        args.seed,
        args.test_fraction,
        args.shuffle,
        text_settings,
    )


def _collect_api(spark: SparkSession, args: Namespace) -> JobResult:
    """Turn stored search responses into the API feed."""
    paths = args.responses, args.queries, args.output
    return collect.collect_api_articles(
        spark, *paths, args.max_pages, args.time_formats
    )


def _collect_web(spark: SparkSession, args: Namespace) -> JobResult:
    """Turn stored result pages into the web feed."""
    layout = cards.CardLayout(time_formats=tuple(args.time_formats))
    return collect.collect_web_articles(
        spark, args.pages, args.output, args.period, args.max_pages, layout
    )


def _build_corpus(spark: SparkSession, args: Namespace) -> JobResult:
    """Combine both feeds into a deduplicated, keyword-filtered corpus."""
    paths = args.api_feed, args.web_feed, args.keywords, args.output
    return corpus.build_news_corpus(
        spark, *paths, args.period, args.symbol, args.topics, args.time_formats
    )


def _merge_corpus(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of feed rows into a stored corpus."""
    articles = read_feeds(
        spark, args.api_feed, args.web_feed, time_formats=args.time_formats
    )
    keywords = read_validated_parquet(spark, args.keywords, "topic_keywords")
    corpus.CorpusStore(spark, args.store).merge(
        args.batch, articles, keywords, args.period
    )


def _load_prices(spark: SparkSession, args: Namespace) -> JobResult:
    """Load downloaded price files into a typed table of bars."""
    return prices.load_price_files(
        spark, args.files, args.output, args.period, args.symbols
    )


def _revise_prices(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of revisions into stored bars and refresh their features."""
    store = prices.PriceStore(spark, args.store, args.period)
    store.initialize(read_validated_parquet(spark, args.prices, "price_bars"))
    store.apply_revisions(
        args.batch, read_validated_parquet(spark, args.revisions, "bar_revisions")
    )
    store.refresh_features()


def _import_word_lists(spark: SparkSession, args: Namespace) -> None:
    """Turn lexicon and stop word files into the tables that the study reads."""
    study.import_word_lists(
        spark, args.polarities, args.valences, args.output, args.stop_words
    )


def _run_study(spark: SparkSession, args: Namespace) -> JobResult:
    """Fit and score nine closing-price models for every symbol."""
    word_lists = study.WordLists.in_folder(args.word_lists)
    return study.run_study(
        spark,
        args.prices,
        args.news,
        word_lists,
        args.output,
        _settings(args),
        args.symbol,
    )


def _read_study_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    word_lists = study.WordLists.in_folder(args.word_lists)
    return study.read_study_rows(
        spark, args.prices, args.news, word_lists, _settings(args), args.symbol
    )


def _fit_models(spark: SparkSession, args: Namespace) -> None:
    """Fit every symbol's nine models and store them, replacing its earlier ones."""
    models = fit_models(
        _read_study_rows(spark, args), build_study_model_specs(_settings(args))
    )
    study.ModelStore(spark, args.models).save(
        models, read_validated_parquet(spark, args.prices, "price_bars")
    )


def _score_models(spark: SparkSession, args: Namespace) -> None:
    """Predict test and holdout closes from stored models, without fitting again."""
    write_table(
        study.ModelStore(spark, args.models).score(_read_study_rows(spark, args)),
        args.output,
    )


def _tune_text(spark: SparkSession, args: Namespace) -> None:
    """Choose each symbol's n-gram range, vocabulary size and number of latent features by test error."""
    bars = read_validated_parquet(spark, args.prices, "price_bars")
    news = read_articles(spark, args.news, args.symbol)
    stop_words = collect_stop_words(read_table(spark, args.word_lists, "stop_words"))
    grid = tuning.TextGrid(args.max_ngram, args.max_terms, args.components)
    trials = tuning.tune_text_settings(
        bars, news, stop_words, f"{args.output}/chosen", grid
    )
    write_table(trials, f"{args.output}/trials")


def _refresh_study(spark: SparkSession, args: Namespace) -> None:
    """Bring a stored study up to date with revised bars and late news, refitting only the symbols that changed."""
    write_table(refresh_model_study(spark, args.data, args.store), args.output)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Trade the next-day forecasts as one long-short portfolio, after costs."""
    daily_results = backtest_forecast_portfolio(
        spark, args.data, f"{args.output}/positions", args.cost_rate
    )
    write_table(daily_results, f"{args.output}/days")


def _run_all(spark: SparkSession, args: Namespace) -> JobResult:
    """Collect both feeds, build the corpus and run the study, skipping finished stages."""
    return end_to_end.run_all(spark, args.data, args.output, _settings(args))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from arriving files."""

    def read_stream(table: str) -> DataFrame:
        return read_landing_stream(
            spark, f"{args.landing}/{table}", table, args.files_per_batch
        )

    sink = {
        "output": args.output,
        "trigger": {"processingTime": args.every} if args.every else AVAILABLE_NOW,
    }
    match args.name:
        case "search-docs":
            queries = read_table(spark, args.data, "search_queries")
            job = news_streams.append_search_docs(
                read_stream("api_responses"), queries, **sink
            )
        case "links":
            job = news_streams.track_seen_links(read_stream("web_pages"), **sink)
        case "corpus":
            keywords = read_table(spark, args.data, "topic_keywords")
            job = news_streams.maintain_corpus(
                read_stream("api_feed"), read_stream("web_feed"), keywords, **sink
            )
        case "sentiment":
            scorers = load_scorers(spark, args.data, "polarity", "compound")
            job = news_streams.maintain_daily_sentiment(
                read_stream("news_articles"), scorers, **sink
            )
        case "price-features":
            job = price_streams.maintain_price_features(
                read_stream("price_bars"), **sink
            )
        case "revisions":
            job = price_streams.maintain_latest_revisions(
                read_stream("bar_revisions"), **sink
            )
        case "pairs":
            news = read_stream("news_articles")
            bars = read_stream("price_bars")
            job = price_streams.pair_articles_with_bars(
                news, bars, salts=args.salts, **sink
            )
        case _:
            models = study.ModelStore(
                spark, args.models or f"{args.data}/models"
            ).read()
            job = price_streams.maintain_predictions(
                read_stream("price_bars"), models, **sink
            )
    job.wait()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query = QUERIES[args.name]
    if not args.output:
        query(spark, args.data).show()
        return
    query_kwargs = (
        {"output": f"{args.output}/stored"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_table(query(spark, args.data, **query_kwargs), f"{args.output}/result")


def build_parser() -> ArgumentParser:
    """Build the argument parser. Subcommands store their handler as ``run`` and use its docstring as help text."""
    parser = ArgumentParser(
        prog="marketsignals", description="News and price analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., JobResult | None], *path_args: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_PATH_ARGUMENTS[path_arg],
            )
        return command

    api = add_command("collect-api", _collect_api, "responses", "queries", "output")
    api.add_argument(
        "--max-pages",
        type=int,
        default=search.MAX_PAGES,
        help="pages to read per search",
    )
    web = add_command("collect-web", _collect_web, "pages", "output")
    web.add_argument(
        "--max-pages", type=int, default=cards.MAX_PAGES, help="pages to read per crawl"
    )
    build = add_command(
        "build-corpus", _build_corpus, "api-feed", "web-feed", "keywords", "output"
    )
    merge = add_command(
        "merge-corpus", _merge_corpus, "api-feed", "web-feed", "keywords", "store"
    )
    merge.add_argument(
        "--batch",
        type=int,
        required=True,
        help="the batch's number; a repeated one is skipped",
    )
    load = add_command("load-prices", _load_prices, "files", "output")
    load.add_argument(
        "--symbols", nargs="+", help="the symbols to load; all by default"
    )
    revise = add_command(
        "revise-prices", _revise_prices, "prices", "revisions", "store"
    )
    revise.add_argument(
        "--batch", required=True, help="the batch's name; a repeated one is skipped"
    )
    for command in (web, build, merge, load, revise):
        command.add_argument(
            "--period",
            default=STUDY_PERIOD,
            help="days to keep (default %(default)s)",
            **_PERIOD_OPTIONS,
        )
    for command in (api, web, build, merge):
        formats_help = f"further time formats to try in turn: {', '.join(NAMED_FORMATS)}, or Spark datetime patterns"
        command.add_argument(
            "--time-formats", nargs="+", default=(), metavar="FORMAT", help=formats_help
        )
    build.add_argument(
        "--topics",
        nargs="+",
        default=TOPICS,
        help="the keyword lists to use (default %(default)s)",
    )

    import_lists = add_command(
        "import-word-lists", _import_word_lists, "polarities", "valences", "output"
    )
    import_lists.add_argument(
        "--stop-words",
        metavar="PATH",
        help="one word per line; Spark's English list by default",
    )

    study_commands = [
        add_command("study", _run_study, "prices", "news", "word-lists", "output"),
        add_command(
            "fit-models", _fit_models, "prices", "news", "word-lists", "models"
        ),
        add_command(
            "score-models",
            _score_models,
            "prices",
            "news",
            "word-lists",
            "models",
            "output",
        ),
    ]
    tune = add_command(
        "tune-text", _tune_text, "prices", "news", "word-lists", "output"
    )
    for setting, values in vars(tuning.DEFAULT_GRID).items():
        tune.add_argument(
            f"--{setting.replace('_', '-')}",
            type=int,
            nargs="+",
            default=values,
            help="values to try",
        )
    for command in (build, tune, *study_commands):
        command.add_argument(
            "--symbol", help="the symbol of the files that have no symbol column"
        )
    for command in (
        *study_commands,
        add_command("run-all", _run_all, "data", "output"),
    ):
        command.add_argument(
            "--fit",
            default=DEFAULT_STUDY.fit,
            help="default %(default)s",
            **_PERIOD_OPTIONS,
        )
        command.add_argument(
            "--holdout",
            default=DEFAULT_STUDY.holdout,
            help="default %(default)s",
            **_PERIOD_OPTIONS,
        )
        command.add_argument(
            "--seed",
            type=int,
            default=DEFAULT_STUDY.seed,
            help="seed of the train-test split",
        )
        command.add_argument(
            "--test-fraction", type=float, default=DEFAULT_STUDY.test_fraction
        )
        command.add_argument(
            "--shuffle",
            choices=SHUFFLE_METHODS,
            default=DEFAULT_STUDY.shuffle,
            help="of the split",
        )
        text = DEFAULT_STUDY.text
        command.add_argument(
            "--ngrams",
            type=int,
            nargs=2,
            default=text.ngrams,
            help="fewest, most words in a term",
        )
        command.add_argument(
            "--max-terms",
            type=int,
            default=text.max_terms,
            help="each symbol's vocabulary size",
        )
        command.add_argument(
            "--components",
            type=int,
            default=text.components,
            help="number of latent features",
        )
        command.add_argument(
            "--max-text-bytes",
            type=int,
            default=text.max_bytes,
            help="text counted in one piece",
        )

    add_command("refresh-study", _refresh_study, "data", "store", "output")
    backtest = add_command("backtest", _backtest, "data", "output")
    backtest.add_argument(
        "--cost-rate",
        type=float,
        default=markets.COST_RATE,
        help="cost per unit traded",
    )

    stream = add_command("stream", _run_stream, "landing", "data", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--salts",
        type=int,
        default=price_streams.JOIN_SALT_BUCKETS,
        help="tasks per symbol-day, for pairs",
    )
    stream.add_argument(
        "--models",
        metavar="PATH",
        help="model store for predictions (default <data>/models)",
    )

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write to <PATH>/result instead of showing the first rows",
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given session and print its report, if it has one."""
    result = args.run(spark, args)
    if result is not None:
        print(json.dumps(result.report))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketsignals").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run_command(spark, args)
