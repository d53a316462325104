"""Run jobs, the end-to-end loop and store maintenance from the command line."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracelake.loop import AgentVersion, LoopSettings, report_and_judge, run_loop
from tracelake.models.chat import ChatModel
from tracelake.models.hosted import get_hosted_model, get_hosted_rate_limit
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import (
    RELEVANT,
    SAFE,
    STANDARD_GUIDELINES,
    Judge,
    ModelJudge,
    make_judge_scorers,
)
from tracelake.models.stand_ins import ECHO_MODEL, WORD_OVERLAP_JUDGE
from tracelake.operators.assessments import run_metrics
from tracelake.operators.keyed import union_all
from tracelake.plans import answering, evaluation, monitoring, storage, streams, tracing
from tracelake.session import build_session, configured
from tracelake.sources import otlp, otlp_binary
from tracelake.sources.inputs import STORE_SETTING, Inputs
from tracelake.store import ingest, maintenance
from tracelake.store.bindings import Routing, bind_experiments
from tracelake.store.trace_store import Location, TableSet, TraceStore
from tracelake.streaming import feeds
from tracelake.streaming.runner import StreamSettings

Job = Callable[[SparkSession, str], DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in (storage, answering, monitoring, tracing, evaluation, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result, or write it to a new directory."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tracelake").setLevel(logging.INFO)
    result = arguments.action(build_session(dict(arguments.conf)), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    job = partial(get_jobs()[arguments.job], spark, arguments.data or arguments.store)
    if not arguments.store:
        if not arguments.data:
            raise SystemExit("Name the input with --data, --store or both.")
        return job()
    _require_existing_tables(spark, arguments)
    with configured(spark, STORE_SETTING, arguments.store):
        return job()


def _loop(spark: SparkSession, arguments: Namespace) -> DataFrame:
    model, judge, rate_limit = _build_models(spark, arguments)
    version = AgentVersion(arguments.agent_version, feature_flag=arguments.feature_flag)
    settings = LoopSettings(
        arguments.store,
        arguments.run_id,
        model,
        judge,
        version=version,
        pacing=rate_limit,
    )
    inputs = Inputs(spark, arguments.data)
    return run_loop(
        inputs.binding_requests, inputs.questions, inputs.passages, settings
    )


def _bind(spark: SparkSession, arguments: Namespace) -> DataFrame:
    requests = Inputs(spark, arguments.data).binding_requests
    return bind_experiments(TraceStore(spark, arguments.store), requests)


def _ingest(spark: SparkSession, arguments: Namespace) -> DataFrame:
    source, decode = _resolve_export_source(arguments)
    batches = Inputs(spark, arguments.data).read(source)
    tables = _tables(spark, arguments)
    trace_ids = ingest.store_spans(decode(batches), tables)
    if not arguments.binary:
        ingest.ingest_logs(batches, tables)
        ingest.ingest_metrics(batches, tables)
    ingest.publish_traces(tables, trace_ids)
    return trace_ids.distinct()


def _evaluate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    _, judge, rate_limit = _build_models(spark, arguments)
    tables = _require_existing_tables(spark, arguments)
    scorers = make_judge_scorers(judge, *STANDARD_GUIDELINES)
    return run_metrics(
        report_and_judge(
            tables, tables.spans.read(), scorers, arguments.run_id, rate_limit
        )
    )


def _stream_ingest(spark: SparkSession, arguments: Namespace) -> DataFrame:
    source, decode = _resolve_export_source(arguments)
    batches = Inputs(spark, arguments.data).stream(source)
    settings = _build_stream_settings(arguments)
    return _collect_stream_progress(
        spark, feeds.stream_ingest(batches, _tables(spark, arguments), settings, decode)
    )


def _stream_evaluate(spark: SparkSession, arguments: Namespace) -> DataFrame:
    _, judge, rate_limit = _build_models(spark, arguments)
    with configured(spark, STORE_SETTING, arguments.store):
        spans = Inputs(spark, arguments.store).stream("otel_spans")
    scorers = make_judge_scorers(judge, RELEVANT, SAFE)
    annotations = _require_existing_tables(spark, arguments).annotations
    settings = _build_stream_settings(arguments)
    query = feeds.stream_evaluate(
        spans, scorers, annotations, settings, arguments.run_id, rate_limit
    )
    return _collect_stream_progress(spark, query)


def _erase(spark: SparkSession, arguments: Namespace) -> DataFrame:
    requests = Inputs(spark, arguments.data).deletion_requests
    return maintenance.process_erasure_requests(
        requests, _require_existing_tables(spark, arguments)
    )


def _compact(spark: SparkSession, arguments: Namespace) -> DataFrame:
    table_sets = _require_existing_tables(spark, arguments).members
    return union_all(
        maintenance.compact_spans(tables.spans)
        for tables in table_sets
        if tables.spans.exists()
    )


def _drop(spark: SparkSession, arguments: Namespace) -> DataFrame:
    schema = TraceStore(spark, arguments.store).schema(
        arguments.catalog, arguments.schema
    )
    table_names = schema.table_names()
    schema.drop()
    return spark.createDataFrame([(name,) for name in table_names], "dropped string")


def _build_models(
    spark: SparkSession, arguments: Namespace
) -> tuple[ChatModel, Judge, Pacing]:
    if arguments.stand_ins:
        return ECHO_MODEL, WORD_OVERLAP_JUDGE, NO_RATE_LIMIT
    model = get_hosted_model(spark)
    return model, ModelJudge(model), get_hosted_rate_limit(spark)


def _resolve_export_source(
    arguments: Namespace,
) -> tuple[str, Callable[[DataFrame], DataFrame]]:
    if arguments.binary:
        return "binary_export_batches", otlp_binary.decode_spans
    return "export_batches", partial(
        otlp.decode_spans, name_numbers=arguments.name_numbers
    )


def _build_stream_settings(arguments: Namespace) -> StreamSettings:
    return StreamSettings(arguments.checkpoint, arguments.interval)


def _collect_stream_progress(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    query.awaitTermination()
    batches = [
        (progress.batchId, progress.batchDuration) for progress in query.recentProgress
    ]
    return spark.createDataFrame(batches, "micro_batch bigint, duration_ms bigint")


def _tables(spark: SparkSession, arguments: Namespace) -> TableSet:
    store = TraceStore(spark, arguments.store)
    location = getattr(arguments, "location", None)
    return store.at(location) if location else Routing(store)


def _require_existing_tables(spark: SparkSession, arguments: Namespace) -> TableSet:
    """Return the tables, or exit if no spans table exists, so a mistyped store or location is not a silent no-op."""
    tables = _tables(spark, arguments)
    if not tables.spans.exists():
        raise SystemExit(f"{arguments.store} holds no spans there.")
    return tables


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _location(text: str) -> Location:
    parts = [part.strip() for part in text.split(".")]
    if len(parts) != 3 or not all(parts):
        raise argparse.ArgumentTypeError(
            f"expected CATALOG.SCHEMA.PREFIX, not {text!r}"
        )
    return Location(*parts)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "job": {
            "choices": get_jobs(),
            "metavar": "JOB",
            "help": "a name that the list command shows",
        },
        "--data": {"required": True, "help": "folder that holds the input tables"},
        "--store": {"required": True, "help": "root folder of the trace store"},
        "--location": {
            "type": _location,
            "help": "only CATALOG.SCHEMA.PREFIX, whatever the bindings say",
        },
        "--catalog": {"required": True, "help": "catalog of the schema"},
        "--schema": {"required": True, "help": "name of the schema"},
        "--run-id": {
            "required": True,
            "help": "name of the run; the same name resumes it",
        },
        "--stand-ins": {"action": "store_true", "help": "call no hosted model"},
        "--agent-version": {
            "default": AgentVersion.name,
            "help": "version that the traces carry",
        },
        "--feature-flag": {
            "default": AgentVersion.feature_flag,
            "help": "flag that the traces carry",
        },
        "--binary": {
            "action": "store_true",
            "help": "read the exports in the binary format",
        },
        "--name-numbers": {
            "action": "store_true",
            "help": "store numeric kinds and status codes by name",
        },
        "--checkpoint": {
            "required": True,
            "help": "shared folder of the stream; the same one resumes it",
        },
        "--interval": {
            "help": "such as '10 seconds'; without it the stream catches up and stops"
        },
        "--output": {
            "help": "new folder for the result; without it, some rows are shown"
        },
        "--conf": {
            "type": _setting,
            "action": "append",
            "default": [],
            "help": "NAME=VALUE for Spark",
        },
    }
    parser = argparse.ArgumentParser(prog="tracelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        action: Callable,
        *option_names: str,
        optional: bool = False,
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(action=action)
        for option in (*option_names, "--output", "--conf"):
            overrides = (
                {"required": False} if optional and option.startswith("--") else {}
            )
            subparser.add_argument(option, **options[option] | overrides)

    subparsers.add_parser("list", help="list the jobs")
    ingest_options = ("--data", "--store", "--location", "--binary", "--name-numbers")
    eval_options = ("--store", "--run-id", "--stand-ins")
    stream_options = ("--checkpoint", "--interval")
    add_command(
        "run",
        "run one job on input tables or on a store",
        _run,
        "job",
        "--data",
        "--store",
        optional=True,
    )
    add_command(
        "loop",
        "run or resume the whole loop",
        _loop,
        "--data",
        *eval_options,
        "--agent-version",
        "--feature-flag",
    )
    add_command("bind", "bind experiments to locations", _bind, "--data", "--store")
    add_command("ingest", "load raw exports by the bindings", _ingest, *ingest_options)
    add_command(
        "evaluate",
        "report on the stored traces and judge them",
        _evaluate,
        *eval_options,
        "--location",
    )
    add_command(
        "stream-ingest",
        "load trace exports as they arrive",
        _stream_ingest,
        *ingest_options,
        *stream_options,
    )
    add_command(
        "stream-evaluate",
        "judge requests as they are stored",
        _stream_evaluate,
        *eval_options,
        *stream_options,
    )
    add_command(
        "erase",
        "carry out deletion requests",
        _erase,
        "--data",
        "--store",
        "--location",
    )
    add_command(
        "compact", "remove redelivered spans", _compact, "--store", "--location"
    )
    add_command(
        "drop",
        "drop a schema with all its tables",
        _drop,
        "--store",
        "--catalog",
        "--schema",
    )
    return parser
