"""Scratch stores in the shared directory, for jobs that are not given an output location."""

from functools import partial

from pyspark.sql import SparkSession

from tracelake.session import run_concurrently, new_scratch_path
from tracelake.sources.inputs import Inputs
from tracelake.store.bindings import Routing, bind_experiments
from tracelake.store.tables import Table
from tracelake.store.trace_store import Location, TraceStore, TraceTables

DEFAULT_LOCATION = Location("main", "traces", "agent")


def create_store(spark: SparkSession) -> TraceStore:
    """Create an empty store at a new scratch path."""
    return TraceStore(spark, new_scratch_path(spark, "store"))


def create_tables(spark: SparkSession) -> TraceTables:
    """Create an empty store and return the tables at its default location."""
    return create_store(spark).at(DEFAULT_LOCATION)


def create_bound_store(inputs: Inputs) -> Routing:
    """Create an empty store, apply the input binding requests and return a router for its tables."""
    store = create_store(inputs.spark)
    bind_experiments(store, inputs.binding_requests)
    return Routing(store)


def populate_tables(inputs: Inputs, *tables: Table) -> None:
    """Append the matching input table to each target table, running the writes concurrently."""
    run_concurrently(
        inputs.spark,
        [partial(table.append, inputs.read(table.layout.name)) for table in tables],
    )
