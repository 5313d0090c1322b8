"""Send rows to an external service, one call per row, and record each outcome."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.functions.arrow import register_module_by_value
from reshelve.operators.shaping import union_all
from reshelve.schemas import BOOLEAN, TEXT, columns
from reshelve.storage.scratch import materialize
from reshelve.storage.workspace import Workspace

Handler = Callable[[dict], object]
HandlerFactory = Callable[[], Handler]

OUTCOME_SCHEMA = columns(ok=BOOLEAN, response=TEXT, error=TEXT)
REQUESTS_PER_CORE_AND_WAVE = 100_000


def _send_batches(
    batches: Iterator[pa.RecordBatch], handler_factory: HandlerFactory
) -> Iterator[pa.RecordBatch]:
    handler = None
    for batch in batches:
        handler = handler or handler_factory()
        responses, errors = [None] * batch.num_rows, [None] * batch.num_rows
        for index, request in enumerate(batch.to_pylist()):
            try:
                response = handler(request)
                responses[index] = None if response is None else str(response)
            except Exception as error:
                errors[index] = f"{type(error).__name__}: {error}"
        result_batch = batch.append_column(
            "ok", pa.array([error is None for error in errors], pa.bool_())
        )
        result_batch = result_batch.append_column(
            "response", pa.array(responses, pa.string())
        )
        yield result_batch.append_column("error", pa.array(errors, pa.string()))


def dispatch_rows(requests_df: DataFrame, handler_factory: HandlerFactory) -> DataFrame:
    """Call a handler with each row as a dict, and record the outcome in ``ok``, ``response`` and ``error``.

    The factory runs once per task, so authenticate there. A factory error fails the task; a handler error affects only
    its row. Every action on the result resends the rows, so write it only once.
    """
    send_batches = partial(_send_batches, handler_factory=handler_factory)
    return requests_df.mapInArrow(
        send_batches, StructType([*requests_df.schema, *OUTCOME_SCHEMA])
    )


def _pending_requests(
    requests_df: DataFrame, outcomes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return requests with no outcome. Raise if a changed request reuses a key, as it would be silently skipped."""
    content_hash = F.xxhash64(*requests_df.columns)
    joined_df = requests_df.join(
        outcomes_df.select(*keys, content_hash.alias("_sent")), list(keys), "left"
    )
    unmatched_df = materialize(
        joined_df.filter(~content_hash.eqNullSafe(F.col("_sent")))
    )
    if conflicting_key := unmatched_df.dropna(subset="_sent").select(*keys).first():
        raise ValueError(
            f"A different request was already sent as {conflicting_key.asDict()}; use a new output folder"
        )
    return unmatched_df.select(*requests_df.columns)


def _read_outcomes(workspace: Workspace, stage: str) -> DataFrame:
    waves = list(workspace.history(stage))
    return waves[0].read_folders("outcomes", [wave.path("outcomes") for wave in waves])


def dispatch_once(
    requests_df: DataFrame,
    keys: Sequence[str],
    handler_factory: HandlerFactory,
    workspace: Workspace,
    stage: str,
    wave_size: int | None = None,
) -> DataFrame:
    """Send the requests whose key has no outcome under ``stage`` yet, and return all outcomes for that stage.

    Requests are sent in batches (waves), each published before the next starts, so a restart resends at most one wave.
    Delivery is at-least-once: requests from a failed task or wave are resent, so the service should deduplicate by key.
    """
    parallelism = requests_df.sparkSession.sparkContext.defaultParallelism
    pending_df = (
        _pending_requests(requests_df, _read_outcomes(workspace, stage), keys)
        if workspace.latest(stage)
        else requests_df
    )
    num_waves = (
        pending_df.count() // (wave_size or parallelism * REQUESTS_PER_CORE_AND_WAVE)
        + 1
    )
    waves = [pending_df]
    if num_waves > 1:
        partitioned_df = materialize(
            pending_df.withColumn("_wave", F.pmod(F.xxhash64(*keys), num_waves)),
            partition_by="_wave",
        )
        waves = (
            partitioned_df.filter(F.col("_wave") == wave_id).drop("_wave")
            for wave_id in range(num_waves)
        )
    for wave_df in waves:
        with workspace.publish(stage) as output:
            output.write(
                "outcomes",
                dispatch_rows(wave_df.repartition(parallelism, *keys), handler_factory),
            )
    return _read_outcomes(workspace, stage)


def read_all_attempts(workspace: Workspace, stage: str, num_runs: int) -> DataFrame:
    """Read all requests and outcomes from the initial dispatch (``run`` 1) and its retries through ``num_runs``."""
    stages = [stage, *(f"{stage}/run_{run}" for run in range(2, num_runs + 1))]
    return union_all(
        _read_outcomes(workspace, name).withColumn("run", F.lit(run))
        for run, name in enumerate(stages, 1)
    )


def _get_latest_attempts(attempts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_attempt = F.max_by(F.struct(*attempts_df.drop("run").columns), "run").alias(
        "last"
    )
    aggregated_df = attempts_df.groupBy(*keys).agg(
        latest_attempt, F.count("*").cast("int").alias("n_attempts")
    )
    return aggregated_df.select("last.*", "n_attempts")


def retry_failed(
    keys: Sequence[str],
    handler_factory: HandlerFactory,
    workspace: Workspace,
    stage: str,
) -> DataFrame:
    """Retry once each request whose latest attempt under ``stage`` failed, and publish the latest outcome per request.

    A retry is complete only when those outcomes are published. An interrupted retry resumes with the same run number,
    so it does not resend requests it has already recorded.
    """
    if not workspace.latest(stage):
        raise RuntimeError(
            f"There is nothing to retry: no request has been sent in {workspace.folder}/{stage}"
        )
    previous_output = workspace.latest(f"{stage}/current")
    run = (previous_output.notes["run"] if previous_output else 1) + 1
    with workspace.publish(f"{stage}/current") as output:
        failed_df = _get_latest_attempts(
            read_all_attempts(workspace, stage, run - 1), keys
        ).filter("not ok")
        requests_df = materialize(failed_df.drop("n_attempts", *OUTCOME_SCHEMA.names))
        dispatch_once(
            requests_df, keys, handler_factory, workspace, f"{stage}/run_{run}"
        )
        output.write(
            "outcomes",
            _get_latest_attempts(read_all_attempts(workspace, stage, run), keys),
        )
        output.notes["run"] = run
    return output.read("outcomes")


register_module_by_value(__name__)
