"""Resumable execution of chains of pipeline stages."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import takewhile

from pyspark import inheritable_thread_target

from reshelve.config import Site
from reshelve.sources.delivery import Delivery
from reshelve.storage.workspace import Draft, Version, Workspace

Stage = Callable[[Draft, Delivery, Site], None]


def overlay(data: Delivery, versions: Iterable[Version]) -> Delivery:
    """Overlay stage outputs on the input data, so each table is read from the last stage that wrote it."""
    return Delivery(
        data.spark, [*reversed([version.folder for version in versions]), *data.folders]
    )


def require_finished_stages(
    stages: Iterable[str],
    data: Delivery,
    workspace: Workspace,
    site: Site,
    needed_by: str,
) -> dict[str, Version]:
    """Return the version of each stage in a chain, raising if any has not finished for this input and site config."""
    versions: dict[str, Version] = {}
    input_signature = data.signature(site)
    for name in stages:
        if not (version := workspace.finished(name, input_signature)):
            raise RuntimeError(
                f"Stage {needed_by} needs stage {name}, which has not finished for this data and site"
            )
        versions[name], input_signature = version, [version.folder]
    return versions


def run_stages(
    stages: Mapping[str, Stage],
    data: Delivery,
    workspace: Workspace,
    site: Site,
    only: str | None = None,
) -> dict[str, Version]:
    """Run and publish the stages in order. Each reads the input data overlaid with the upstream stages' tables.

    A stage is skipped if it has already finished with the same input, site config and upstream version. With ``only``,
    just that stage runs, even if it has already finished, and its upstream stages must have finished.
    """
    upstream_stages = takewhile(lambda name: name != only, stages)
    versions = (
        require_finished_stages(upstream_stages, data, workspace, site, needed_by=only)
        if only
        else {}
    )
    for name in [only] if only else stages:
        input_signature = [version.folder for version in versions.values()][
            -1:
        ] or data.signature(site)
        build = partial(stages[name], data=overlay(data, versions.values()), site=site)
        if only:
            with workspace.publish(name, input_signature) as versions[name]:
                build(versions[name])
        else:
            versions[name] = workspace.once(name, input_signature, build)
    return versions


def run_chains(
    chains: Iterable[Mapping[str, Stage]],
    data: Delivery,
    workspace: Workspace,
    site: Site,
) -> dict[str, Version]:
    """Run independent chains concurrently. If one fails, the others still run to completion."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(data.spark)(run_stages),
                chain,
                data,
                workspace,
                site,
            )
            for chain in chains
        ]
    return {
        name: version for future in futures for name, version in future.result().items()
    }


def run_stage(
    name: str, stage: Stage, data: Delivery, workspace: Workspace, site: Site
) -> Version:
    """Run and publish one stage, unless it has already finished with the same input and site config."""
    return run_stages({name: stage}, data, workspace, site)[name]
